"""Versioned JSON manifests that track a store's active folders. Each commit writes the next version."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from spokehouse.errors import ConcurrentWrite
from spokehouse.sources.files import Folder

MANIFEST_FOLDER = "_published"
# Placeholder for the store's root in manifest paths, so that a store can be moved or restored elsewhere.
CURRENT_DIR = "."


@dataclass(frozen=True)
class ManifestEntry:
    """Table metadata: schema, partitioning, each active folder's partition and the surrogate key high-water mark."""

    schema: str
    partition_by: str | None
    folders: Mapping[str, int | None] = field(default_factory=dict)
    highest_key: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata for every table in a store, plus job progress markers (``marks``)."""

    version: int = 0
    tables: Mapping[str, ManifestEntry] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)


def read_latest_manifest(root: Folder) -> Manifest:
    """Read the latest manifest. Versions are consecutive, so it can be found by binary search."""

    def is_missing(version: int) -> bool:
        return not root.exists(_manifest_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    if not version:
        return Manifest()
    payload = json.loads(root.read_text(_manifest_path(version)))
    tables = {
        name: _rebase_entry_paths(ManifestEntry(**entry), CURRENT_DIR, root.path)
        for name, entry in payload["tables"].items()
    }
    return Manifest(version, tables, payload["marks"])


def commit_manifest(
    root: Folder,
    current: Manifest,
    tables: Mapping[str, ManifestEntry],
    marks: Mapping[str, Any],
) -> Manifest:
    """Merge table entries and progress markers into the current manifest and commit it as the next version.

    Raise ``ConcurrentWrite`` if another job has already committed that version.
    """
    manifest = Manifest(
        current.version + 1, {**current.tables, **tables}, {**current.marks, **marks}
    )
    entries = {
        name: asdict(_rebase_entry_paths(entry, root.path, CURRENT_DIR))
        for name, entry in manifest.tables.items()
    }
    manifest_json = json.dumps({"tables": entries, "marks": manifest.marks}, indent=1)
    if not current.version:
        root.make(MANIFEST_FOLDER)
    if not root.write_new(_manifest_path(manifest.version), manifest_json.encode()):
        raise ConcurrentWrite(
            f"another job has written to {root.path}; open it again and repeat the load"
        )
    return manifest


def _manifest_path(version: int) -> str:
    return f"{MANIFEST_FOLDER}/{version:012d}.json"


def _rebase_entry_paths(
    entry: ManifestEntry, old_root: str, new_root: str
) -> ManifestEntry:
    def rebase_path(path: str) -> str:
        return (
            new_root + path.removeprefix(old_root)
            if path.startswith(f"{old_root}/")
            else path
        )

    return replace(
        entry,
        folders={
            rebase_path(path): partition for path, partition in entry.folders.items()
        },
    )
