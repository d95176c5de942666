"""Parquet tables loaded with the write-audit-publish (WAP) pattern.

Plain Parquet cannot replace rows or update multiple tables atomically. Each load therefore writes to a new
folder that is invisible to readers, is audited there, and is then published by committing a JSON manifest of
every table's active folders. If a job fails before the commit, the previous manifest remains current.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from copy import copy
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spokehouse.errors import ConcurrentWrite, MissingTable
from spokehouse.model.table import Field, Table
from spokehouse.sources.files import Folder
from spokehouse.sources.frames import create_empty_df
from spokehouse.sources.listing import (
    ManifestEntry,
    read_latest_manifest,
    commit_manifest,
)
from spokehouse.sources.writing import PARTITION_COLUMN, rebalance, write_table

MAX_FOLDERS_PER_PARTITION = 30
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class Load:
    """A staged write that has not yet been published.

    ``added`` maps each new folder to its partition, or to None if it may contain rows from any partition.
    ``spared`` does the same for files that are retained from ``replaced`` folders.
    ``new_keys`` is the range of surrogate keys generated by the load.
    """

    table: Table
    added: Mapping[str, int | None] = field(default_factory=dict)
    replaced: Collection[str] = ()
    rows: int = 0
    new_keys: range = range(0)
    spared: Mapping[str, int | None] = field(default_factory=dict)


class Store:
    """The tables under one location, as of when the store was opened, plus its own subsequent commits.

    A store supports one writer job at a time, which may be multithreaded. It never deletes files:
    ``retired_folders`` lists the paths that a retention job can remove.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self._lock = threading.Lock()
        self._listing = read_latest_manifest(self._root)

    @property
    def location(self) -> str:
        return self._root.path

    def exists(self, table: Table) -> bool:
        return table.name in self._listing.tables

    def tables(self) -> list[Table]:
        """Return every table with the schema and partitioning it was created with, but without constraints."""

        def parse_fields(schema: str) -> tuple[Field, ...]:
            return tuple(
                Field(col.name, col.dataType, required=False)
                for col in StructType.fromDDL(schema)
            )

        entries = self._listing.tables.items()
        return [
            Table(name, parse_fields(entry.schema), partition_by=entry.partition_by)
            for name, entry in entries
        ]

    def highest_key(self, table: Table) -> int:
        """Return the highest surrogate key ever generated for the table, even if its row no longer exists."""
        return self._entry(table).highest_key

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the progress marker that a job committed with its data."""
        return self._listing.marks.get(name, default)

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> dict[str, int | None]:
        """Return the active folders and files that may contain rows from the given partitions (all by default)."""
        active_paths = self._entry(table).folders
        return {
            path: part
            for path, part in active_paths.items()
            if partitions is None or part is None or part in partitions
        }

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table. ``partitions`` only prunes folders, so rows from other partitions may be included."""
        return self.read_files(table, self.folders(table, partitions))

    def read_with_files(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as ``read`` does, adding each row's source file URI in ``FILE_COLUMN``."""
        file_uri = (
            F.col("_metadata.file_path") if self.folders(table, partitions) else lit("")
        )
        return self.read(table, partitions).withColumn(FILE_COLUMN, file_uri)

    def read_files(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given files or folders using the table's schema."""
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def staged_rows(self, load: Load) -> DataFrame:
        """Read the rows written by a staged load."""
        return self.read_files(load.table, load.added)

    def preview(self, *loads: Load) -> Store:
        """Return a view of the store as if the loads had been published. Use it only for reads."""
        preview_store = copy(self)
        entries = {
            load.table.name: _apply_load(self._entry(load.table), load)
            for load in loads
        }
        preview_store._listing = replace(
            self._listing, tables={**self._listing.tables, **entries}
        )
        return preview_store

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def create(self, *tables: Table) -> list[Table]:
        """Create and return any tables that do not exist yet. Existing tables are unchanged."""
        with self._lock:
            missing_tables = [table for table in tables if not self.exists(table)]
            if missing_tables:
                entries = {
                    table.name: ManifestEntry(
                        table.schema.simpleString(), table.partition_by
                    )
                    for table in missing_tables
                }
                self._listing = commit_manifest(
                    self._root, self._listing, entries, marks={}
                )
        return missing_tables

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        paths_to_replace: Collection[str] = (),
        checked: bool = True,
        partitions: Collection[int] | None = None,
    ) -> Load:
        """Stage rows for a later ``publish``, which also removes ``paths_to_replace`` from the manifest.

        Columns are matched by name. If ``checked`` is true, values are validated against their field constraints
        in the same pass, and the load is rejected if any is missing, too long, too large or out of range.
        Pass the expected ``partitions`` to avoid writing small files when a load spans many partitions.
        """
        load_folder = f"{table.name}/load-{uuid.uuid4().hex}"
        next_key = self.highest_key(table) + 1
        write_stats = write_table(
            rows, table, f"{self.location}/{load_folder}", checked, partitions
        )
        added = self._written_folders(load_folder) if write_stats.rows else {}
        replaced, retained = self._split_folders(table, set(paths_to_replace))
        return Load(
            table,
            added,
            replaced,
            write_stats.rows,
            range(next_key, write_stats.highest_key + 1),
            retained,
        )

    def stage_rewrite(
        self,
        table: Table,
        rows: DataFrame,
        files: Collection[str],
        partitions: Collection[int] | None = None,
    ) -> Load:
        """Stage rows that replace the entire contents of the given files, skipping validation."""
        active_paths = self.folders(table)
        expected_partitions = {
            active_paths.get(_find_containing_folder(file, active_paths))
            for file in files
        }.union(partitions or ())
        return self.stage(
            table, rows, files, checked=False, partitions=expected_partitions
        )

    def publish(self, *loads: Load, marks: Mapping[str, Any] | None = None) -> None:
        """Atomically commit staged loads and progress markers."""
        if not marks and not any(load.added or load.replaced for load in loads):
            return
        with self._lock:
            entries = dict(self._listing.tables)
            for load in loads:
                entries[load.table.name] = _apply_load(entries[load.table.name], load)
            self._listing = commit_manifest(
                self._root, self._listing, entries, marks or {}
            )

    def append(self, table: Table, rows: DataFrame, checked: bool = True) -> int:
        """Append rows to a table and return the number of rows written."""
        load = self.stage(table, rows, checked=checked)
        self.publish(load)
        return load.rows

    def replace(self, table: Table, rows: DataFrame, checked: bool = True) -> int:
        """Overwrite a table and return the number of rows written."""
        load = self.stage(table, rows, self.folders(table), checked)
        self.publish(load)
        return load.rows

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet data in place, without copying or validation. It must not change afterwards."""
        self.create(*paths)
        self.publish(
            *(
                Load(table, {Folder(self.spark, path).path: None})
                for table, path in paths.items()
            )
        )

    def compact(self, table: Table) -> None:
        """Compact a table built from many small loads into fewer, evenly sized files."""
        self.replace(table, rebalance(self.read(table), table), checked=False)

    def merge_small_folders(self, table: Table) -> None:
        """Compact small folders to limit the partition fragmentation caused by frequent appends.

        A folder larger than all smaller ones combined is skipped, so a row is rewritten only when
        its folder at least doubles in size.
        """
        folders_by_partition = defaultdict(lambda: defaultdict(list))
        for path, partition in self.folders(table).items():
            folders_by_partition[partition][re.sub("/part-[^/]*$", "", path)].append(
                path
            )
        for folders in folders_by_partition.values():
            if len(folders) > MAX_FOLDERS_PER_PARTITION:
                sizes = {
                    folder: Folder(self.spark, folder).size() for folder in folders
                }
                while 2 * max(sizes.values(), default=0) > sum(sizes.values()):
                    del sizes[max(sizes, key=sizes.get)]
                paths_to_compact = [
                    path for folder in sizes for path in folders[folder]
                ]
                self.publish(
                    self.stage(
                        table,
                        rebalance(self.read_files(table, paths_to_compact), table),
                        paths_to_compact,
                        checked=False,
                    )
                )

    def retired_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced folders and files: those replaced, or staged but never published."""
        active_paths = {
            path for entry in self._listing.tables.values() for path in entry.folders
        }
        load_folders = [
            self._written_folders(f"{table.name}/{name}")
            for name in self._root.names(table.name)
        ]
        unreferenced = {
            path for folders in load_folders for path in folders
        } - active_paths
        partially_active = unreferenced & {
            path.rpartition("/")[0] for path in active_paths
        }
        return sorted(
            (unreferenced - partially_active).union(
                self._files_in(table, partially_active)
            )
            - active_paths
        )

    def _entry(self, table: Table) -> ManifestEntry:
        if not self.exists(table):
            raise MissingTable(table.name, self.location)
        entry = self._listing.tables[table.name]
        if entry.partition_by != table.partition_by:
            raise ValueError(
                f"{table.name} is stored in partitions of {entry.partition_by}, not {table.partition_by}"
            )
        return entry

    def _files_in(self, table: Table, folders: Collection[str]) -> list[str]:
        return (
            uris_to_paths(self.read_files(table, folders).inputFiles())
            if folders
            else []
        )

    def _split_folders(
        self, table: Table, paths_to_replace: set[str]
    ) -> tuple[set[str], dict[str, int | None]]:
        """Return the active folders that match or contain any of the paths, and the files to retain from them."""
        active_paths = self.folders(table)
        affected_folders = {
            _find_containing_folder(path, active_paths) for path in paths_to_replace
        }
        retained_files = (
            file
            for file in self._files_in(table, affected_folders - paths_to_replace)
            if file not in paths_to_replace
        )
        return affected_folders, {
            file: active_paths[_find_containing_folder(file, active_paths)]
            for file in retained_files
        }

    def _written_folders(self, load_folder: str) -> dict[str, int | None]:
        path = f"{self.location}/{load_folder}"
        values = [
            entry.split("=")[1]
            for entry in self._root.names(load_folder)
            if entry.startswith(f"{PARTITION_COLUMN}=")
        ]
        partition_folders = {
            f"{path}/{PARTITION_COLUMN}={value}": (
                int(value) if value[-1].isdigit() else None
            )
            for value in values
        }
        return partition_folders or {path: None}


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct source file paths of rows from ``read_with_files``.

    The result is bounded by the number of files that Spark has already listed for the scan.
    """
    return uris_to_paths(
        uri for (uri,) in rows.select(FILE_COLUMN).distinct().collect()
    )


def uris_to_paths(uris: Iterable[str]) -> list[str]:
    """Normalise Spark file URIs to the store's path format and sort them."""
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)


def _find_containing_folder(path: str, active_paths: Collection[str]) -> str:
    """Return the active folder containing a path, or the path itself if there is none."""
    folder = path
    while folder and folder not in active_paths:
        folder = folder.rpartition("/")[0]
    return folder or path


def _apply_load(entry: ManifestEntry, load: Load) -> ManifestEntry:
    """Return the manifest entry with a load applied.

    Raise ``ConcurrentWrite`` if a conflicting load has been applied since this one was staged.
    """
    if not entry.folders.keys() >= set(load.replaced):
        raise ConcurrentWrite(
            f"{load.table.name} was rewritten after this load read it"
        )
    if load.new_keys and load.new_keys[0] <= entry.highest_key:
        raise ConcurrentWrite(
            f"another load has issued the same keys of {load.table.name}"
        )
    retained_folders = {
        path: part for path, part in entry.folders.items() if path not in load.replaced
    }
    highest_key = load.new_keys[-1] if load.new_keys else entry.highest_key
    return replace(
        entry,
        folders={**retained_folders, **load.spared, **load.added},
        highest_key=highest_key,
    )
