"""File access for Python workers on the executors."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_for_reading(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def open_for_writing(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Arrow requires percent-encoding, which Hadoop omits."""
    scheme, _, rest = ("file", "", uri) if uri.startswith("/") else uri.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
