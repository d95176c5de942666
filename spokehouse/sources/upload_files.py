"""List and scan uploaded files, including empty and hidden ones.

An upload is either a single file or an ``upload=<name>`` directory of part files concatenated in name order, which
is how a Spark job writes a large upload. Files are listed explicitly because Spark's scan skips empty files and
files whose names start with an underscore or a dot.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when

from spokehouse.session import default_settings
from spokehouse.sources.files import Folder, is_hidden
from spokehouse.sources.frames import create_small_df, union_all

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# Success markers and temporary directories that a Spark job writes alongside its output.
JOB_MARKER_PATTERN = re.compile("(^|/)(_SUCCESS$|_temporary/)")


class UploadFile(NamedTuple):
    """An uploaded file or part file. ``name`` identifies the upload it belongs to."""

    name: str
    path: str
    is_hidden: bool


def list_uploads(
    spark: SparkSession, location: str, prefix: str = ""
) -> list[UploadFile]:
    """Recursively list files, named by ``prefix`` plus their relative path. ``location`` may also be a single file."""
    root, files = Folder(spark, location), []
    for path in root.paths():
        relative_path = (
            path.rpartition("/")[2]
            if path == root.path
            else path.removeprefix(f"{root.path}/")
        )
        multipart_match = re.search(r"(?:^|/)upload=([^/]+)/[^/]+$", relative_path)
        name = unquote(multipart_match[1]) if multipart_match else relative_path
        if not JOB_MARKER_PATTERN.search(relative_path):
            files.append(UploadFile(prefix + name, path, is_hidden(relative_path)))
    return files


def upload_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for scanning and parsing many small files. Explicit settings take precedence."""
    settings = {
        # Avoid launching one listing task per file or directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The JVM does not JIT-compile larger methods, and the generated parsing and validation code can exceed this.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    return default_settings(spark, settings)


def scan_uploads(
    spark: SparkSession, files: Sequence[UploadFile], folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the files' lines with source metadata, and a lookup from path to ``file_name``.

    Pass ``folder`` when ``files`` covers its entire contents, so Spark does not have to check each path separately.
    Hidden files are read in place through non-hidden aliases in a Hadoop ViewFs mount table.
    """
    mount = f"spokehouse{uuid.uuid4().hex}"
    links = {
        file.path: f"/{index}{_compression_suffix(file.path)}"
        for index, file in enumerate(files)
        if file.is_hidden
    }
    aliases = {path: f"viewfs://{mount}{link}" for path, link in links.items()}
    mount_options = {
        f"fs.viewfs.mounttable.{mount}.link.{link}": quote(path, safe="/:@")
        for path, link in links.items()
    }

    def scan(paths: Iterable[str], options: dict[str, str]) -> DataFrame:
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return with_source_metadata(
            spark.read.options(**TEXT_OPTIONS, **options).text(escaped_paths)
        )

    visible_paths = [file.path for file in files if not file.is_hidden]
    scans = [scan([folder] if folder and visible_paths else visible_paths, {})]
    if aliases:
        scans.append(scan(aliases.values(), mount_options))
    names = [(aliases.get(file.path, file.path), file.name) for file in files]
    return union_all(scans), create_small_df(
        spark, names, "_plain_path string, file_name string"
    )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return lines stripped of their LF or CRLF ending, with their source ``_path`` and ``_split`` offset."""
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def _compression_suffix(path: str) -> str:
    """Return the file extension, which Spark uses to detect the compression codec."""
    return "".join(re.findall(r"\.[a-z0-9]+$", path))
