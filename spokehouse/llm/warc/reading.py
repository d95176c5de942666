"""Read records from WARC packages without extracting them.

``read_index`` needs only a few small reads per package. Filter its result to the records you need and pass it to
``read_records``, which fetches just their byte ranges. Reads of a single package are split across many tasks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, struct

from spokehouse.llm.columns import named, unwrap_rows, wrap_rows
from spokehouse.llm.warc.records import parse_record
from spokehouse.llm.warc.storage import open_for_reading
from spokehouse.llm.warc.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_member_lines,
    read_members,
)
from spokehouse.llm.workers import map_partitions
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.files import Folder

MANIFEST = "manifest"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Records starting in the same span of a package go to the same task, where nearby ranges are coalesced into one read.
READ_SPAN_BYTES = 4 * 2**20
MAX_SKIPPED_BYTES = 64 * 2**10

INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, timestamp string, mime string, digest string"
RECORD_SCHEMA = """
    package string, offset bigint, record_type string, record_id string, refers_to string, page_id string, url string,
    captured_at string, payload_digest string, http_status int, content_type string, payload binary
"""


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's manifest, or find ZIP files recursively if there is no manifest."""
    root = Folder(spark, folder)
    if root.exists(MANIFEST):
        manifest_df = spark.read.schema("name string").parquet(
            f"{root.path}/{MANIFEST}"
        )
        return manifest_df.select(concat(lit(f"{root.path}/"), "name").alias("package"))
    files_df = spark.read.load(
        root.path, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files_df.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the packages' index entries, including each record's ``offset`` and ``length`` within its ``package``.

    If a package is corrupt or has no index, the read fails with an error that names it.
    """
    paths = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages.sparkSession), "package")
    )
    return map_partitions(paths, _read_index_entries, INDEX_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record referenced by each index row. Revisit records have an empty payload."""
    ranges_df = index_df.select("package", "offset", "length").dropna()
    span_id = expr(f"offset div {READ_SPAN_BYTES}")
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "package", span_id
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("package", "offset"),
        _read_record_ranges,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    The struct is null if that response is not in ``records``. The input is scanned twice, so if you only need digests
    or sizes, compute them first and pass a snapshot without payloads.
    """
    responses = records.where("record_type = 'response' AND record_id IS NOT NULL")
    originals = responses.select(
        col("record_id").alias("wanted"), struct(*map(named, columns)).alias("original")
    )
    wrapped_df = wrap_rows(records, wanted=col("refers_to"), spread=col("record_id"))
    revisits = wrapped_df.where("wanted IS NOT NULL")
    resolved_df = lookup(
        revisits,
        originals.dropDuplicates(["wanted"]),
        ["wanted"],
        hot=HotKeys(revisits, "spread"),
    )
    combined_df = resolved_df.unionByName(
        wrapped_df.where("wanted IS NULL"), allowMissingColumns=True
    )
    return unwrap_rows(combined_df, {"original": col("original")})


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_for_reading(package) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise CorruptArchiveError(f"{package}: {error!r}") from error


def _read_index_entries(packages: Iterable[tuple[str]]) -> Iterator[tuple]:
    for (package,) in packages:
        with _open_package(package) as file:
            yield from ((package, *entry) for entry in _parse_package_index(file))


def _parse_package_index(file: pa.NativeFile) -> Iterator[tuple]:
    members = {member.name: member for member in read_members(file)}
    by_file_name = {
        name.rpartition("/")[2]: member for name, member in members.items()
    } | members
    indexes = [
        member for name, member in members.items() if name.endswith(INDEX_SUFFIXES)
    ]
    if not indexes:
        raise CorruptArchiveError("it has no CDXJ index")
    for line in (line for index in indexes for line in read_member_lines(file, index)):
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, fields = line.decode().split(" ", 2)
            fields = json.loads(fields)
            member, offset, length = (
                by_file_name[fields["filename"]],
                int(fields["offset"]),
                int(fields["length"]),
            )
            if (
                member.method != STORED
                or not 0 <= offset < offset + length <= member.packed_size
            ):
                raise CorruptArchiveError(
                    f"{member.name} is compressed, or lacks the range that its index gives"
                )
            yield member.start + offset, length, fields.get(
                "url"
            ), timestamp, fields.get("mime"), fields.get("digest")


def _read_record_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[tuple]:
    for package, package_ranges in groupby(ranges, itemgetter(0)):
        with _open_package(package) as file:
            for group in _coalesce_ranges(
                (offset, offset + length) for _, offset, length in package_ranges
            ):
                read_start = group[0][0]
                data = file.read_at(
                    max(end for _, end in group) - read_start, read_start
                )
                for start, end in group:
                    yield package, start, *parse_record(
                        data[start - read_start : end - read_start]
                    )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group ascending byte ranges that are close enough to fetch in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_SKIPPED_BYTES
            or start - group[0][0] >= READ_SPAN_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group
