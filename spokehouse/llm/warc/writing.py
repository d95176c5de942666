"""Write pages to WARC packages, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    when,
)

from spokehouse.llm.columns import named, utf8_bytes
from spokehouse.llm.warc.reading import MANIFEST, list_packages
from spokehouse.llm.warc.records import Page, escape_field, format_record
from spokehouse.llm.warc.storage import open_for_writing
from spokehouse.llm.workers import map_partitions
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.sources.files import Folder
from spokehouse.sources.scratch import snapshot

WARC_NAME = "data.warc.gz"


def write_packages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per page to packages in a new folder, and return their paths as ``list_packages`` does.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisits. Rows that share that id or have a null id are also written as
    responses. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters
    in URLs are percent-encoded. Pages are never truncated, other columns are ignored, and empty input produces no
    packages.

    Each task attempt uses unique file names, which Spark commits to the folder's manifest.
    Orphaned files from failed attempts are therefore never read.
    """
    spark = pages.sparkSession
    payload = utf8_bytes(named(html_column))
    hashed_df = pages.select(
        named(id_column).alias("id"),
        coalesce(make_valid_utf8(named(url_column)), lit("about:blank")).alias("url"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    digests_df = snapshot(
        hashed_df.where(F.length("payload") >= min_revisit_bytes).select("id", "digest")
    )
    id_bounds_df = digests_df.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    originals_df = snapshot(id_bounds_df.where("first_id < last_id").drop("last_id"))
    is_revisit = col("id") > col("first_id")
    records_df = lookup(
        hashed_df, originals_df, ["digest"], hot=HotKeys(hashed_df, "id")
    ).select(
        col("id").cast("string"),
        "url",
        _record_id(col("id")),
        when(is_revisit, _record_id(col("first_id"))),
        concat(lit("sha256:"), "digest"),
        when(is_revisit, None).otherwise(col("payload")),
    )

    target = Folder(spark, folder)
    target.make()
    write = partial(
        _write_task,
        target.path,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        package_records,
    )
    map_partitions(records_df.toDF(*Page._fields), write, "name string").write.parquet(
        f"{target.path}/{MANIFEST}"
    )
    return list_packages(spark, folder)


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without reading that record."""
    md5_hex = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_task(
    folder: str, captured_at: datetime, package_records: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    pages = map(Page._make, rows)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        _write_package(
            f"{folder}/{name}",
            chain([first_page], islice(pages, package_records - 1)),
            captured_at,
        )
        yield (name,)


def _write_package(uri: str, pages: Iterable[Page], captured_at: datetime) -> None:
    """Stream records to a package. Only the index lines are held in memory, because they must be sorted."""
    index_lines = []
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = format_record(page, date)
            index_lines.append(_format_index_line(page, timestamp, offset, len(record)))
            offset += len(record)
            yield record

    with open_for_writing(uri) as file, zipfile.ZipFile(file, "w") as package:
        resources = [_add_member(package, f"archive/{WARC_NAME}", iter_records())]
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        descriptor = {
            "profile": "data-package",
            "created": date,
            "resources": resources,
        }
        _add_member(
            package, "datapackage.json", [json.dumps(descriptor, indent=1).encode()]
        )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            member.write(chunk)
    name = path.rpartition("/")[2]
    size = package.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _format_index_line(page: Page, timestamp: str, offset: int, length: int) -> bytes:
    url = escape_field(page.url)
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    sort_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    fields = {
        "url": url,
        "mime": "warc/revisit" if page.refers_to else "text/html",
        "status": 200,
        "digest": page.payload_digest,
        "offset": offset,
        "length": length,
        "filename": WARC_NAME,
    }
    return f"{sort_key} {timestamp} {json.dumps(fields)}\n".encode()
