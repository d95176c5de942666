"""All pages, URLs and corrupt files in this module are synthetic test data."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from spokehouse.llm.warc import writing
from spokehouse.llm.warc.reading import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from spokehouse.llm.warc.records import parse_record
from spokehouse.llm.warc.writing import write_packages
from spokehouse.llm.warc.zip_directory import (
    CorruptArchiveError,
    read_member_lines,
    read_members,
)
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def read_warc_records(spark, directory):
    return read_records(read_index(list_packages(spark, str(directory))))


def make_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_warc_record(
    block: bytes,
    record_type: str = "response",
    content_type: str = "application/http;msgtype=response",
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_index_line(file_name: str, offset: int, length: int) -> bytes:
    fields = {"filename": file_name, "offset": str(offset), "length": length}
    return f"test,example)/ 20240101 {json.dumps(fields)}\n".encode()


@pytest.mark.parametrize("zip64_from", [10, 2**31])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\5\6 looks like the end of a directory, PK\5\6"]
)
def test_reads_members_from_zip_and_zip64_central_directories(
    monkeypatch, zip64_from, comment
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "empty": b"",
        "störed": b"a\nb" * 500_000,
        "deflated": b"line\n" * 500_000,
    }
    data = make_zip(members, ["deflated"], comment)
    assert (b"PK\6\6" in data) == (zip64_from == 10)
    file = pa.BufferReader(data)
    assert {
        member.name: b"\n".join(read_member_lines(file, member))
        for member in read_members(file)
    } == members


def test_reads_member_at_offset_above_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(2**32 + 5)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        [member] = read_members(file)
        assert (
            member.start > 2**32
            and file.read_at(member.packed_size, member.start) == b"away"
        )


@pytest.mark.parametrize(
    "damage",
    [lambda data: b"", lambda data: data[:-3], lambda data: data.replace(b"ok", b"no")],
)
def test_detects_corrupt_archive(damage):
    file = pa.BufferReader(damage(make_zip({"name": b"ok"})))
    with pytest.raises(CorruptArchiveError):
        [list(read_member_lines(file, member)) for member in read_members(file)]


def test_parses_records_from_third_party_crawlers():
    chunked_header = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert parse_record(
        make_warc_record(chunked_header + b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n")
    )[-3:] == (404, None, b"abc")
    assert (
        parse_record(make_warc_record(chunked_header + b"<p>joined already")).payload
        == b"<p>joined already"
    )
    assert parse_record(make_warc_record(b"HTTP/ text", "resource", "text/plain"))[
        -3:
    ] == (None, "text/plain", b"HTTP/ text")
    with pytest.raises(CorruptArchiveError):
        parse_record(make_warc_record(b"cut short")[:-8])


def test_reads_third_party_package_using_its_indexes(spark, tmp_path):
    uncompressed = make_warc_record(b"HTTP/1.1 200 OK\r\n\r\nplain")
    compressed = gzip.compress(make_warc_record(b"HTTP/1.1 200 OK\r\n\r\npacked"))
    members = {
        "indexes/a.cdxj": make_index_line("a.warc", 100_000, len(uncompressed))
        + make_index_line("archive/a.warc", 0, len(uncompressed)),
        "archive/a.warc": uncompressed.ljust(100_000) + uncompressed,
        "archive/b.warc.gz": compressed,
        "indexes/b.cdx.gz": gzip.compress(b"!meta 0 {}\n")
        + gzip.compress(make_index_line("b.warc.gz", 0, len(compressed))),
    }
    (tmp_path / "a b%20c").mkdir()
    (tmp_path / "a b%20c" / "crawl.wacz").write_bytes(
        make_zip(members, ["indexes/a.cdxj"])
    )
    assert collect_sorted(read_warc_records(spark, tmp_path), "payload") == [
        (b"packed",),
        (b"plain",),
        (b"plain",),
    ]


@pytest.mark.parametrize(
    "members",
    [{"a.warc": b"x"}, {"a.warc": b"x", "a.cdxj": make_index_line("a.warc", 0, 1)}],
)
def test_package_without_random_access_raises_error_with_file_name(
    spark, tmp_path, members
):
    (tmp_path / "bad.zip").write_bytes(make_zip(members, ["a.warc"]))
    with pytest.raises(PythonException, match="bad.zip"):
        read_warc_records(spark, tmp_path).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (n, f"https://example.test/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n"] * 2)
    ]
    write_packages(
        with_conflicting_columns(make_pages_df(spark, rows)).repartition(2),
        str(tmp_path / "a b"),
        package_records=5,
    )
    records_df = resolve_revisits(
        with_conflicting_columns(read_warc_records(spark, tmp_path / "a b")), "payload"
    )
    restored_df = records_df.selectExpr(
        "bigint(page_id)", "url", "string(coalesce(original.payload, payload))"
    )
    assert collect_sorted(restored_df) == [
        (n, url, html or "") for n, url, html in rows
    ]
    assert_conflicting_columns_preserved(records_df)


def test_revisits_deduplicate_only_large_payloads_and_reference_min_page_id(
    spark, configure, tmp_path
):
    configure(NO_BROADCAST_SETTINGS)
    large_payload, small_payload = "é" * 50, "x" * 99
    rows = [(n, None, large_payload) for n in (None, 3, 3, 10, 10)] + [
        (n, "a b\r\nWARC-Type: revisit", small_payload) for n in (1, 2)
    ]
    write_packages(make_pages_df(spark, rows), str(tmp_path))
    records_df = resolve_revisits(read_warc_records(spark, tmp_path), "page_id")
    assert collect_sorted(
        records_df.selectExpr(
            "int(page_id)", "url", "record_type", "original.page_id", "length(payload)"
        )
    ) == [
        (None, "about:blank", "response", None, 100),
        *((n, "a%20b%0D%0AWARC-Type:%20revisit", "response", None, 99) for n in (1, 2)),
        *[(3, "about:blank", "response", None, 100)] * 2,
        *[(10, "about:blank", "revisit", "3", 0)] * 2,
    ]


def test_package_supports_standard_tools_and_single_record_lookup(spark, tmp_path):
    rows = [(n, f"https://example.test/{n}", f"<p>{n}") for n in range(30)]
    index_df = read_index(
        write_packages(make_pages_df(spark, rows).coalesce(1), str(tmp_path))
    )
    assert collect_sorted(
        read_records(index_df.where(col("url").endswith("/17"))), "payload"
    ) == [(b"<p>17",)]
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 30
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_ignores_packages_from_failed_task_attempts(spark, monkeypatch, tmp_path):
    write_task = writing._write_task

    def fail_first_attempt(*args):
        yield from write_task(*args)
        if not TaskContext.get().attemptNumber():
            raise OSError("stopped by the test")

    monkeypatch.setattr(writing, "_write_task", fail_first_attempt)
    write_packages(
        make_pages_df(spark, [(1, "u", "a"), (2, "u", "b")]).coalesce(1), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.wacz"))) == 2
    assert collect_sorted(read_warc_records(spark, tmp_path), "page_id") == [
        ("1",),
        ("2",),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        read_records(
            read_index(write_packages(make_pages_df(spark, []), str(tmp_path)))
        ).collect()
        == []
    )
