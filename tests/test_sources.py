import gzip
from datetime import date
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader, DataFrameWriter

from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_TYPES,
    FEEDBACKS,
    MAINTENANCE,
    RENTALS,
    UPLOAD_LINES,
    USER_CHANGES,
    USERS,
)
from spokehouse.plans.source_snapshot import import_source
from spokehouse.sources.csv_files import read_csv, write_csv
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.operational import JdbcDatabase, ParquetSource
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.uploads import parse_lines, read_uploads
from tests.building import (
    make_df,
    job,
    make_rental,
    collect_sorted,
    user,
    write_tables,
    write_uploads,
)

SPECIAL_CHARS = '",\\\r\n \t#\x00\ufeffa🚲'

# Synthetic CSV lines, most deliberately corrupted, mapped to their first validation error (None if valid).
JOB_LINES = {
    '1,2,"Quay, north","said ""ok""",1/5/2024,,1.005': None,
    '1,2,Quay,"",2024-01-05,2024-01-06,7': None,
    "": "malformed",
    "1,2,Quay,x,2024-01-05,,7,": "malformed",
    '1,2,Qu"ay,x,2024-01-05,,7': "malformed",
    '1,2,"Quay" ,x,2024-01-05,,7': "malformed",
    '1,2,Quay,x,2024-01-05,,"7': "malformed",
    "1,2,Quay,,2024-01-05,,7": "job_description: missing",
    " 1,2,Quay,x,2024-01-05,,7": "maintenance_id: unreadable",
    "1,9223372036854775808,Quay,x,2024-01-05,,7": "bike_serial_number: out_of_range",
    "1,2,Quay,x,02/30/2024,,7": "date_start: unreadable",
    '1,2,Quay,x,2024-01-05,"",7': "date_end: unreadable",
    "1,2,Quay,x,2024-01-05,,99999999.995": "job_cost: out_of_range",
    f"1,2,{'q' * 256},x,2024-01-05,,7": "station_name: too_long",
    '1,2,Quay,"' + 'a""' * 200_000 + '",2024-01-05,,7': None,
}


def test_lines_are_parsed_strictly(spark):
    lines = make_df(
        spark, UPLOAD_LINES, *(("f", n, line) for n, line in enumerate(JOB_LINES))
    )
    parsed = collect_sorted(parse_lines(lines, MAINTENANCE))
    assert [row[-1] for row in parsed] == list(JOB_LINES.values())
    assert parsed[0][2:-1] == (
        1,
        2,
        "Quay, north",
        'said "ok"',
        date(2024, 1, 5),
        None,
        Decimal("1.01"),
    )
    assert parsed[1][5] == ""


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    folder = write_uploads(
        tmp_path, {"bike_types/a b+%.csv": [f"{n},1.00" for n in range(2, 3000)]}
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    uploads = read_uploads(spark, folder, BIKE_TYPES)
    records = collect_sorted(
        uploads.records, "line_no", "bike_type", "file_name", "file_is_sound"
    )
    assert records == [
        (n, str(n), "bike_types/a b+%.csv", True) for n in range(2, 3000)
    ]
    assert collect_sorted(uploads.files) == [("bike_types/a b+%.csv", 2998)]


def test_bad_record_in_one_split_invalidates_entire_file(spark, tmp_path, configure):
    valid_lines = [f"{n},1.00" for n in range(500)]
    folder = write_uploads(
        tmp_path,
        {
            "bike_types/a.csv": valid_lines,
            "bike_types/b.csv": [*valid_lines, "", *valid_lines],
        },
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    counts_df = (
        read_uploads(spark, folder, BIKE_TYPES)
        .records.groupBy("file_name", "file_is_sound")
        .count()
    )
    assert collect_sorted(counts_df) == [
        ("bike_types/a.csv", True, 500),
        ("bike_types/b.csv", False, 1001),
    ]


def test_read_uploads_handles_crlf_missing_trailing_newline_and_gzip(spark, tmp_path):
    (tmp_path / "bike_types").mkdir()
    (tmp_path / "bike_types/a.csv").write_bytes(b"\xef\xbb\xbfheader\r\nx\ry,1\r\nz,2")
    (tmp_path / "bike_types/b.csv.gz").write_bytes(gzip.compress(b"header\nw,3\n"))
    records = collect_sorted(
        read_uploads(spark, str(tmp_path), BIKE_TYPES).records,
        "hourly_rate",
        "bike_type",
        "problem",
    )
    assert records == [(1, "x\ry", None), (2, "z", None), (3, "w", None)]


def test_read_uploads_distinguishes_files_by_subfolder_and_requires_utf8(
    spark, tmp_path
):
    write_uploads(
        tmp_path, {"bike_types/may/a.csv": ["Vélo,1"], "bike_types/june/a.csv": []}
    )
    (tmp_path / "bike_types/june/a.csv").write_bytes(
        "header\nVélo,1\n".encode("latin-1")
    )
    records = collect_sorted(
        read_uploads(spark, str(tmp_path), BIKE_TYPES).records, "file_name", "problem"
    )
    assert records == [
        ("bike_types/june/a.csv", "malformed"),
        ("bike_types/may/a.csv", None),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text(SPECIAL_CHARS, max_size=6), min_size=40, max_size=60)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    rows = [(n, n, "007", None, text) for n, text in enumerate(texts)]
    folder = new_scratch_path(spark, "csv")
    write_csv(make_df(spark, FEEDBACKS, *rows), FEEDBACKS, folder)
    assert collect_sorted(read_csv(spark, FEEDBACKS, folder)) == rows


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = (
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    )
    rows = [(n, n, text, None, text) for n, text in enumerate(texts)]
    write_csv(make_df(spark, FEEDBACKS, *rows), FEEDBACKS, str(tmp_path / "out"))
    assert collect_sorted(read_csv(spark, FEEDBACKS, str(tmp_path / "out"))) == rows


def test_csv_round_trip_preserves_timestamps_and_decimals(spark, odd_exports, tmp_path):
    rentals = ParquetSource(spark, odd_exports).read(RENTALS)
    write_csv(rentals, RENTALS, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, RENTALS, str(tmp_path / "out"))
    ) == collect_sorted(rentals)


@pytest.mark.parametrize(
    "line", ["1,1,007,five,fine", "1,x,007,5,fine", "1,1,007,5", "1,1,007,5,fine,more"]
)
def test_read_csv_raises_on_malformed_record(spark, tmp_path, line):
    with pytest.raises(LoadRefused):
        read_csv(
            spark,
            FEEDBACKS,
            write_uploads(tmp_path, {"a.csv": ["2,1,007,5,fine", line]}),
        )


def test_snapshot_is_fully_replaced_and_isolated_from_source_changes(
    spark, store, tmp_path
):
    exports = ParquetSource(spark, str(tmp_path / "exports"))
    for phone in ("1", "2"):
        write_tables(tmp_path / "exports", {USERS: [user(phone)]})
        imported = import_source(exports, store, [USERS])
    write_tables(tmp_path / "exports", {USERS: []})
    assert collect_sorted(imported.read(USERS)) == [user("2")]


@pytest.mark.parametrize("immutable", [False, True])
def test_reimport_picks_up_new_export_partitions(spark, store, tmp_path, immutable):
    exports = ParquetSource(spark, str(tmp_path / "exports"), immutable)
    for row in (user("1", "Ann"), user("2", "Bo")):
        make_df(spark, USERS, row).write.mode("append").partitionBy(
            "user_name"
        ).parquet(exports.path(USERS))
        imported = import_source(exports, store, [USERS])
    assert collect_sorted(imported.read(USERS)) == [user("1", "Ann"), user("2", "Bo")]


def test_store_snapshot_is_zero_copy_and_immutable(spark, store):
    store.create(USERS)
    store.append(USERS, make_df(spark, USERS, user("1")))
    imported = import_source(store, store, [USERS])
    assert imported.read(USERS).inputFiles() == store.read(USERS).inputFiles()
    store.replace(USERS, make_df(spark, USERS, user("2")))
    assert collect_sorted(imported.read(USERS)) == [user("1")]
    assert store.retired_folders(USERS) == []


def test_only_allowed_tables_are_imported(spark, store, odd_exports):
    with pytest.raises(PermissionError):
        import_source(ParquetSource(spark, odd_exports), store, [USER_CHANGES])


@pytest.fixture
def jdbc(monkeypatch) -> SimpleNamespace:
    """Stub out the database: record reader and writer options in ``requests`` and serve reads from ``answers``."""
    stub = SimpleNamespace(requests=[], answers=[])
    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(
            io_class,
            "options",
            lambda self, **options: stub.requests.append(options) or self,
        )
    monkeypatch.setattr(DataFrameReader, "load", lambda self: stub.answers.pop(0))
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    return stub


def test_jdbc_read_is_partitioned_by_key_range(spark, jdbc):
    jdbc.answers += [
        create_small_df(spark, [(3, 90)], "lo int, hi int"),
        make_df(spark, RENTALS, make_rental(3)),
    ]
    # The URL and password are dummy test values.
    database = JdbcDatabase(
        spark,
        "jdbc:made-up://db.invalid",
        {"password": "made-up"},
        {"rentals": "hire.rides"},
        4,
    )
    assert collect_sorted(database.read(RENTALS)) == [make_rental(3)]
    expected_options = {
        "dbtable": "hire.rides",
        "partitionColumn": "rental_id",
        "lowerBound": 3,
        "upperBound": 90,
    }
    assert (
        jdbc.requests[1].items()
        >= (expected_options | {"numPartitions": 4, "password": "made-up"}).items()
    )
    assert "made-up" not in repr(database)


def test_jdbc_string_key_partitions_are_balanced_and_cover_each_row_once(
    spark, monkeypatch
):
    """Run the generated SQL against in-process DuckDB instead of an external database."""
    users = pa.table(
        {
            "user_phone": [
                None,
                *(f"{n:03d}'" for n in range(299)),
                *(f"\\{n}" for n in range(100)),
            ]
        }
    )
    connection = duckdb.connect().register("users", users)
    partition_sizes = []

    def fake_jdbc(self, url, table, predicates, properties):
        partition_sizes.extend(
            len(connection.sql(f"FROM {table} WHERE {predicate}"))
            for predicate in predicates
        )
        return make_df(spark, USERS)

    def fake_load(self, query):
        return spark.createDataFrame(connection.sql(query).to_arrow_table())

    monkeypatch.setattr(JdbcDatabase, "_load", fake_load)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    JdbcDatabase(spark, "jdbc:made-up://db.invalid", connections=4).read(USERS)
    assert partition_sizes == [101, 100, 199]


def test_jdbc_read_maps_column_names_and_fills_missing_recorded_at(spark, jdbc):
    column_mapping = {"job_description": "description", "job_cost": "cost"}
    jobs = (
        make_df(spark, MAINTENANCE, job(1))
        .withColumnsRenamed(column_mapping)
        .drop("recorded_at")
    )
    jdbc.answers += [create_small_df(spark, [(1, 1)], "lo int, hi int"), jobs]
    [row] = collect_sorted(
        JdbcDatabase(spark, "jdbc:made-up://db.invalid", names=column_mapping).read(
            MAINTENANCE
        )
    )
    assert row[:-1] == job(1)[:-1] and row[-1] is not None


def test_jdbc_write_respects_connection_limit(spark, jdbc):
    database = JdbcDatabase(
        spark,
        "jdbc:made-up://db.invalid",
        names={"users": "hire.riders"},
        connections=4,
    )
    database.write(USERS, make_df(spark, USERS, user("1")))
    assert (
        jdbc.requests[0].items()
        >= {"dbtable": "hire.riders", "numPartitions": 4}.items()
    )
