import gzip
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from spokehouse.analytics.reports import maintenance_report, rental_report
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    OPERATIONAL_TABLES,
    PAYMENTS,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.table import IDS_PER_BLOCK, Table
from spokehouse.model.warehouse import FACT_MAINTENANCE, FACT_RENTALS
from spokehouse.plans.facts import BIKE_TOTALS, RIDER_TOTALS
from spokehouse.plans.ingest import UPLOAD_LOG, ingest_files, ingest_uploads
from spokehouse.plans.refresh import refresh_warehouse
from spokehouse.queries.common import create_store_from_exports, create_upload_folder
from spokehouse.queries.expected import load_expected_sql
from spokehouse.queries.ingest import CHILD_FIRST_TABLES, upload_retry_passes
from spokehouse.sources.store import Store
from tests.building import (
    NOON,
    make_df,
    make_rental,
    collect_sorted,
    user,
    write_uploads,
)
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.failing import stopping_at
from tests.watching import watched


def make_user_line(phone: str, name: str = "Ann", email: str = "") -> str:
    return f"{phone},{name},{email},1/10/2023,1990-05-01"


def test_initial_load_completes_in_one_pass_and_is_idempotent(store, tmp_path):
    files = {
        "payments/a.csv": ["1,1,5.00,2024-04-05 12:10:00,card"],
        "rentals/a.csv": ['1,007,1,"Quay, north",2024-04-05 12:00:00,,'],
        "bikes/a.csv": ["1,City,Mk1,available"],
        "bike_types/a.csv": ["City,6"],
        "stations/a.csv": ['"Quay, north",1 Row,5'],
        "users/a.csv": [make_user_line("007")],
    }
    folder = write_uploads(tmp_path / "uploads", files)
    for rows_added in (1, 0):
        assert (
            collect_sorted(ingest_uploads(store, folder), "outcome", "rows_added")
            == [("accepted", rows_added)] * 6
        )
    assert collect_sorted(store.read(USERS)) == [user("007")]


def test_logs_file_outcomes_and_keeps_first_record_per_key(spark, store, tmp_path):
    store.create(USERS)
    store.append(USERS, make_df(spark, USERS, user("1", "Stored", "one@x.example")))
    files = {
        "users/a.csv": [
            make_user_line("9", email="nine@x.example"),
            make_user_line("8", name=""),
        ],
        "users/b.csv": [
            make_user_line("1", "Resent", "one@x.example"),
            make_user_line("2", "First"),
            make_user_line("2", "Second"),
        ],
        "users/c.csv": [
            make_user_line("2", "Later"),
            make_user_line("3", email="nine@x.example"),
        ],
        "users/d.csv": [
            make_user_line("4"),
            make_user_line("5", email="one@x.example"),
        ],
        "users/e.csv": [make_user_line("6", email="nine@x.example")],
        "users/f.csv": [],
    }
    log_df = ingest_uploads(store, write_uploads(tmp_path / "uploads", files))
    assert collect_sorted(
        log_df, "file_name", "records", "outcome", "reason", "rows_added"
    ) == [
        ("users/a.csv", 2, "bad_record", "line 3: user_name: missing", 0),
        ("users/b.csv", 3, "accepted", None, 1),
        ("users/c.csv", 2, "accepted", None, 1),
        ("users/d.csv", 2, "not_unique", "line 3: email is taken", 0),
        ("users/e.csv", 1, "not_unique", "line 2: email is taken", 0),
        ("users/f.csv", 0, "accepted", None, 0),
    ]
    assert collect_sorted(store.read(USERS), "user_phone", "user_name") == [
        ("1", "Stored"),
        ("2", "First"),
        ("3", "Ann"),
    ]


def test_foreign_keys_are_checked_only_for_insert_candidates(store, tmp_path):
    files = {
        "bike_types/a.csv": ["City,6"],
        "bikes/a.csv": ["1,City,Mk1,available", "1,Unheard,Mk1,available"],
        "bikes/b.csv": ["2,City,Mk1,available", "3,city,Mk1,available"],
    }
    log_df = ingest_uploads(
        store, write_uploads(tmp_path / "uploads", files), [BIKES, BIKE_TYPES, STATIONS]
    )
    assert collect_sorted(
        log_df.where("outcome = 'orphan'"), "file_name", "reason"
    ) == [("bikes/b.csv", "line 3: bike_type is not in bike_types")]
    assert collect_sorted(store.read(BIKES)) == [(1, "City", "Mk1", "available")]


def test_primary_and_foreign_key_checks_span_partitions(spark, store, tmp_path):
    next_block_id = IDS_PER_BLOCK
    store.create(RENTALS, PAYMENTS)
    store.append(
        RENTALS, make_df(spark, RENTALS, make_rental(1), make_rental(next_block_id))
    )
    store.append(PAYMENTS, make_df(spark, PAYMENTS, (7, 1, Decimal(5), NOON, "card")))
    files = {
        "rentals/a.csv": [f"{next_block_id},1,1,Quay,2024-04-05 12:00:00,,"],
        "payments/a.csv": [
            f"{payment_id},{next_block_id},5,2024-04-05 12:00:00,cash"
            for payment_id in (7, 8)
        ],
    }
    log_df = ingest_uploads(store, write_uploads(tmp_path / "uploads", files))
    assert collect_sorted(log_df, "outcome", "rows_added") == [
        ("accepted", 0),
        ("accepted", 1),
    ]
    assert collect_sorted(store.read(PAYMENTS), "payment_id", "rental_id") == [
        (7, 1),
        (8, next_block_id),
    ]


def test_raises_when_no_files_match_any_table(store, tmp_path):
    for folder in (
        str(tmp_path / "mistyped"),
        write_uploads(tmp_path / "flat", {"bike_types.csv": ["City,6"]}),
    ):
        with pytest.raises(FileNotFoundError):
            ingest_uploads(store, folder)
        with pytest.raises(FileNotFoundError):
            ingest_files(store, {"types.csv": BIKE_TYPES}, folder)


def test_logs_hidden_empty_and_unassigned_files(store, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "bike_types/.c [1]%.csv": ["Cargo,free"],
        "bike_types/_b.csv": [f"{n},1" for n in range(500)],
        "bike_types/_old/a.csv": ["Tandem,9"],
        "bike_types/a.csv": ["City,6"],
        "biketypes/a.csv": ["Folding,7"],
    }
    folder = write_uploads(tmp_path / "up [loads]", files)
    Path(folder, "bike_types/empty.csv").touch()
    Path(folder, "bike_types/_d.csv.gz").write_bytes(
        gzip.compress(b"header\nTrike,3\n")
    )
    assert collect_sorted(
        ingest_uploads(store, folder), "file_name", "records", "outcome", "rows_added"
    ) == [
        ("bike_types/.c [1]%.csv", 1, "bad_record", 0),
        ("bike_types/_b.csv", 500, "accepted", 500),
        ("bike_types/_d.csv.gz", 1, "accepted", 1),
        ("bike_types/_old/a.csv", 1, "accepted", 1),
        ("bike_types/a.csv", 1, "accepted", 1),
        ("bike_types/empty.csv", 0, "accepted", 0),
        ("biketypes/a.csv", 0, "unassigned", 0),
    ]


def test_ingests_individual_files_by_path(store, tmp_path):
    write_uploads(
        tmp_path, {"may/_rates.csv": ["City,6"], "june/_rates.csv": ["Cargo,9"]}
    )
    paths = [f"{tmp_path}/{month}/_rates.csv" for month in ("july", "june", "may")]
    log_df = ingest_files(store, dict.fromkeys(paths, BIKE_TYPES))
    assert collect_sorted(log_df, "file_name", "outcome") == list(
        zip(paths, ["missing", "accepted", "accepted"], strict=True)
    )


def test_flat_file_ingest_produces_expected_reports(store, tmp_path):
    files = {
        "people.csv": [
            make_user_line("01"),
            make_user_line("02", "Bo", "bo@x.example"),
        ],
        "rates.csv": ["City,6.00", "Cargo,9.50"],
        "fleet.csv": ["1,City,Mk1,available", "2,Cargo,Mk2,in_workshop"],
        "docks.csv": ['"Quay, north",1 Row,5', "Gate,2 Row,8"],
        "rides.csv": [
            '1,01,1,"Quay, north",2023-12-31 10:00:00,2023-12-31 11:00:00,6.00',
            '2,01,1,"Quay, north",2024-02-01 10:00:00,2024-02-01 10:02:30,0.25',
            '3,02,1,"Quay, north",2024-03-31 23:50:00,2024-04-01 00:20:00,3.00',
            "4,02,2,Gate,2024-05-05 09:00:00,2024-05-05 09:45:00,7.00",
            "5,01,1,Gate,2024-07-07 09:00:00,,",
        ],
        "repairs.csv": [
            "1,2,Gate,brakes,11/30/2023,12/2/2023,20",
            "2,2,Gate,chain,5/6/2024,2024-05-09,15.5",
        ],
        "paid.csv": ["1,2,0.25,2024-02-01 10:03:00,card"],
    }
    table_by_file = dict(
        zip(
            files,
            [USERS, BIKE_TYPES, BIKES, STATIONS, RENTALS, MAINTENANCE, PAYMENTS],
            strict=True,
        )
    )
    folder = write_uploads(tmp_path / "flat", files | {"notes.txt": []})
    for is_first_run in (True, False):
        expected_accepted = [
            (name, "accepted", len(lines) * is_first_run)
            for name, lines in files.items()
        ]
        log_rows = collect_sorted(
            ingest_files(store, table_by_file, folder),
            "file_name",
            "outcome",
            "rows_added",
        )
        assert log_rows == sorted([*expected_accepted, ("notes.txt", "unassigned", 0)])

    refresh_warehouse(store, store)
    assert collect_sorted(rental_report(store, 2024)) == [
        (1, "Quay, north", 2, 2, 33),
        (3, "Gate", 1, 1, None),
    ]
    assert collect_sorted(maintenance_report(store, 2024)) == [(2, "Gate", 1, 1, 3)]
    expected_totals = [
        (2, 3, 63, Decimal("6.25")),
        (3, 2, 75, Decimal("10.00")),
        (5, 3, 63, Decimal("6.25")),
    ]
    assert (
        collect_sorted(store.read(FACT_RENTALS), "rental_id", *RIDER_TOTALS)
        == expected_totals
    )
    assert collect_sorted(store.read(FACT_MAINTENANCE), *BIKE_TOTALS) == [
        (2, Decimal("35.50"), 5)
    ]


def test_interrupted_run_does_not_skip_tables_in_another_folder(store, tmp_path):
    first_batch = {
        "bike_types/a.csv": ["City,6"],
        "bikes/a.csv": ["1,City,Mk1,available"],
    }
    with stopping_at("publish", BIKE_TYPES, after=True):
        ingest_uploads(store, write_uploads(tmp_path / "monday", first_batch))
    ingest_uploads(
        store, write_uploads(tmp_path / "tuesday", {"bike_types/b.csv": ["Cargo,9"]})
    )
    assert collect_sorted(store.read(BIKE_TYPES), "bike_type") == [
        ("Cargo",),
        ("City",),
    ]


def test_restarted_run_matches_uninterrupted_run(spark, odd_exports):
    store = create_store_from_exports(spark, odd_exports, *OPERATIONAL_TABLES)
    folder = create_upload_folder(spark, odd_exports, *OPERATIONAL_TABLES)
    with stopping_at("publish", RENTALS):
        ingest_uploads(store, folder)
    store = Store(spark, store.location)
    assert store.read(UPLOAD_LOG).where("table_name = 'rentals'").isEmpty()

    log_df = ingest_uploads(store, folder).drop("reason", "run_no", "pass_no")
    assert_matches_sql(log_df.toArrow(), "ingest_all_uploads", odd_exports)


def violates_constraints(
    row: dict, table: Table, stored_values: dict[str, set], candidates: list[dict]
) -> bool:
    """Return whether a candidate row violates a foreign key or unique constraint.

    Unique columns are checked against stored values and against candidates with a different primary key.
    """
    if any(
        row[parent.key] not in stored_values[parent.key] for parent in table.parents
    ):
        return True
    for column in table.unique_columns:
        other_values = {
            other[column] for other in candidates if other[table.key] != row[table.key]
        }
        if row[column] is not None and (
            row[column] in stored_values[column] or row[column] in other_values
        ):
            return True
    return False


def retry_file_by_file(folder: str) -> list[tuple]:
    """Compute the expected retry results in plain Python from records parsed by DuckDB."""
    connection = connect_duckdb(folder)
    stored_values, records_by_file, invalid_files = (
        defaultdict(set),
        defaultdict(dict),
        set(),
    )
    for column, value in (
        connection.sql(load_expected_sql("stored_values"))
        .select("column_name, value")
        .fetchall()
    ):
        stored_values[column].add(value)
    fields = connection.sql(load_expected_sql("upload_fields")).select(
        "file_name, line_no, column_name, value, problem"
    )
    for name, line_no, column, value, error in fields.order("line_no").fetchall():
        records_by_file[name].setdefault(line_no, {})[column] = value
        invalid_files |= {name} if error else set()
    file_names = [
        name
        for (name,) in connection.sql(
            "SELECT DISTINCT file_name FROM upload_lines ORDER BY 1"
        ).fetchall()
    ]
    files_by_table = {
        table: [name for name in file_names if name.startswith(f"{table.name}/")]
        for table in CHILD_FIRST_TABLES
    }

    accepted_passes, rows_added = {}, Counter()
    for pass_no in count(1):
        previous_total = rows_added.total()
        for table in CHILD_FIRST_TABLES:
            seen_candidates, new_rows = [], {}
            for name in (
                name
                for name in files_by_table[table]
                if name not in accepted_passes and name not in invalid_files
            ):
                first_row_by_key = {
                    row[table.key]: row
                    for row in reversed(records_by_file[name].values())
                }
                candidates = [
                    row
                    for key, row in first_row_by_key.items()
                    if key not in stored_values[table.key]
                ]
                seen_candidates += candidates
                if not any(
                    violates_constraints(row, table, stored_values, seen_candidates)
                    for row in candidates
                ):
                    accepted_passes[name] = pass_no
                    new_rows = {
                        row[table.key]: (name, row) for row in candidates
                    } | new_rows
            for name, row in new_rows.values():
                rows_added[name] += 1
                for column in (table.key, *table.unique_columns):
                    stored_values[column].add(row[column])
        if rows_added.total() == previous_total:
            return sorted(
                (name, accepted_passes.get(name), rows_added[name])
                for file_names in files_by_table.values()
                for name in file_names
            )


@pytest.mark.parametrize("dataset", ["medium_exports", "odd_exports"])
def test_retry_passes_match_reference_implementation(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    expected = retry_file_by_file(folder)
    assert {None, 1, 2} <= {accepted_pass for _, accepted_pass, _ in expected}
    assert collect_sorted(upload_retry_passes(spark, folder)) == expected


def test_many_small_files_do_not_create_one_task_per_file(spark, store, tmp_path):
    num_files = 40 + 10 * spark.sparkContext.defaultParallelism
    folder = write_uploads(
        tmp_path / "flat", {f"types-{n}.csv": [f"Type {n},6"] for n in range(num_files)}
    )
    with watched(spark) as metrics:
        log_df = ingest_files(store, {"types-*": BIKE_TYPES}, folder)
    assert (
        collect_sorted(log_df, "outcome", "rows_added") == [("accepted", 1)] * num_files
    )
    assert metrics.most_stage_tasks < num_files / 2
