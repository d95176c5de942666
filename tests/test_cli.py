import re
from itertools import count
from pathlib import Path

import pytest

from spokehouse.cli import main
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.plans.star import load_star_schema
from spokehouse.queries.catalog import all_queries
from spokehouse.queries.common import ALLOW_UNKNOWN_TYPES_SETTINGS
from spokehouse.sources.csv_files import read_csv
from spokehouse.sources.operational import ParquetSource
from tests.building import (
    NOON,
    make_bike,
    make_change,
    make_df,
    make_rental,
    make_rental_change,
    collect_sorted,
    user,
    write_tables,
    write_uploads,
)
from tests.odd_tables import EXPORTED_TABLES

UPLOADS = {
    "users/a.csv": ["007,Ann,,01/10/2023,05/01/1990"],
    "bike_types/a.csv": ["City,6"],
    "bikes/a.csv": ["1,City,Mk1,available", "2,City,Mk1,in_workshop"],
    "stations/a.csv": ['Quay,"1 Row, Harbour",5'],
    "rentals/a.csv": [
        "1,007,1,Quay,2023-04-05 12:00:00,2023-04-05 12:10:00,1",
        "2,007,1,Quay,2024-04-05 12:00:00,2024-04-05 12:02:30,2",
        "3,007,2,Quay,2024-04-06 12:00:00,2024-04-06 12:45:00,3",
    ],
    "maintenance/a.csv": ["1,2,Quay,brakes,2024-01-15,2024-01-17,18"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command against the test store and return its output rows."""
    output_paths = (str(tmp_path / f"output-{n}") for n in count())

    def run_command(*argv: str) -> list[tuple]:
        output_path = next(output_paths)
        assert (
            main([*argv, "--store", str(tmp_path / "store"), "--output", output_path])
            == 0
        )
        return collect_sorted(spark.read.parquet(output_path))

    return run_command


def test_end_to_end_csv_ingest_reports_backfill_and_delete(run, tmp_path):
    upload_args = "--uploads", write_uploads(tmp_path / "uploads", UPLOADS)
    assert [row_count for _, row_count in run("create")] == [0] * 15
    assert run("run", *upload_args) == [(2, "Quay", 1, 1, 3)]
    assert [row[5] for row in run("ingest", *upload_args, "--tables", "rentals")] == [0]
    assert {row[2] for row in run("refresh", "--match-rule", "stored")} == {0}
    assert run("dedupe") == [("fact_maintenance", 0), ("fact_rentals", 0)]
    assert run("report", "maintenance", "--quarters", "1") == [(1, "Quay", 1, 1, 2)]
    assert run("backfill", "--years", "2023") == [(2023, 1), (2024, 1)]
    assert ("users", "email", 1, 1) in run("snapshot")
    deleted_counts = run("delete", "bikes", "--where", "bike_serial_number = 2")
    assert [row for row in deleted_counts if row[1]] == [
        ("bikes", 1),
        ("maintenance", 1),
        ("rentals", 1),
    ]
    spend_sql = "SELECT DISTINCT user_name, total_rentals_price FROM Fact_Rentals JOIN Dim_Users USING (user_id)"
    assert run("sql", spend_sql) == [("Ann", 6)]


def test_change_logs_propagate_to_downstream_tables(run, spark, store, tmp_path):
    tables = {
        USERS: [user("2")],
        BIKES: [make_bike(1)],
        RENTALS: [make_rental(1, None)],
        PAYMENTS: [(1, 1, 5, NOON, "card")],
    }
    change_logs = {
        RENTAL_CHANGES: [make_rental_change(1, 1, make_rental(1, 120))],
        BIKE_CHANGES: [make_change(1, 1, make_bike(1, "withdrawn"))],
        USER_CHANGES: [make_change(1, 1, user("1", "Late"), deleted=False)],
    }
    exports = ParquetSource(
        spark, write_tables(tmp_path / "exports", tables | change_logs)
    )
    store.adopt({table: exports.path(table) for table in tables})
    load_star_schema(
        store,
        {table: store.read(table) for table in tables},
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )

    for target in ("rentals", "bikes", "users"):
        row_counts = dict(run("merge", target, "--exports", exports.folder))
    assert (
        row_counts.items()
        >= {
            "dim_bikes_current": 1,
            "dim_bikes_history": 2,
            "dim_users_history": 2,
        }.items()
    )
    facts_sql = "SELECT user_name, duration_minutes FROM fact_rentals JOIN dim_users USING (user_id)"
    assert run("sql", facts_sql) == [("Late", 2)]
    assert ("fact_payments", 1) in run("payments")
    assert len(run("compact", "dim_users")) == 2
    assert run("sql", facts_sql) == [("Late", 2)]


def test_late_parent_releases_quarantined_rows_and_merge_all_updates_report(
    run, tmp_path
):
    tables = {
        BIKE_TYPES: [("City", 6)],
        BIKES: [make_bike(1)],
        STATIONS: [("Quay", "1 Row", 5)],
        RENTALS: [make_rental(1, None)],
    }
    change_logs = {RENTAL_CHANGES: [make_rental_change(1, 1, make_rental(1, 120))]}
    exports = write_tables(
        tmp_path / "exports", dict.fromkeys(EXPORTED_TABLES, []) | tables | change_logs
    )
    assert run("quarantine", "--exports", exports) == [("rentals", "missing_parent", 1)]
    upload_folder = write_uploads(
        tmp_path / "inbox", {"late.csv": ["1,Ann,,01/10/2023,05/01/1990"]}
    )
    run("ingest", "--uploads", upload_folder, "--files", "users=*.csv")
    assert run("quarantine") == []
    run("refresh", "--strict")
    run("merge", "all", "--exports", exports)
    assert run("report", "rentals") == [(2, "Quay", 1, 1, 2)]


def test_exports_contain_only_current_rows(run, spark, store, tmp_path):
    store.create(USERS)
    for phone in ("1", "2"):
        store.replace(USERS, make_df(spark, USERS, user(phone)))
    for file_format in ("parquet", "csv"):
        assert run(
            "export",
            f"--{file_format}",
            str(tmp_path / file_format),
            "--tables",
            "users",
        ) == [("users", 1)]
    exported_dfs = ParquetSource(spark, str(tmp_path / "parquet")).read(
        USERS
    ), read_csv(spark, USERS, str(tmp_path / "csv/users"))
    assert [collect_sorted(df) for df in exported_dfs] == [[user("2")]] * 2


def test_streams_process_available_files(run, tmp_path):
    write_tables(
        tmp_path / "feeds" / "rentals", {RENTALS: [make_rental(1), make_rental(2)]}
    )
    assert run("stream", "rider-totals", "--feeds", str(tmp_path / "feeds")) == [
        ("rider_totals", 1)
    ]
    [log_entry] = run(
        "watch", "bike_types", "--uploads", write_uploads(tmp_path / "uploads", UPLOADS)
    )
    assert log_entry[:4] == ("bike_types/a.csv", "bike_types", 1, "accepted")


def test_help_and_docs_list_every_query(capsys):
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(all_queries())
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line
    } >= all_queries().keys()


def test_report_before_load_fails_with_missing_table_error(spark, tmp_path, capsys):
    assert main(["report", "rentals", "--store", str(tmp_path / "store")]) == 1
    assert "there is no table" in capsys.readouterr().err


def test_query_prints_preview(spark, odd_exports, capsys):
    assert main(["query", "payment_method_mix", "--exports", odd_exports]) == 0
    assert "net_to_date" in capsys.readouterr().out


def test_rejected_load_returns_nonzero_exit_code(spark, tmp_path, capsys):
    exports = write_tables(
        tmp_path / "exports",
        dict.fromkeys(EXPORTED_TABLES, []) | {BIKES: [make_bike(1)]},
    )
    assert (
        main(["refresh", "--store", str(tmp_path / "store"), "--exports", exports]) == 1
    )
    assert "bikes of an unknown type" in capsys.readouterr().err
