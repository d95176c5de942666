from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from spokehouse.analytics.reports import (
    maintenance_report,
    rental_report,
    riders_by_age,
    takings_report,
)
from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    PAYMENTS,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.warehouse import (
    DIM_BIKES,
    DIM_TIME,
    DIM_USERS,
    FACT_MAINTENANCE,
    FACT_RENTALS,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.cascade import cascade_delete
from spokehouse.plans.dimensions import stage_bikes
from spokehouse.plans.facts import BIKE_TOTALS, RIDER_TOTALS, MatchRule
from spokehouse.plans.inventory import key_integrity_stats
from spokehouse.plans.payment_facts import load_payment_facts
from spokehouse.plans.refresh import REFRESH_LOG, refresh_warehouse
from spokehouse.plans.source_checks import VIOLATIONS
from spokehouse.plans.star import LoadSettings, load_star_schema
from spokehouse.queries.common import build_star_schema
from spokehouse.sources.operational import ParquetSource
from spokehouse.sources.store import Store
from tests.building import (
    NOON,
    make_bike,
    make_df,
    job,
    make_rental,
    collect_sorted,
    user,
    write_tables,
)
from tests.failing import stopping_at
from tests.odd_tables import generate_edge_case_tables
from tests.watching import watched

SETTINGS = LoadSettings(load_date=date(2025, 1, 1))
MASTER_DATA = {
    USERS: [user("1")],
    BIKE_TYPES: [("City", Decimal("6.00"))],
    BIKES: [make_bike(1), make_bike(2, "in_workshop")],
    STATIONS: [("Quay", "1 Row", 5)],
}
SOURCE = MASTER_DATA | {
    RENTALS: [make_rental(1, 150), make_rental(2, None)],
    MAINTENANCE: [job(1, None)],
}


def load(store, tables, settings=SETTINGS):
    load_star_schema(
        store,
        {table: make_df(store.spark, table, *rows) for table, rows in tables.items()},
        settings,
    )


def test_updated_user_keeps_original_name_and_surrogate_key(store):
    load(store, {USERS: [user("1", "Old"), user("1", "Old")]})
    load(store, {USERS: [user("0", "Other"), user("1", "New")]})
    assert collect_sorted(
        store.read(DIM_USERS), "user_id", "user_phone", "user_name"
    ) == [(1, "1", "Old"), (2, "0", "Other")]


def test_deleted_surrogate_key_is_not_reused(store):
    load(store, {USERS: [user("1"), user("2")]})
    cascade_delete(store, WAREHOUSE_TABLES, {DIM_USERS: col("user_id") == 2})
    load(store, {USERS: [user("3")]})
    assert collect_sorted(store.read(DIM_USERS), "user_id", "user_phone") == [
        (1, "1"),
        (3, "3"),
    ]


def test_bike_start_date_defaults_to_current_date(spark, store):
    store.publish(
        stage_bikes(
            store, make_df(spark, BIKES, make_bike(1)), allow_unknown_types=True
        )
    )
    load(store, MASTER_DATA, LoadSettings())
    session_date = spark.sql("SELECT current_date()").first()[0]
    assert collect_sorted(store.read(DIM_BIKES), "bike_id", "start_date") == [
        (1, session_date),
        (2, date.today()),
    ]


def test_rental_facts_are_filtered_by_first_loaded_bike_status(store):
    load(store, MASTER_DATA)
    load(
        store,
        {
            BIKES: [make_bike(1, "withdrawn"), make_bike(2)],
            RENTALS: [make_rental(1, serial=1), make_rental(2, serial=2)],
        },
    )
    assert collect_sorted(store.read(FACT_RENTALS), "rental_id") == [(1,)]


def test_rider_totals_are_lifetime_aggregates_as_of_load(store):
    history = [
        make_rental(1, 90, datetime(2023, 5, 1), serial=2, price="10.00"),
        make_rental(2, 90),
    ]
    load(store, MASTER_DATA | {RENTALS: history})
    new_rental = make_rental(3, 60, datetime(2024, 6, 1), price="1.00")
    load(
        store,
        {RENTALS: [*history, new_rental]},
        replace(SETTINGS, match_rule=MatchRule.STORED),
    )
    assert collect_sorted(
        store.read(FACT_RENTALS), "rental_id", "duration_minutes", *RIDER_TOTALS
    ) == [
        (2, 2, 2, 3, Decimal("15.00")),
        (3, 1, 3, 4, Decimal("16.00")),
    ]
    assert collect_sorted(riders_by_age(store, 2024)) == [
        (30, 1, 2, 3, Decimal("16.00"))
    ]


@pytest.mark.parametrize(
    ("rule", "added_again"),
    [(MatchRule.EXACT, [1, 2, 3]), (MatchRule.STORED, []), (MatchRule.SOURCE_ID, [6])],
)
def test_match_rule_determines_rows_inserted_on_reload(store, rule, added_again):
    initial_rentals = [
        make_rental(1, 150),
        make_rental(2, None),
        make_rental(3, phone="unknown"),
        make_rental(4),
        make_rental(5),
    ]
    load(store, MASTER_DATA | {RENTALS: initial_rentals})
    load(
        store,
        {RENTALS: [*initial_rentals, make_rental(6)]},
        replace(SETTINGS, match_rule=rule),
    )
    facts_df = store.read(FACT_RENTALS)
    assert collect_sorted(facts_df, "load_run", "rental_id") == [
        (1, n) for n in range(1, 6)
    ] + [(2, n) for n in added_again]
    assert facts_df.select("fact_id").distinct().count() == facts_df.count()


def test_maintenance_totals_group_unknown_bikes_under_null_key(store):
    jobs = [
        job(1, 2),
        job(2, 3),
        job(3, None),
        job(4, None, serial=8),
        job(5, None, serial=9),
    ]
    load(store, MASTER_DATA | {MAINTENANCE: jobs})
    totals = collect_sorted(store.read(FACT_MAINTENANCE), "bike_id", *BIKE_TOTALS)
    assert totals == [(None, 2, 20, None)] * 2 + [(1, 3, 30, 5)] * 3


def test_reloading_payments_does_not_duplicate_facts(spark, store):
    load(store, MASTER_DATA)
    payments = [
        (1, 1, Decimal("5.00"), NOON, " Card"),
        (2, 1, Decimal("-1.00"), NOON, "card"),
    ]
    payments.append((3, 9, Decimal("2.00"), NOON, "cash"))
    rentals_df = make_df(spark, RENTALS, make_rental(1))
    assert [
        load_payment_facts(store, make_df(spark, PAYMENTS, *payments[:n]), rentals_df)
        for n in (1, 3)
    ] == [1, 2]
    assert collect_sorted(takings_report(store, 2024)) == [
        (2, None, 1, 0, 2),
        (2, "Quay", 2, 1, 4),
    ]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({BIKES: [make_bike(1, bike_type="city")]}, "unknown type"),
        ({USERS: [user("1", name=None)]}, "users without a required value"),
        ({RENTALS: [make_rental(1), make_rental(1, 5)]}, "repeated keys in rentals"),
    ],
)
def test_invalid_source_is_rejected_and_logged_without_blocking_next_run(
    spark, store, tmp_path, fault, message
):
    with pytest.raises(LoadRefused, match=message):
        refresh_warehouse(
            ParquetSource(spark, write_tables(tmp_path / "faulty", SOURCE | fault)),
            store,
        )
    [(rows_after, rejection_reason)] = set(
        collect_sorted(store.read(REFRESH_LOG), "rows_after", "refusal")
    )
    assert rows_after == 0 and message in rejection_reason

    log_df = refresh_warehouse(
        ParquetSource(spark, write_tables(tmp_path / "sound", SOURCE)), store
    )
    assert (2, "fact_rentals", 2, 2, None) in collect_sorted(log_df)


def test_length_and_unique_constraints_are_enforced_only_in_strict_mode(
    spark, store, tmp_path
):
    users = [
        user("1", "x" * 41, "a@x.example"),
        user("2", "Padded".ljust(50), "a@x.example"),
        user("3"),
        user("4"),
    ]
    source = ParquetSource(
        spark, write_tables(tmp_path / "source", SOURCE | {USERS: users})
    )
    refresh_warehouse(source, store)
    folders_before = [store.folders(table) for table in WAREHOUSE_TABLES]
    with pytest.raises(LoadRefused, match=r"share a unique value \(2 found\)"):
        refresh_warehouse(source, store, LoadSettings(strict=True))
    assert [store.folders(table) for table in WAREHOUSE_TABLES] == folders_before
    assert collect_sorted(store.read(VIOLATIONS)) == [
        (2, "users", "1", "email", "not_unique"),
        (2, "users", "1", "user_name", "too_long"),
        (2, "users", "2", "email", "not_unique"),
    ]


@pytest.mark.parametrize("immutable", [False, True])
def test_incremental_refresh_copies_and_validates_only_new_files(
    spark, store, tmp_path, immutable
):
    source = ParquetSource(spark, str(tmp_path / "source"), immutable)
    settings = LoadSettings(match_rule=MatchRule.SOURCE_ID)

    def append_and_refresh(batch):
        for table, rows in batch.items():
            make_df(spark, table, *rows).coalesce(1).write.mode("append").parquet(
                source.path(table)
            )
        with watched(spark) as metrics:
            refresh_warehouse(source, store, settings)
        return metrics

    initial_metrics = append_and_refresh(
        SOURCE | {RENTALS: [make_rental(n, phone=str(n)) for n in range(5000)]}
    )
    expected_writes_per_row = 1 if immutable else 2
    assert initial_metrics.written_rows // 5000 == expected_writes_per_row
    for batch in ({}, {RENTALS: [make_rental(5000)], USERS: [user("2")]}):
        metrics = append_and_refresh(batch)
        assert metrics.written_rows < 50 and metrics.shuffled_rows < 50
    assert (store.read(FACT_RENTALS).count(), store.read(DIM_USERS).count()) == (
        5001,
        2,
    )
    with pytest.raises(LoadRefused, match="repeated keys in rentals"):
        append_and_refresh({RENTALS: [make_rental(17)]})


def test_refresh_restores_deleted_dimension_row_from_unchanged_source(
    spark, store, tmp_path
):
    source = ParquetSource(spark, write_tables(tmp_path / "source", SOURCE))
    refresh_warehouse(source, store)
    cascade_delete(store, [DIM_USERS], {DIM_USERS: lit(True)})
    assert (2, "dim_users", 1, 1, None) in collect_sorted(
        refresh_warehouse(source, store)
    )


@pytest.mark.parametrize(
    ("table", "after"), [(DIM_TIME, False), (FACT_RENTALS, True), (REFRESH_LOG, False)]
)
def test_interrupted_refresh_resumes_with_original_snapshot_and_settings(
    spark, store, tmp_path, table, after
):
    with stopping_at("publish", table, after):
        refresh_warehouse(
            ParquetSource(spark, write_tables(tmp_path / "source", SOURCE)),
            store,
            SETTINGS,
        )
    store = Store(spark, store.location)
    log_df = refresh_warehouse(
        ParquetSource(spark, str(tmp_path / "gone")), store, LoadSettings(years=[1999])
    )

    expected_counts = {
        table.name: 2 if table in (DIM_BIKES, FACT_RENTALS) else 1
        for table in WAREHOUSE_TABLES
    }
    assert collect_sorted(log_df) == sorted(
        (1, name, count, count, None) for name, count in expected_counts.items()
    )
    assert collect_sorted(key_integrity_stats(store, WAREHOUSE_TABLES)) == sorted(
        (name, count, count, 0) for name, count in expected_counts.items()
    )
    assert set(collect_sorted(store.read(DIM_BIKES), "start_date")) == {
        (SETTINGS.load_date,)
    }


@pytest.fixture(scope="module")
def exports_with_unknown_type(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    tables[BIKES][0] = make_bike(tables[BIKES][0][0], bike_type="Unheard")
    return write_tables(tmp_path_factory.mktemp("unknown-type"), tables)


def test_report_filters_only_remove_rows(spark, odd_exports):
    warehouse = build_star_schema(
        spark, odd_exports, RENTALS, MAINTENANCE, USERS, BIKES, STATIONS
    )
    quarters = [1, 4]
    stations = ["Gate ", "Velmorra Central Quay"]
    for report in (rental_report, maintenance_report):
        expected = [
            row
            for row in collect_sorted(report(warehouse, 2024))
            if row[0] in quarters and row[1] in stations
        ]
        assert (
            expected
            and collect_sorted(report(warehouse, 2024, quarters, stations)) == expected
        )
        assert report(warehouse, 2023).isEmpty()
