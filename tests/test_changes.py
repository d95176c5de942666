"""Test that change log merges give the same result regardless of batching, ordering or duplicate events."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    RENTAL_CHANGES,
    RENTALS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.warehouse import (
    DIM_BIKES,
    DIM_USERS,
    DIMENSIONS,
    FACT_RENTALS,
    FACTS,
    WAREHOUSE_TABLES,
)
from spokehouse.plans.change_logs import merge_rental_changes, rentals_with_last_change
from spokehouse.plans.dimension_changes import (
    BIKE_HISTORY,
    CURRENT_BIKES,
    USER_HISTORY,
    as_initial_changes,
    merge_bike_history,
    merge_current_bikes,
    rebuild_user_history,
)
from spokehouse.plans.dimensions import read_with_natural_keys
from spokehouse.plans.fact_corrections import (
    add_late_users,
    apply_rental_changes,
    rebuild_years,
    repair_user_keys,
)
from spokehouse.plans.inventory import key_integrity_stats
from spokehouse.plans.refresh import SOURCE_TABLES, refresh_warehouse
from spokehouse.plans.star import load_star_schema
from spokehouse.plans.warehouse_changes import apply_change_logs
from spokehouse.queries.common import (
    ALLOW_UNKNOWN_TYPES_SETTINGS,
    read_warehouse_inputs,
    build_star_schema,
    read,
    create_store_from_exports,
)
from spokehouse.queries.facts import RENTAL_COLUMNS, RENTAL_INPUTS
from spokehouse.sources.store import Store
from tests.building import (
    make_bike,
    make_change,
    make_df,
    make_rental,
    make_rental_change,
    collect_sorted,
    user,
)
from tests.comparing import assert_matches_sql
from tests.failing import stopping_at


def make_out_of_order_batches(changes_df):
    """Split changes into overlapping batches that follow neither event-time nor arrival order."""
    return [
        changes_df.where(pmod(F.hash("change_id"), 4).isin(buckets))
        for buckets in ([2], [0, 3], [1, 2])
    ]


def test_rental_merge_handles_out_of_order_batches(spark, odd_exports):
    store, [changes_df] = create_store_from_exports(spark, odd_exports, RENTALS), read(
        spark, odd_exports, RENTAL_CHANGES
    )
    for batch_df in make_out_of_order_batches(changes_df):
        assert merge_rental_changes(store, batch_df) > 0
    assert merge_rental_changes(store, changes_df) == 0
    merged_df = rentals_with_last_change(store).drop("recorded_at")
    assert_matches_sql(merged_df.toArrow(), "rentals_merge_changes", odd_exports)


def test_stale_change_does_not_restore_deleted_rental(spark, store):
    merge_rental_changes(
        store,
        make_df(
            spark,
            RENTAL_CHANGES,
            make_rental_change(1, 5, make_rental(7), deleted=True),
        ),
    )
    merge_rental_changes(
        store, make_df(spark, RENTAL_CHANGES, make_rental_change(2, 4, make_rental(7)))
    )
    assert store.read(RENTALS).isEmpty()


def test_fact_upsert_handles_out_of_order_batches_and_preserves_fact_ids(
    spark, odd_exports
):
    store, [changes_df] = create_store_from_exports(spark, odd_exports, RENTALS), read(
        spark, odd_exports, RENTAL_CHANGES
    )
    load_star_schema(
        store,
        read_warehouse_inputs(spark, odd_exports, *RENTAL_INPUTS),
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    initial_rows = collect_sorted(store.read(FACT_RENTALS))
    with stopping_at("publish", FACT_RENTALS):
        apply_rental_changes(store, changes_df, ALLOW_UNKNOWN_TYPES_SETTINGS)
    store = Store(spark, store.location)
    assert collect_sorted(store.read(FACT_RENTALS)) == initial_rows

    for batch_df in make_out_of_order_batches(changes_df):
        ids_before = dict(
            collect_sorted(store.read(FACT_RENTALS), "rental_id", "fact_id")
        )
        apply_rental_changes(store, batch_df, ALLOW_UNKNOWN_TYPES_SETTINGS)
        ids_after = dict(
            collect_sorted(store.read(FACT_RENTALS), "rental_id", "fact_id")
        )
        assert all(
            ids_after[rental_id] == ids_before[rental_id]
            for rental_id in ids_after.keys() & ids_before.keys()
        )
        assert len(set(ids_after.values())) == len(ids_after)
    assert apply_rental_changes(store, changes_df, ALLOW_UNKNOWN_TYPES_SETTINGS) == 0
    facts_df = read_with_natural_keys(store, FACT_RENTALS).select(
        "rental_id", *RENTAL_COLUMNS
    )
    assert_matches_sql(facts_df.toArrow(), "fact_rentals_upsert", odd_exports)


def test_applying_all_change_logs_matches_full_rebuild(spark, store, small_exports):
    def collect_table_rows(warehouse):
        generated_columns = [
            "fact_id",
            "load_run",
            *(dimension.key for dimension in DIMENSIONS),
        ]
        tables = (DIM_USERS, DIM_BIKES, *FACTS)
        return [
            collect_sorted(
                read_with_natural_keys(warehouse, table).drop(*generated_columns)
            )
            for table in tables
        ]

    incremental_store = create_store_from_exports(spark, small_exports, *SOURCE_TABLES)
    logs = read(spark, small_exports, USER_CHANGES, BIKE_CHANGES, RENTAL_CHANGES)
    refresh_warehouse(
        incremental_store, incremental_store, ALLOW_UNKNOWN_TYPES_SETTINGS
    )
    old_keys = dict(
        collect_sorted(incremental_store.read(DIM_USERS), "user_phone", "user_id")
    )
    with stopping_at("publish", FACT_RENTALS):
        apply_change_logs(incremental_store, *logs, ALLOW_UNKNOWN_TYPES_SETTINGS)
    incremental_store = Store(spark, incremental_store.location)
    apply_change_logs(
        incremental_store,
        logs[0],
        logs[1].limit(0),
        logs[2].limit(0),
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    apply_change_logs(incremental_store, *logs, ALLOW_UNKNOWN_TYPES_SETTINGS)

    refresh_warehouse(incremental_store, store, ALLOW_UNKNOWN_TYPES_SETTINGS)
    assert collect_table_rows(incremental_store) == collect_table_rows(store)
    new_keys = collect_sorted(
        incremental_store.read(DIM_USERS), "user_phone", "user_id"
    )
    assert all(old_keys.get(phone, key) == key for phone, key in new_keys)
    assert all(
        row[1] == row[2] and not row[3]
        for row in collect_sorted(
            key_integrity_stats(incremental_store, WAREHOUSE_TABLES)
        )
    )
    folders_before = [
        incremental_store.folders(table) for table in incremental_store.tables()
    ]
    apply_change_logs(incremental_store, *logs, ALLOW_UNKNOWN_TYPES_SETTINGS)
    assert [
        incremental_store.folders(table) for table in incremental_store.tables()
    ] == folders_before


def test_closing_rental_deduplicates_its_fact_rows(spark, store):
    tables = {
        RENTALS: make_df(spark, RENTALS, make_rental(1, None)),
        BIKES: make_df(spark, BIKES, make_bike(1)),
    }
    for _ in range(2):
        load_star_schema(store, tables, ALLOW_UNKNOWN_TYPES_SETTINGS)
    closing_change_df = make_df(
        spark, RENTAL_CHANGES, make_rental_change(1, 1, make_rental(1, 120))
    )
    with pytest.raises(LoadRefused, match="lacks the rentals"):
        apply_rental_changes(store, closing_change_df, ALLOW_UNKNOWN_TYPES_SETTINGS)

    store.append(RENTALS, tables[RENTALS])
    apply_rental_changes(store, closing_change_df, ALLOW_UNKNOWN_TYPES_SETTINGS)
    assert collect_sorted(
        store.read(FACT_RENTALS), "rental_id", "duration_minutes"
    ) == [(1, 2)]


def test_rebuild_years_can_empty_a_partition_without_rewriting_unselected_years(
    spark, store
):
    rentals = [
        make_rental(year, start=datetime(year, 6, 1)) for year in (2023, 2024, 2025)
    ]
    tables = {
        RENTALS: make_df(spark, RENTALS, *rentals),
        BIKES: make_df(spark, BIKES, make_bike(1)),
    }
    load_star_schema(store, tables, replace(ALLOW_UNKNOWN_TYPES_SETTINGS, years=None))
    folders_before = store.folders(FACT_RENTALS, [2023])
    for _ in range(2):
        rebuild_years(
            store,
            make_df(spark, RENTALS, make_rental(1)),
            replace(ALLOW_UNKNOWN_TYPES_SETTINGS, years=[2024, 2025]),
        )
        assert collect_sorted(store.read(FACT_RENTALS), "start_year", "rental_id") == [
            (2023, 2023),
            (2024, 1),
        ]
    assert store.folders(FACT_RENTALS, [2023]) == folders_before


def test_repair_user_keys_updates_only_missing_keys(spark, odd_exports):
    warehouse = build_star_schema(spark, odd_exports, *RENTAL_INPUTS)
    before = collect_sorted(warehouse.read(FACT_RENTALS))
    assert add_late_users(warehouse, *read(spark, odd_exports, USER_CHANGES)) > 0
    repair_user_keys(warehouse)
    after = collect_sorted(warehouse.read(FACT_RENTALS))
    assert after != before
    assert [
        (new_row[0], old_row[1] and new_row[1], *new_row[2:])
        for old_row, new_row in zip(before, after, strict=True)
    ] == before


def test_bike_history_merge_handles_out_of_order_batches(spark, store, odd_exports):
    bikes_df, changes_df = read(spark, odd_exports, BIKES, BIKE_CHANGES)
    for batch_df in (
        *make_out_of_order_batches(changes_df),
        as_initial_changes(bikes_df),
    ):
        merge_bike_history(store, batch_df)
    folders_before = store.folders(BIKE_HISTORY)
    merge_bike_history(store, changes_df)
    assert store.folders(BIKE_HISTORY) == folders_before
    assert_matches_sql(
        store.read(BIKE_HISTORY).toArrow(), "dim_bikes_history", odd_exports
    )


def test_late_arriving_changes_split_and_merge_scd2_versions(spark, store):
    def merge_and_get_statuses(*changes):
        merge_bike_history(store, make_df(spark, BIKE_CHANGES, *changes))
        return [
            status
            for _, status in collect_sorted(
                store.read(BIKE_HISTORY), "version_no", "bike_status"
            )
        ]

    assert merge_and_get_statuses(
        make_change(1, 1, make_bike(1)), make_change(2, 9, make_bike(1))
    ) == ["available"]
    assert merge_and_get_statuses(make_change(3, 5, make_bike(1, "in_workshop"))) == [
        "available",
        "in_workshop",
        "available",
    ]
    assert merge_and_get_statuses(make_change(4, 5, make_bike(1))) == ["available"]


def test_bike_upsert_preserves_surrogate_keys_and_ignores_stale_changes(spark, store):
    merge_current_bikes(
        store, as_initial_changes(make_df(spark, BIKES, make_bike(5), make_bike(6)))
    )
    log = [
        make_change(1, 5, make_bike(6, "withdrawn")),
        make_change(2, 5, make_bike(4)),
    ]
    for changes in (log, log, [make_change(3, 1, make_bike(6, "in_workshop"))]):
        merge_current_bikes(store, make_df(spark, BIKE_CHANGES, *changes))
        assert collect_sorted(
            store.read(CURRENT_BIKES),
            "bike_id",
            "bike_serial_number",
            "bike_status",
            "merge_action",
        ) == [
            (1, 5, "available", "unchanged"),
            (2, 6, "withdrawn", "updated"),
            (3, 4, "available", "inserted"),
        ]


def test_user_history_preserves_surrogate_keys_as_change_log_grows(spark, store):
    users_df = make_df(spark, USERS, user("2"))
    log = [
        make_change(1, 1, user("2"), True),
        make_change(2, 30, user("2"), False),
        make_change(3, 1, user("1"), False),
    ]
    for num_changes in (1, 3):
        rebuild_user_history(
            store, users_df, make_df(spark, USER_CHANGES, *log[:num_changes])
        )
    assert collect_sorted(
        store.read(USER_HISTORY), "user_id", "user_phone", "version_no", "is_current"
    ) == [
        (1, "2", 1, False),
        (2, "1", 1, True),
        (3, "2", 2, True),
    ]
