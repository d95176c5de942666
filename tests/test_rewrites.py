"""Test that merges and deletes keep rows in the correct partitions and scale with the data a batch affects."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.table import IDS_PER_BLOCK
from spokehouse.model.warehouse import FACT_RENTALS
from spokehouse.operators.cascade import cascade_delete
from spokehouse.plans.change_logs import merge_rental_changes
from spokehouse.plans.dimension_changes import (
    as_initial_changes,
    merge_bike_history,
    merge_current_bikes,
)
from spokehouse.plans.fact_corrections import apply_rental_changes
from spokehouse.plans.facts import MatchRule
from spokehouse.plans.ingest import ingest_uploads
from spokehouse.plans.star import load_star_schema
from spokehouse.queries.common import (
    ALLOW_UNKNOWN_TYPES_SETTINGS,
    create_store_from_exports,
)
from spokehouse.sources.scratch import snapshot
from spokehouse.streaming.feeds import read_parquet_stream
from spokehouse.streaming.live_state import FLEET_STATUS, track_fleet_status
from spokehouse.streaming.payments import UNDERPAID_RIDES, track_underpaid_rides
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
from tests.watching import watched

LOW = 1
MIDDLE = IDS_PER_BLOCK + 5
HIGH = 2 * IDS_PER_BLOCK + 9
NUM_ROWS = 40_000
NUM_FILES = 40


@pytest.fixture
def spanning(spark, tmp_path):
    """Return a store with one rentals file spanning three ID blocks, each with a different rider."""
    phones = {LOW: "1", MIDDLE: "2", HIGH: "3"}
    tables = {
        USERS: map(user, phones.values()),
        BIKES: [make_bike(1)],
        STATIONS: [("Quay", "1 Row", 5)],
        RENTALS: [
            make_rental(first_id + n, phone=phone)
            for first_id, phone in phones.items()
            for n in range(2)
        ],
    }
    return create_store_from_exports(
        spark, write_tables(tmp_path / "exports", tables), *tables
    )


def assert_rows_in_correct_partitions(store):
    for table in store.tables():
        for path, partition in store.folders(table).items():
            if partition is not None:
                assert (
                    store.read_files(table, [path])
                    .where(f"{table.partition_by} != {partition}")
                    .isEmpty()
                )


def make_change_batches(spark):
    later_changes = make_rental_change(
        2, 1, make_rental(MIDDLE, 120, phone="2")
    ), make_rental_change(3, 1, make_rental(HIGH, phone="3"), True)
    return make_df(
        spark, RENTAL_CHANGES, make_rental_change(1, 1, make_rental(LOW, 60))
    ), make_df(spark, RENTAL_CHANGES, *later_changes)


def test_two_batch_merge_keeps_ids_unique_and_preserves_recorded_at(spark, spanning):
    for batch in make_change_batches(spark):
        merge_rental_changes(spanning, batch)
        assert_rows_in_correct_partitions(spanning)
    expected = [
        (rental_id, NOON) for rental_id in (LOW, LOW + 1, MIDDLE, MIDDLE + 1, HIGH + 1)
    ]
    assert (
        collect_sorted(spanning.read(RENTALS), "rental_id", "recorded_at") == expected
    )


def test_consecutive_cascade_deletes_remove_matching_rows(spanning):
    for phone in "12":
        assert (
            cascade_delete(
                spanning, [USERS, RENTALS], {USERS: col("user_phone") == phone}
            )[RENTALS].count
            == 2
        )
        assert_rows_in_correct_partitions(spanning)
    assert collect_sorted(spanning.read(RENTALS), "rental_id") == [(HIGH,), (HIGH + 1,)]


def test_two_batch_fact_upsert_counts_each_rental_once(spark, spanning):
    load_star_schema(
        spanning,
        {table: spanning.read(table) for table in (USERS, BIKES, RENTALS)},
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    for batch in make_change_batches(spark):
        apply_rental_changes(spanning, batch, ALLOW_UNKNOWN_TYPES_SETTINGS)
    assert_rows_in_correct_partitions(spanning)
    totals = collect_sorted(
        spanning.read(FACT_RENTALS),
        "source_phone",
        "total_rentals_count",
        "total_rentals_duration",
    )
    assert totals == [("1", 2, 11)] * 2 + [("2", 2, 12)] * 2 + [("3", 1, 10)]


def test_ingest_after_merge_skips_existing_ids(spark, spanning, tmp_path):
    merge_rental_changes(spanning, make_change_batches(spark)[0])
    lines = [
        f"{rental_id},2,1,Quay,2024-04-05 12:00:00,,"
        for rental_id in (MIDDLE, MIDDLE + 2)
    ]
    upload_log = ingest_uploads(
        spanning, write_uploads(tmp_path / "uploads", {"rentals/a.csv": lines})
    )
    assert (
        collect_sorted(upload_log, "rows_added") == [(1,)]
        and spanning.read(RENTALS).count() == 7
    )
    assert_rows_in_correct_partitions(spanning)


@pytest.fixture
def many_rentals(spark, configure):
    """Return rentals ordered by ID, four per rider, and cap records per file so tables this size span many files."""
    configure({"spark.sql.files.maxRecordsPerFile": NUM_ROWS // NUM_FILES})
    defaults = dict(zip(RENTALS.columns, make_rental(0), strict=True))
    literal_columns = (
        lit(str(defaults[field.name])).cast(field.type).alias(field.name)
        for field in RENTALS.fields[2:]
    )
    return spark.range(NUM_ROWS).select(
        expr("id AS rental_id"),
        expr("string(id div 4) AS user_phone"),
        *literal_columns,
    )


@pytest.fixture
def many_bikes(many_rentals):
    return many_rentals.select("rental_id", *map(lit, make_bike(0)[1:])).toDF(
        *BIKES.columns
    )


def assert_low_write_and_shuffle_volume(metrics):
    assert (
        0 < metrics.written_rows < NUM_ROWS / 10
        and metrics.shuffled_rows < NUM_ROWS / 10
    )


def test_one_rental_change_rewrites_one_file(spark, store, many_rentals):
    store.create(RENTALS)
    store.append(RENTALS, many_rentals)
    with watched(spark) as metrics:
        merge_rental_changes(
            store,
            make_df(
                spark,
                RENTAL_CHANGES,
                make_rental_change(1, 1, make_rental(7), deleted=True),
            ),
        )
    assert_low_write_and_shuffle_volume(metrics)
    assert store.read(RENTALS).count() == NUM_ROWS - 1


def test_merge_without_broadcast_does_not_shuffle_unchanged_rentals(
    spark, store, many_rentals, configure
):
    store.create(RENTALS)
    store.append(RENTALS, many_rentals)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ids = range(0, NUM_ROWS, NUM_ROWS // NUM_FILES)
    changes = make_df(
        spark,
        RENTAL_CHANGES,
        *(make_rental_change(n, 1, make_rental(n, price="9.00")) for n in ids),
    )
    with watched(spark) as metrics:
        merge_rental_changes(store, changes)
    assert (
        metrics.shuffled_rows < NUM_ROWS / 2 and store.read(RENTALS).count() == NUM_ROWS
    )
    assert collect_sorted(
        store.read(RENTALS).where("total_price = 9"), "rental_id"
    ) == list(zip(ids))


def test_one_rental_change_recomputes_totals_for_one_rider(spark, store, many_rentals):
    store.create(RENTALS)
    store.append(RENTALS, many_rentals)
    load_star_schema(
        store,
        {RENTALS: store.read(RENTALS), BIKES: make_df(spark, BIKES, make_bike(1))},
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    with watched(spark) as metrics:
        apply_rental_changes(
            store,
            make_df(
                spark, RENTAL_CHANGES, make_rental_change(1, 1, make_rental(7, 60))
            ),
            ALLOW_UNKNOWN_TYPES_SETTINGS,
        )
    assert_low_write_and_shuffle_volume(metrics)
    assert collect_sorted(
        store.read(FACT_RENTALS).groupBy("total_rentals_duration").count()
    ) == [(31, 4), (40, NUM_ROWS - 4)]


def test_incremental_load_by_source_id_aggregates_only_riders_with_new_rentals(
    spark, store, many_rentals
):
    rentals = snapshot(many_rentals)
    settings = replace(ALLOW_UNKNOWN_TYPES_SETTINGS, match_rule=MatchRule.SOURCE_ID)
    load_star_schema(
        store,
        {
            RENTALS: rentals.where("rental_id > 0"),
            BIKES: make_df(spark, BIKES, make_bike(1)),
        },
        settings,
    )
    with watched(spark) as metrics:
        load_star_schema(store, {RENTALS: rentals}, settings)
    assert_low_write_and_shuffle_volume(metrics)
    assert collect_sorted(
        store.read(FACT_RENTALS).where("load_run = 2"),
        "rental_id",
        "total_rentals_count",
    ) == [(0, 4)]


@pytest.mark.parametrize("merge", [merge_current_bikes, merge_bike_history])
def test_one_bike_change_rewrites_one_file(spark, store, many_bikes, merge):
    merge(store, as_initial_changes(many_bikes))
    with watched(spark) as metrics:
        merge(
            store,
            make_df(spark, BIKE_CHANGES, make_change(1, 1, make_bike(7, "withdrawn"))),
        )
    assert_low_write_and_shuffle_volume(metrics)


def test_one_status_change_recounts_one_block(spark, store, many_bikes, tmp_path):
    def process_batch(*changes):
        make_df(spark, BIKE_CHANGES, *changes).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        track_fleet_status(
            store,
            many_bikes,
            read_parquet_stream(spark, f"{tmp_path}/feed", BIKE_CHANGES),
        ).awaitTermination()

    process_batch()
    with watched(spark) as metrics:
        process_batch(make_change(1, 1, make_bike(7, "withdrawn")))
    assert_low_write_and_shuffle_volume(metrics)
    assert collect_sorted(store.read(FLEET_STATUS), "bike_status", "bikes") == [
        ("available", NUM_ROWS - 1),
        ("withdrawn", 1),
    ]


def test_one_late_payment_rewrites_one_underpaid_rides_file(
    spark, store, many_rentals, tmp_path
):
    def process_batch(dfs_by_table):
        for table, df in dfs_by_table.items():
            df.write.mode("append").parquet(f"{tmp_path}/{table.name}")
        streams = (
            read_parquet_stream(spark, f"{tmp_path}/{table.name}", table)
            for table in (RENTALS, PAYMENTS)
        )
        track_underpaid_rides(store, *streams).awaitTermination()

    process_batch({RENTALS: many_rentals, PAYMENTS: make_df(spark, PAYMENTS)})
    with watched(spark) as metrics:
        process_batch(
            {
                PAYMENTS: make_df(
                    spark,
                    PAYMENTS,
                    (1, 7, Decimal(5), NOON + timedelta(hours=1), "card"),
                )
            }
        )
    assert_low_write_and_shuffle_volume(metrics)
    assert store.read(UNDERPAID_RIDES).count() == NUM_ROWS - 1
