"""Test that streaming jobs produce the same tables despite out-of-order rows and failures before or after commits."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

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
from spokehouse.model.table import INT, Field, Table
from spokehouse.model.warehouse import DIM_USERS, FACT_RIDES
from spokehouse.plans.dimensions import read_with_natural_keys
from spokehouse.plans.ingest import UPLOAD_LOG
from spokehouse.queries.common import build_star_schema, read
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.store import Store
from spokehouse.streaming import live_state, sink, totals
from spokehouse.streaming.feeds import read_parquet_stream, split_into_batches
from spokehouse.streaming.payments import UNDERPAID_RIDES, track_underpaid_rides
from spokehouse.streaming.uploads import ingest_continuously, origins_of
from spokehouse.streaming.warehouse import feed_ride_facts, feed_user_dimension
from tests.building import make_df, make_rental, collect_sorted, write_uploads
from tests.comparing import assert_matches_sql
from tests.failing import stopping_at


def make_out_of_order_batches(spark, folder, *tables):
    return {
        table: split_into_batches(*read(spark, folder, table), F.hash(table.key), 3)
        for table in tables
    }


def run_with_failures(
    store: Store, start_query, batches: dict, output_table: Table
) -> Store:
    """Inject failures just after publishing the first batch and just before the second, then run to completion."""
    spark = store.spark
    feed_paths = {table: new_scratch_path(spark, "feed") for table in batches}

    def run() -> Store:
        reopened = Store(spark, store.location)
        start_query(
            reopened,
            *(
                read_parquet_stream(spark, folder, table)
                for table, folder in feed_paths.items()
            )
        ).awaitTermination()
        return reopened

    for batch_no, fail_after_publish in enumerate([True, False, None]):
        for table, folder in feed_paths.items():
            batches[table][batch_no].write.mode("append").parquet(folder)
        if fail_after_publish is not None:
            with stopping_at("publish", output_table, fail_after_publish):
                run()
    return run()


def test_rider_totals(spark, store, odd_exports):
    batches = make_out_of_order_batches(spark, odd_exports, RENTALS)
    store = run_with_failures(
        store, totals.track_rider_totals, batches, totals.RIDER_TOTALS
    )
    assert_matches_sql(
        totals.read_current_rider_totals(store).toArrow(),
        "stream_rider_totals",
        odd_exports,
    )


def test_station_hours(spark, store, odd_exports):
    batches = make_out_of_order_batches(spark, odd_exports, RENTALS)
    store = run_with_failures(
        store, totals.track_station_hours, batches, totals.STATION_HOURS
    )
    assert_matches_sql(
        store.read(totals.STATION_HOURS).toArrow(), "stream_station_hourly", odd_exports
    )


def test_underpaid_rides(spark, store, odd_exports):
    batches = make_out_of_order_batches(spark, odd_exports, RENTALS, PAYMENTS)
    store = run_with_failures(store, track_underpaid_rides, batches, UNDERPAID_RIDES)
    assert_matches_sql(
        store.read(UNDERPAID_RIDES).toArrow(), "stream_rental_payments", odd_exports
    )


@pytest.mark.parametrize(
    ("track", "exported", "log", "output", "name"),
    [
        (
            live_state.track_open_rentals,
            RENTALS,
            RENTAL_CHANGES,
            live_state.OPEN_RENTALS,
            "stream_open_rentals",
        ),
        (
            live_state.track_fleet_status,
            BIKES,
            BIKE_CHANGES,
            live_state.FLEET_STATUS,
            "stream_fleet_status",
        ),
    ],
)
def test_live_state(
    spark, store, odd_exports, tmp_path, track, exported, log, output, name
):
    def start_query(target_store, changes):
        return track(target_store, *read(spark, odd_exports, exported), changes)

    (tmp_path / "quiet").mkdir()
    start_query(
        store, read_parquet_stream(spark, str(tmp_path / "quiet"), log)
    ).awaitTermination()
    assert not store.read(output).isEmpty()
    store = run_with_failures(
        store, start_query, make_out_of_order_batches(spark, odd_exports, log), output
    )
    assert_matches_sql(store.read(output).toArrow(), name, odd_exports)


def test_user_dimension_preserves_surrogate_keys(spark, odd_exports):
    warehouse = build_star_schema(spark, odd_exports, USERS)
    rows_before = collect_sorted(warehouse.read(DIM_USERS))
    ordered_batches = {
        USER_CHANGES: split_into_batches(
            *read(spark, odd_exports, USER_CHANGES), col("change_id"), 3
        )
    }
    users = run_with_failures(
        warehouse, feed_user_dimension, ordered_batches, DIM_USERS
    ).read(DIM_USERS)
    assert collect_sorted(users)[: len(rows_before)] == rows_before
    assert_matches_sql(
        users.drop("is_current", "start_date", "end_date").toArrow(),
        "stream_dim_users",
        odd_exports,
    )


def test_ride_facts_deduplicate_redelivered_rentals(spark, odd_exports):
    batches = make_out_of_order_batches(spark, odd_exports, RENTALS)
    batches[RENTALS][2] = batches[RENTALS][2].unionByName(
        *read(spark, odd_exports, RENTALS)
    )
    warehouse = build_star_schema(spark, odd_exports, USERS, BIKES, STATIONS)
    facts = read_with_natural_keys(
        run_with_failures(warehouse, feed_ride_facts, batches, FACT_RIDES), FACT_RIDES
    )
    columns = (
        "rental_id",
        "user_phone",
        "bike_serial_number",
        "station_name",
        "date",
        "duration_minutes",
        "total_price",
    )
    assert_matches_sql(
        facts.select(*columns).toArrow(), "stream_fact_rentals", odd_exports
    )


def test_uploads_are_loaded_and_logged_exactly_once(spark, store, tmp_path):
    def run() -> Store:
        reopened = Store(spark, store.location)
        ingest_continuously(
            reopened, str(tmp_path / "uploads"), BIKE_TYPES
        ).awaitTermination()
        return reopened

    add_uploads = partial(write_uploads, tmp_path / "uploads")
    add_uploads(
        {
            "bike_types/a.csv": ["City,1"],
            "bike_types/b.csv": ["Cargo,free"],
            "bike_types/_d.csv": ["Trike,4"],
        }
    )
    (tmp_path / "uploads/bike_types/empty.csv").touch()
    with stopping_at("publish", BIKE_TYPES, after=True):
        run()
    add_uploads({"bike_types/c.csv": ["City,2", "Cargo,3"]})
    store = run()
    assert collect_sorted(store.read(BIKE_TYPES)) == [("Cargo", 3), ("City", 1)]
    assert collect_sorted(store.read(origins_of(BIKE_TYPES))) == [
        ("Cargo", "bike_types/c.csv", 3),
        ("City", "bike_types/a.csv", 2),
    ]
    assert collect_sorted(
        store.read(UPLOAD_LOG), "file_name", "reason", "rows_added"
    ) == [
        ("bike_types/_d.csv", None, 0),
        ("bike_types/a.csv", None, 1),
        ("bike_types/b.csv", "line 2: hourly_rate: unreadable", 0),
        ("bike_types/c.csv", None, 1),
        ("bike_types/empty.csv", None, 0),
    ]
    assert collect_sorted(
        store.read(UPLOAD_LOG).where("outcome = 'hidden'"), "file_name"
    ) == [("bike_types/_d.csv",)]


def test_query_with_trigger_interval_keeps_running(spark, store, tmp_path):
    (tmp_path / "feed").mkdir()
    stream = read_parquet_stream(
        spark, str(tmp_path / "feed"), RENTALS, files_per_batch=1
    )
    query = totals.track_rider_totals(store, stream, every="100 milliseconds")
    for rental_id, expected_minutes in ((1, 2), (2, 3)):
        make_df(spark, RENTALS, make_rental(rental_id, 90)).write.mode(
            "append"
        ).parquet(str(tmp_path / "feed"))
        query.processAllAvailable()
        assert collect_sorted(
            totals.read_current_rider_totals(store), "total_rentals_duration"
        ) == [(expected_minutes,)]
    query.stop()


def test_periodic_compaction_drops_superseded_updates(spark, store, monkeypatch):
    monkeypatch.setattr(sink, "LOADS_BETWEEN_REWRITES", 2)
    table = Table("states", (Field("key", INT), sink.BATCH_NO))
    store.create(table)
    for batch_no, keys in enumerate([[1, 2], [2], [2, 3]]):
        store.publish(
            sink.stage_updates(
                store, table, create_small_df(spark, zip(keys), "key int"), batch_no
            )
        )
    assert collect_sorted(store.read(table)) == [(1, 0), (2, 2), (3, 2)]
