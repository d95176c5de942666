"""Streaming queries that replay the exports in arrival order, restarting the job before each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date

from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    UPLOAD_LINES,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.model.warehouse import DIM_USERS, FACT_RIDES
from spokehouse.plans.dimensions import read_with_natural_keys
from spokehouse.queries.common import (
    build_star_schema,
    create_empty_store,
    read,
    create_store_from_exports,
)
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.uploads import filter_table_lines, unpack_uploads
from spokehouse.streaming import live_state, totals
from spokehouse.streaming.feeds import replay, split_into_batches
from spokehouse.streaming.payments import UNDERPAID_RIDES, track_underpaid_rides
from spokehouse.streaming.uploads import ingest_continuously, origins_of
from spokehouse.streaming.warehouse import feed_ride_facts, feed_user_dimension

NUM_BATCHES = 3
ARRIVAL_TIME_COLUMNS = {RENTALS: "recorded_at", PAYMENTS: "payment_time"}


def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after the change stream inserts phone numbers missing from the export.

    New riders get a surrogate key at sign-up rather than at the next refresh.
    """
    warehouse = build_star_schema(spark, data_dir, USERS)
    replay(
        _build_replay_batches(spark, data_dir, USER_CHANGES),
        partial(feed_user_dimension, warehouse),
    )
    return warehouse.read(DIM_USERS).drop("is_current", "start_date", "end_date")


def stream_fact_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per qualifying rental, loaded from the rental stream.

    Rides are available for reporting within one batch of being recorded, no matter how late they arrive.
    """
    warehouse = build_star_schema(spark, data_dir, USERS, BIKES, STATIONS)
    replay(
        _build_replay_batches(spark, data_dir, RENTALS),
        partial(feed_ride_facts, warehouse),
    )
    return read_with_natural_keys(warehouse, FACT_RIDES).select(
        "rental_id",
        "user_phone",
        "bike_serial_number",
        "station_name",
        "date",
        "duration_minutes",
        "total_price",
    )


def stream_rider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per rider, updated incrementally from the rental stream.

    Unlike the totals stored on fact rows, these never go stale.
    """
    store = create_empty_store(spark)
    replay(
        _build_replay_batches(spark, data_dir, RENTALS),
        partial(totals.track_rider_totals, store),
    )
    return totals.read_current_rider_totals(store)


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and revenue per station and hour, updated incrementally from the rental stream.

    A late-arriving rental updates the aggregate for its event-time hour.
    """
    store = create_empty_store(spark)
    replay(
        _build_replay_batches(spark, data_dir, RENTALS),
        partial(totals.track_station_hours, store),
    )
    return store.read(totals.STATION_HOURS)


def stream_rental_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished rides not paid in full within a day, based on the rental and payment streams.

    Used to follow up on outstanding payments. A late-arriving payment removes its ride from the result.
    """
    store = create_empty_store(spark)
    replay(
        _build_replay_batches(spark, data_dir, RENTALS, PAYMENTS),
        partial(track_underpaid_rides, store),
    )
    return store.read(UNDERPAID_RIDES)


def stream_open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals that are still open after applying the rental change stream.

    Used to identify overdue bikes.
    """
    store = create_empty_store(spark)
    job = partial(live_state.track_open_rentals, store, *read(spark, data_dir, RENTALS))
    replay(_build_replay_batches(spark, data_dir, RENTAL_CHANGES), job)
    return store.read(live_state.OPEN_RENTALS)


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike counts by type and status after applying the bike change stream.

    Shows how much of the fleet is currently available to rent.
    """
    store = create_empty_store(spark)
    job = partial(live_state.track_fleet_status, store, *read(spark, data_dir, BIKES))
    replay(_build_replay_batches(spark, data_dir, BIKE_CHANGES), job)
    return store.read(live_state.FLEET_STATUS)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals ingested from CSV files arriving in name order, with their source file and line number.

    Files are ingested on arrival, with the same validation as a batch load.
    """
    store = create_store_from_exports(spark, data_dir, RENTALS, *RENTALS.parents)
    folder = new_scratch_path(spark, "uploads")
    lines_df = filter_table_lines(*read(spark, data_dir, UPLOAD_LINES), RENTALS)
    for batch_df in split_into_batches(lines_df, col("file_name"), NUM_BATCHES):
        unpack_uploads(batch_df, folder, [RENTALS])
        ingest_continuously(store, folder, RENTALS).awaitTermination()

    lineage_df = store.read(origins_of(RENTALS)).withColumn(
        "line_no", col("line_no").cast("int")
    )
    return store.read(RENTALS).drop("recorded_at").join(lineage_df, "rental_id")


def _build_replay_batches(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, list[DataFrame]]:
    def get_arrival_order(table: Table) -> Column:
        return (
            unix_date(to_date(ARRIVAL_TIME_COLUMNS[table]))
            if table in ARRIVAL_TIME_COLUMNS
            else col("change_id")
        )

    return {
        table: split_into_batches(
            *read(spark, data_dir, table), get_arrival_order(table), NUM_BATCHES
        )
        for table in tables
    }
