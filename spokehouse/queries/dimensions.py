"""Dimension load queries, each returning the resulting dimension table."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
)
from spokehouse.operators.dedupe import latest_changes
from spokehouse.plans import dimension_changes, dimensions
from spokehouse.plans.dense_calendar import DENSE_CALENDAR, rebuild_dense_calendar
from spokehouse.queries.common import (
    PREVIOUS_LOAD_DATE,
    LOAD_DATE,
    create_empty_store,
    read,
)
from spokehouse.streaming.feeds import split_into_batches

LATER_LOAD_DATE = date(2025, 4, 15)


def dim_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported users, then the latest change per phone number, inserting only new numbers.

    The dimension is insert-only: facts reference the surrogate key, so keys and rows are never updated.
    """
    users, changes = read(spark, data_dir, USERS, USER_CHANGES)
    warehouse = create_empty_store(spark)
    for batch in (users, latest_changes(changes, USERS.key).where(~col("is_deleted"))):
        warehouse.publish(dimensions.stage_users(warehouse, batch))
    return warehouse.read(DIM_USERS).drop("first_change_id")


def dim_bike_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bike type dimension twice; the load is idempotent, so the second run inserts nothing.

    Bikes join to this dimension for their hourly rate.
    """
    warehouse = create_empty_store(spark)
    for batch in read(spark, data_dir, BIKE_TYPES, BIKE_TYPES):
        warehouse.publish(dimensions.stage_bike_types(warehouse, batch))
    return warehouse.read(DIM_BIKE_TYPES)


def dim_stations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station dimension twice; the load is idempotent, so the second run inserts nothing.

    This conformed dimension lets reports drill across the rental and maintenance facts.
    """
    warehouse = create_empty_store(spark)
    for batch in read(spark, data_dir, STATIONS, STATIONS):
        warehouse.publish(dimensions.stage_stations(warehouse, batch))
    return warehouse.read(DIM_STATIONS)


def dim_bikes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported bikes, then the latest change per serial number two weeks later.

    A run that fails validation inserts nothing. The status stored here permanently determines whether a
    bike's rentals are loaded as facts.
    """
    bike_types, bikes, changes = read(spark, data_dir, BIKE_TYPES, BIKES, BIKE_CHANGES)
    warehouse = create_empty_store(spark)
    warehouse.publish(dimensions.stage_bike_types(warehouse, bike_types))
    for batch, load_date in (
        (bikes, LOAD_DATE),
        (latest_changes(changes, BIKES.key), LATER_LOAD_DATE),
    ):
        with suppress(LoadRefused):
            warehouse.publish(dimensions.stage_bikes(warehouse, batch, load_date))
    columns = [
        "bike_type" if column == "bike_type_id" else column
        for column in DIM_BIKES.columns
    ]
    return dimensions.read_with_natural_keys(warehouse, DIM_BIKES).select(*columns)


def dim_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the start dates of events recorded before the previous load, then those of all events.

    This dimension provides the quarter, month and weekend flag used in reports.
    """
    events = read(spark, data_dir, RENTALS, MAINTENANCE)
    previous_events = [
        df.where(col("recorded_at") < lit(PREVIOUS_LOAD_DATE)) for df in events
    ]
    warehouse = create_empty_store(spark)
    for batch in (previous_events, events):
        warehouse.publish(
            dimensions.stage_calendar(warehouse, dimensions.event_start_dates(*batch))
        )
    return warehouse.read(DIM_TIME)


def dim_time_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with no gaps, treating Saturday and Sunday as the weekend.

    Charts need it to show days with no activity.
    """
    warehouse = create_empty_store(spark)
    rebuild_dense_calendar(warehouse, *read(spark, data_dir, RENTALS, MAINTENANCE))
    return warehouse.read(DENSE_CALENDAR)


def dim_bikes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported bikes and upsert their latest changes (SCD Type 1), preserving surrogate keys.

    Use this dimension to report on the current state of the fleet.
    """
    bikes, changes = read(spark, data_dir, BIKES, BIKE_CHANGES)
    warehouse = create_empty_store(spark)
    for batch in (dimension_changes.as_initial_changes(bikes), changes):
        dimension_changes.merge_current_bikes(warehouse, batch)
    return warehouse.read(dimension_changes.CURRENT_BIKES).drop(
        "changed_at", "change_id"
    )


def dim_bikes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported bikes as initial SCD Type 2 versions, then merge changes in two batches in arrival order.

    Supports point-in-time lookups of a bike's type and status, even with late-arriving changes.
    """
    bikes, changes = read(spark, data_dir, BIKES, BIKE_CHANGES)
    warehouse = create_empty_store(spark)
    for batch in (
        dimension_changes.as_initial_changes(bikes),
        *split_into_batches(changes, col("change_id"), 2),
    ):
        dimension_changes.merge_bike_history(warehouse, batch)
    return warehouse.read(dimension_changes.BIKE_HISTORY)


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user history, with effective dates for each version.

    Supports point-in-time lookups of an account.
    """
    warehouse = create_empty_store(spark)
    dimension_changes.rebuild_user_history(
        warehouse, *read(spark, data_dir, USERS, USER_CHANGES)
    )
    return warehouse.read(dimension_changes.USER_HISTORY)
