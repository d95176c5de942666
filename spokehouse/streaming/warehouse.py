"""Streaming loads for the user dimension and the ride fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokehouse.model.warehouse import DIM_USERS, DIMENSIONS, FACT_RIDES
from spokehouse.operators.dedupe import first_per_key
from spokehouse.operators.joins import filter_missing_keys
from spokehouse.plans.dimensions import stage_calendar, stage_users, with_surrogate_keys
from spokehouse.plans.facts import (
    find_hot_foreign_keys,
    with_ride_dimension_keys,
    select_rides,
)
from spokehouse.plans.star import LoadSettings
from spokehouse.sources.scratch import Batch
from spokehouse.sources.store import Load, Store
from spokehouse.streaming.sink import start_job


def feed_user_dimension(
    warehouse: Store, user_changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert each new phone number from its first non-delete change. Assumes changes arrive in ``change_id`` order."""

    def stage_batch(batch: Batch, _batch_no: int) -> list[Load]:
        first_changes = first_per_key(batch.rows, ["user_phone"], ["change_id"])
        return [
            stage_users(
                warehouse,
                first_changes.withColumnRenamed("change_id", "first_change_id"),
            )
        ]

    warehouse.create(DIM_USERS)
    return start_job(
        warehouse, DIM_USERS, user_changes.where(~col("is_deleted")), stage_batch, every
    )


def feed_ride_facts(
    warehouse: Store,
    rentals: DataFrame,
    settings: LoadSettings | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Add new dates to the calendar, then append one fact per qualifying rental id, even if late or duplicated."""
    settings = settings or LoadSettings()

    def stage_batch(batch: Batch, _batch_no: int) -> list[Load]:
        warehouse.publish(stage_calendar(warehouse, batch.rows, settings.weekend))
        existing_facts = warehouse.read(FACT_RIDES, batch.partitions)
        hot_keys = find_hot_foreign_keys(batch.rows)
        new_rides = filter_missing_keys(
            first_per_key(batch.rows, ["rental_id"], ["recorded_at"]),
            existing_facts,
            "rental_id",
        )
        facts = with_surrogate_keys(
            with_ride_dimension_keys(warehouse, new_rides, settings.statuses, hot_keys),
            warehouse,
            DIM_USERS,
            hot=hot_keys,
        )
        return [warehouse.stage(FACT_RIDES, facts, partitions=batch.partitions)]

    warehouse.create(*DIMENSIONS, FACT_RIDES)
    rides = select_rides(rentals, settings.years).drop(
        "start_time", "end_time", "start_year"
    )
    return start_job(warehouse, FACT_RIDES, rides, stage_batch, every)
