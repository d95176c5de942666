"""Maintain the current state of rentals and bikes from their change data capture (CDC) streams.

The streaming state holds the latest change per key, including deletes, so an older change that arrives
out of order has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from spokehouse.model.table import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    id_block_partition_expr,
)
from spokehouse.operators.dedupe import latest_changes
from spokehouse.operators.joins import filter_existing_keys
from spokehouse.operators.merge import stage_upsert
from spokehouse.sources.scratch import Batch, capture
from spokehouse.sources.store import Load, Store
from spokehouse.streaming.sink import (
    BATCH_NO,
    get_latest_records,
    stage_updates,
    start_job,
)

OPEN_RENTALS = Table(
    "open_rentals",
    (
        Field("rental_id", BIGINT),
        Field("user_phone", TEXT),
        Field("bike_serial_number", BIGINT),
        Field("station_name", TEXT),
        Field("start_time", TIMESTAMP),
        Field("last_change_id", BIGINT, required=False),
    ),
    partition_by=id_block_partition_expr("rental_id"),
)

BIKE_STATUS = Table(
    "bike_status",
    (
        Field("bike_serial_number", BIGINT),
        Field("bike_type", TEXT),
        Field("bike_status", TEXT),
        Field("changed_at", TIMESTAMP, required=False),
        BATCH_NO,
    ),
)

FLEET_STATUS = Table(
    "fleet_status",
    (
        Field("bike_type", TEXT),
        Field("bike_status", TEXT),
        Field("bikes", BIGINT),
        Field("last_changed_at", TIMESTAMP, required=False),
    ),
)

# Partial aggregates of FLEET_STATUS for each block of consecutive serial numbers.
SERIALS_PER_BLOCK = 1024
FLEET_BLOCKS = Table(
    "fleet_status_blocks", (Field("block", BIGINT), *FLEET_STATUS.fields)
)


def track_open_rentals(
    store: Store, rentals: DataFrame, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of open rentals. The ``rentals`` export is only read to seed it on the first run."""
    is_open = col("end_time").isNull()
    seed_marker = f"seeded {OPEN_RENTALS.name}"

    def stage_batch(batch: Batch, _batch_no: int) -> list[Load]:
        open_rentals = batch.rows.where(is_open & ~col("is_deleted")).withColumnRenamed(
            "change_id", "last_change_id"
        )
        return [stage_upsert(store, OPEN_RENTALS, batch, open_rentals, ["rental_id"])]

    store.create(OPEN_RENTALS)
    if not store.mark(seed_marker):
        store.publish(
            store.stage(OPEN_RENTALS, rentals.where(is_open)), marks={seed_marker: True}
        )
    return start_job(
        store, OPEN_RENTALS, latest_changes(changes, "rental_id"), stage_batch, every
    )


def track_fleet_status(
    store: Store, bikes: DataFrame, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain bike counts by type and status. The ``bikes`` export is only read to seed them on the first run.

    A max timestamp does not support retraction, so the aggregates must be recomputed. They are stored per block of
    serial numbers, and each batch recomputes only the affected blocks.
    """
    serial_col = "bike_serial_number"
    seed_marker = f"seeded {FLEET_STATUS.name}"
    block_col = expr(f"{serial_col} div {SERIALS_PER_BLOCK} AS block")
    group_keys = ("bike_type", "bike_status")

    def stage_statuses(updates: DataFrame, batch_no: int) -> list[Load]:
        status_load = stage_updates(store, BIKE_STATUS, updates, batch_no)
        all_statuses = store.preview(status_load).read(BIKE_STATUS)
        pending_statuses = updates if store.folders(FLEET_BLOCKS) else all_statuses
        affected_blocks = capture(
            pending_statuses.select(block_col).distinct(), FLEET_BLOCKS
        )
        block_counts = (
            get_latest_records(
                filter_existing_keys(
                    all_statuses.select("*", block_col), affected_blocks.rows, "block"
                ),
                [serial_col],
            )
            .groupBy("block", *group_keys)
            .agg(
                count("*").alias("bikes"), F.max("changed_at").alias("last_changed_at")
            )
        )
        block_load = stage_upsert(
            store, FLEET_BLOCKS, affected_blocks, block_counts, ["block"]
        )
        grouped = store.preview(block_load).read(FLEET_BLOCKS).groupBy(*group_keys)
        fleet_counts = grouped.agg(
            F.sum("bikes").alias("bikes"),
            F.max("last_changed_at").alias("last_changed_at"),
        )
        return [
            status_load,
            block_load,
            store.stage(FLEET_STATUS, fleet_counts, store.folders(FLEET_STATUS)),
        ]

    store.create(BIKE_STATUS, FLEET_BLOCKS, FLEET_STATUS)
    if not store.mark(seed_marker):
        store.publish(*stage_statuses(bikes, -1), marks={seed_marker: True})
    latest_statuses = latest_changes(changes.drop("bike_model"), serial_col)
    return start_job(
        store,
        FLEET_STATUS,
        latest_statuses,
        lambda batch, batch_no: stage_statuses(batch.rows, batch_no),
        every,
    )
