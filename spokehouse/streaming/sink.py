"""Write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from spokehouse.model.table import BIGINT, Field, Table
from spokehouse.operators.dedupe import last_per_key
from spokehouse.session import local_shuffle_partitions
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import capture, scratch_scope
from spokehouse.sources.store import Load, Store

T = TypeVar("T")

BATCH_NO = Field("batch_no", BIGINT)
LOADS_BETWEEN_REWRITES = 24


def start_job(
    store: Store,
    output: Table,
    stream: DataFrame,
    stage_batch: Callable[[T, int], Sequence[Load]],
    every: str | None = None,
    take: Callable[[DataFrame, Table, SparkSession], T] = capture,
) -> StreamingQuery:
    """Start a streaming query that updates ``output`` by publishing the loads ``stage_batch`` returns per micro-batch.

    The batch number is committed atomically with the rows, so a batch that Spark replays after a failure
    is detected and skipped. ``take`` materializes the batch first, so stateful operators run only once however
    often it is read. ``every`` is the trigger interval, such as "1 minute"; if omitted, the query processes all
    available data and stops.
    """
    progress_marker = f"stream {output.name}"

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(store.spark):
            batch = take(batch_df, output, store.spark)
            if batch_no > store.mark(progress_marker, -1):
                loads = stage_batch(batch, batch_no)
                store.publish(*loads, marks={progress_marker: batch_no})
                for load in loads:
                    store.merge_small_folders(load.table)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{output.name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_batch)
    )
    # Every state store partition writes files in every batch, and AQE never coalesces these partitions.
    with local_shuffle_partitions(stream.sparkSession):
        return writer.start()


def stage_updates(
    store: Store, table: Table, updates: DataFrame, batch_no: int
) -> Load:
    """Append new row versions to a merge-on-read table, which is read through ``get_latest_records``.

    When a batch's keys are spread across the table, an append scales with the batch size, whereas an upsert would
    scale with the table size. Periodic compaction drops the superseded rows.
    """
    updates = updates.withColumn(BATCH_NO.name, lit(batch_no))
    folders = store.folders(table)
    if len(folders) < LOADS_BETWEEN_REWRITES:
        return store.stage(table, updates)
    return store.stage(
        table,
        get_latest_records(union_all([store.read(table), updates]), [table.key]),
        folders,
    )


def get_latest_records(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, by batch number."""
    return last_per_key(updates, keys, [BATCH_NO.name])
