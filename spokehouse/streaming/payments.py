"""Flag completed rides that were not paid in full on time, using the rental and payment streams.

Either side can arrive arbitrarily late, so a stream-stream join could never evict its state. Instead, both sides are
stored in tables partitioned by rental id, and each batch re-evaluates only the rentals it references.
Parquet min/max statistics let the scan skip stored rows outside the batch's id range.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, struct, when
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.totals import money_sum, zero_if_null
from spokehouse.model.table import (
    BIGINT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    id_block_partition_expr,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_existing_keys, lookup
from spokehouse.operators.merge import stage_upsert
from spokehouse.session import concurrently
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import Batch, snapshot_with_metric
from spokehouse.sources.store import Load, Store
from spokehouse.streaming.sink import start_job

GRACE_HOURS = 24

_RENTAL_FIELDS = (
    Field("rental_id", BIGINT),
    Field("user_phone", TEXT),
    Field("total_price", MONEY),
)

CHARGED_RIDES = Table(
    "charged_rides",
    (*_RENTAL_FIELDS, Field("start_time", TIMESTAMP), Field("end_time", TIMESTAMP)),
    partition_by=id_block_partition_expr("rental_id"),
)

RECEIPTS = Table(
    "receipts",
    (_RENTAL_FIELDS[0], Field("amount", MONEY), Field("payment_time", TIMESTAMP)),
    partition_by=id_block_partition_expr("rental_id"),
)

UNDERPAID_RIDES = Table(
    "underpaid_rides",
    (
        *_RENTAL_FIELDS,
        Field("payments_in_time", BIGINT),
        Field("paid_in_time", MONEY_TOTAL),
    ),
    partition_by=id_block_partition_expr("rental_id"),
)


def find_underpaid_rides(
    rides: DataFrame, events: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rides in ``events`` that were not paid in full between their start and the end of the grace period.

    Each event is either a payment or a row with a null amount that only triggers evaluation of its ride.
    """
    deadline = col("end_time") + make_dt_interval(hours=lit(GRACE_HOURS))
    on_time_amount = when(
        col("payment_time").between(col("start_time"), deadline), col("amount")
    )
    return (
        lookup(
            events.select(*RECEIPTS.columns), rides, ["rental_id"], "inner", hot_keys
        )
        .groupBy("rental_id", "user_phone", "total_price")
        .agg(
            count(on_time_amount).alias("payments_in_time"),
            zero_if_null(money_sum(on_time_amount)).alias("paid_in_time"),
        )
        .where(col("paid_in_time") < col("total_price"))
    )


def track_underpaid_rides(
    store: Store, rentals: DataFrame, payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``UNDERPAID_RIDES``, removing a ride when a late-arriving payment settles it."""

    def stage_batch(batch: Batch, _batch_no: int) -> list[Load]:
        def get_new_rows(table: Table) -> DataFrame:
            return batch.rows.where(col("_side") == table.name).select(*table.columns)

        rental_ids, (min_id, max_id) = snapshot_with_metric(
            batch.rows.select("rental_id").distinct(),
            struct(F.min("rental_id"), F.max("rental_id")),
        )
        affected_keys = replace(batch, rows=rental_ids)
        in_range = col("rental_id").between(min_id, max_id)
        stored_rides, receipts = (
            store.read(table, batch.partitions).where(in_range)
            for table in streams_by_table
        )
        rides = union_all(
            [
                filter_existing_keys(stored_rides, affected_keys.rows, "rental_id"),
                get_new_rows(CHARGED_RIDES),
            ]
        )
        prior_payments = filter_existing_keys(
            receipts, affected_keys.rows, "rental_id", HotKeys(receipts, "payment_time")
        )
        underpaid_rides = find_underpaid_rides(
            rides,
            union_all([prior_payments, batch.rows]),
            HotKeys(batch.rows, "payment_time"),
        )
        upsert = partial(
            stage_upsert,
            store,
            UNDERPAID_RIDES,
            affected_keys,
            underpaid_rides,
            ["rental_id"],
        )
        appends = (
            partial(
                store.stage, table, get_new_rows(table), partitions=batch.partitions
            )
            for table in streams_by_table
        )
        return concurrently(store.spark, [upsert, *appends])

    store.create(CHARGED_RIDES, RECEIPTS, UNDERPAID_RIDES)
    streams_by_table = {
        CHARGED_RIDES: rentals.where("end_time IS NOT NULL AND total_price > 0"),
        RECEIPTS: payments,
    }
    events = union_all(
        df.select(*table.columns, lit(table.name).alias("_side"))
        for table, df in streams_by_table.items()
    )
    return start_job(store, UNDERPAID_RIDES, events, stage_batch, every)
