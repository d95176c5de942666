"""Maintain running rental totals with streaming aggregations, writing updated rows to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.dates import hour_start
from spokehouse.functions.totals import money_sum, zero_if_null
from spokehouse.model.table import BIGINT, MONEY_TOTAL, TEXT, TIMESTAMP, Field, Table
from spokehouse.model.warehouse import FACT_RENTALS
from spokehouse.operators.merge import stage_upsert
from spokehouse.plans.facts import rider_totals
from spokehouse.sources.scratch import Batch
from spokehouse.sources.store import Load, Store
from spokehouse.streaming.sink import (
    BATCH_NO,
    get_latest_records,
    stage_updates,
    start_job,
)

LATENESS_THRESHOLD_HOURS = 24

RIDER_TOTALS = Table(
    "rider_totals",
    (
        Field("user_phone", TEXT),
        FACT_RENTALS["total_rentals_count"],
        FACT_RENTALS["total_rentals_duration"],
        FACT_RENTALS["total_rentals_price"],
        Field("last_start_time", TIMESTAMP),
        BATCH_NO,
    ),
)

STATION_HOURS = Table(
    "station_hours",
    (
        Field("station_name", TEXT),
        Field("hour_start", TIMESTAMP),
        Field("rentals", BIGINT),
        Field("revenue", MONEY_TOTAL),
        Field("late_rentals", BIGINT),
    ),
    partition_by="year(hour_start)",
)


def track_rider_totals(
    store: Store, rentals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain lifetime totals per phone number. The state holds exact seconds, so minutes are rounded only once."""

    def stage_batch(batch: Batch, batch_no: int) -> list[Load]:
        return [stage_updates(store, RIDER_TOTALS, batch.rows, batch_no)]

    store.create(RIDER_TOTALS)
    totals = rider_totals(rentals, last_start_time=F.max("start_time"))
    return start_job(store, RIDER_TOTALS, totals, stage_batch, every)


def read_current_rider_totals(store: Store) -> DataFrame:
    """Return the totals as of the latest batch, one row per phone number."""
    return get_latest_records(store.read(RIDER_TOTALS), ["user_phone"]).drop(
        BATCH_NO.name
    )


def track_station_hours(
    store: Store, rentals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly rental counts and revenue per station. Late-arriving rentals update the hour they started in."""

    def stage_batch(batch: Batch, _batch_no: int) -> list[Load]:
        return [
            stage_upsert(
                store, STATION_HOURS, batch, batch.rows, ["station_name", "hour_start"]
            )
        ]

    store.create(STATION_HOURS)
    is_late = col("recorded_at") - col("start_time") > make_dt_interval(
        hours=lit(LATENESS_THRESHOLD_HOURS)
    )
    hourly_totals = rentals.groupBy(
        "station_name", hour_start("start_time").alias("hour_start")
    ).agg(
        count("*").alias("rentals"),
        zero_if_null(money_sum("total_price")).alias("revenue"),
        count_if(is_late).alias("late_rentals"),
    )
    return start_job(store, STATION_HOURS, hourly_totals, stage_batch, every)
