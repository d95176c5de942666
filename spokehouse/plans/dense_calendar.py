"""A date dimension without gaps, for reports that must include days with no events."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    extract,
    greatest,
    least,
    lit,
    to_date,
    weekofyear,
)

from spokehouse.functions.dates import (
    SATURDAY_SUNDAY,
    date_parts,
    day_name,
    explode_date_range,
    is_weekend,
)
from spokehouse.model.table import BOOLEAN, DATE, INT, TEXT, Field, Table
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import scratch_scope, snapshot
from spokehouse.sources.store import Store

DENSE_CALENDAR = Table(
    "dim_time_dense",
    (
        Field("date", DATE),
        *(
            Field(part, INT)
            for part in ("day", "month", "year", "quarter", "iso_year", "iso_week")
        ),
        Field("day_of_week", TEXT),
        Field("is_weekend", BOOLEAN),
        Field("has_events", BOOLEAN),
    ),
)


def build_dense_calendar(
    rentals: DataFrame,
    maintenance: DataFrame,
    weekend_days: Collection[str] = SATURDAY_SUNDAY,
) -> DataFrame:
    """Build one row per day spanning all start and end dates. ``has_events`` marks days on which an event starts."""
    date_ranges = union_all(
        [
            rentals.select(
                to_date("start_time").alias("date"), to_date("end_time").alias("_end")
            ),
            maintenance.select(
                col("date_start").alias("date"), col("date_end").alias("_end")
            ),
        ]
    )
    event_dates = snapshot(
        date_ranges.groupBy("date").agg(
            F.min("_end").alias("_first_end"), F.max("_end").alias("_last_end")
        )
    )
    bounds = event_dates.agg(
        F.min(least("date", "_first_end")).alias("first"),
        F.max(greatest("date", "_last_end")).alias("last"),
    )
    date_spine = bounds.select(explode_date_range("first", "last").alias("date"))
    return date_spine.join(
        event_dates.select("date", lit(True).alias("has_events")), "date", "left"
    ).withColumns(
        date_parts("date")
        | {
            "iso_year": extract(lit("YEAROFWEEK"), "date"),
            "iso_week": weekofyear("date"),
            "day_of_week": day_name("date"),
            "is_weekend": is_weekend("date", weekend_days),
            "has_events": col("has_events").isNotNull(),
        }
    )


def rebuild_dense_calendar(
    warehouse: Store,
    rentals: DataFrame,
    maintenance: DataFrame,
    weekend_days: Collection[str] = SATURDAY_SUNDAY,
) -> int:
    """Overwrite the calendar table and return the number of days written."""
    warehouse.create(DENSE_CALENDAR)
    with scratch_scope(warehouse.spark):
        return warehouse.replace(
            DENSE_CALENDAR, build_dense_calendar(rentals, maintenance, weekend_days)
        )
