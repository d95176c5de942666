"""Daily rental demand forecasting per station."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sin,
    to_date,
    when,
    year,
)

from spokehouse.analytics.stations import daily_rentals
from spokehouse.functions.totals import zero_if_null
from spokehouse.learning.linear_models import DIGITS, fit_poisson_regression
from spokehouse.sources.scratch import snapshot_with_metric

DAYS_PER_YEAR = 365.25
HARMONICS = (1, 2)
# A day without rentals counts as zero demand only if there are rentals within this many days both before and after it.
MAX_GAP_DAYS = 7


def forecast_demand(
    rentals: DataFrame, stations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily rentals per station from ``start_date`` to ``end_date``, training on earlier rentals.

    Per-station daily counts are too sparse to model, so trend, seasonality and weekday effects are fitted on the whole
    network and allocated by each station's share of historical rentals. ``baseline`` is the station's daily mean in the
    previous calendar year; ``actual_rentals`` is the observed count, for evaluation only.

    The same model handles any length of history: regularisation shrinks poorly supported effects towards zero.
    """
    history, total_rentals = snapshot_with_metric(
        rentals.where(col("start_time") < lit(start_date))
        .groupBy("station_name", to_date("start_time").alias("date"))
        .count(),
        F.sum("count"),
    )
    network_rate = fit_poisson_regression(
        _operating_day_counts(history), _calendar_features(start_date), col("count")
    )

    base_year = start_date.year - 1
    base_days = (date(base_year + 1, 1, 1) - date(base_year, 1, 1)).days
    station_stats = history.groupBy("station_name").agg(
        (F.sum("count") / (total_rentals or 1)).alias("_share"),
        (F.sum(when(year("date") == base_year, col("count"))) / base_days).alias(
            "baseline"
        ),
    )
    return (
        daily_rentals(rentals, stations, start_date, end_date)
        .join(station_stats, "station_name", "left")
        .select(
            "station_name",
            "date",
            col("rentals").alias("actual_rentals"),
            zero_if_null("baseline").alias("baseline"),
            F.round(zero_if_null("_share") * network_rate, DIGITS).alias("forecast"),
        )
    )


def _operating_day_counts(history: DataFrame) -> DataFrame:
    """Return the network-wide ``count`` per operating day, excluding long gaps such as those around a mistyped date."""
    offset = col("_offset")
    day_count = F.sum(when(offset == 0, col("count")))
    has_both_sides = F.min(offset) * F.max(offset) <= 0
    daily_counts = history.groupBy("date").agg(F.sum("count").alias("count"))
    return (
        daily_counts.withColumn(
            "_offset", explode(sequence(lit(-MAX_GAP_DAYS), lit(MAX_GAP_DAYS)))
        )
        .groupBy(date_add("date", offset).alias("date"))
        .agg(zero_if_null(day_count).alias("count"), has_both_sides.alias("_inside"))
        .where("_inside")
    )


def _calendar_features(origin: date) -> list[Column]:
    years = datediff("date", lit(origin)) / DAYS_PER_YEAR
    fourier_terms = (
        trig_fn(math.tau * harmonic * years)
        for harmonic in HARMONICS
        for trig_fn in (sin, cos)
    )
    return [
        *(F.weekday("date") == weekday for weekday in range(7)),
        years,
        *fourier_terms,
    ]
