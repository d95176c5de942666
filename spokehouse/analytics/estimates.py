"""Approximate metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    to_date,
    when,
    xxhash64,
)

from spokehouse.analytics.reports import grain_label
from spokehouse.functions.dates import explode_date_range, in_year
from spokehouse.functions.durations import ride_minutes
from spokehouse.model.table import BIGINT, BINARY, INT, TEXT, Field, Table
from spokehouse.operators.heavy_values import find_heavy_hitters
from spokehouse.sources.scratch import snapshot
from spokehouse.sources.store import Store

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

RIDER_SKETCHES = Table(
    "rider_sketches",
    (
        Field("year", INT),
        Field("quarter", INT),
        Field("station_name", TEXT),
        Field("rentals", BIGINT),
        Field("riders", BINARY),
    ),
    partition_by="year",
)


def store_rider_sketches(store: Store, rentals: DataFrame, year: int) -> None:
    """Overwrite the year's partition with a rental count and an HLL sketch of riders per quarter and station."""
    sketches = (
        rentals.where(in_year("start_time", year))
        .groupBy(quarter("start_time").alias("quarter"), "station_name")
        .agg(
            lit(year).alias("year"),
            count("*").alias("rentals"),
            _rider_sketch().alias("riders"),
        )
    )
    store.create(RIDER_SKETCHES)
    store.publish(
        store.stage(RIDER_SKETCHES, sketches, store.folders(RIDER_SKETCHES, [year]))
    )


def rider_rollup(
    store: Store,
    year: int,
    quarters: Collection[int] | None = None,
    stations: Collection[str] | None = None,
) -> DataFrame:
    """Return rental counts and estimated distinct riders at every grain for the selected quarters and stations.

    Only the stored sketches are read.
    """
    sketches = store.read(RIDER_SKETCHES, [year])
    for column, filter_values in (("quarter", quarters), ("station_name", stations)):
        if filter_values is not None:
            sketches = sketches.where(col(column).isin(*filter_values))
    return (
        sketches.cube("quarter", "station_name")
        .agg(
            grain_label().alias("grain"),
            F.sum("rentals").alias("rentals"),
            _estimate_distinct_riders(col("riders")).alias("riders_estimate"),
        )
        .select("grain", "quarter", "station_name", "rentals", "riders_estimate")
    )


def rolling_riders(rentals: DataFrame) -> DataFrame:
    """Estimate distinct riders per day and over trailing 7-day and 30-day windows, filling in missing dates.

    Rentals are aggregated into one sketch per day, so only the sketches are replicated across windows.
    """
    daily_sketches = snapshot(
        rentals.groupBy(to_date("start_time").alias("_day")).agg(
            count("*").alias("rentals"), _rider_sketch().alias("riders")
        )
    )
    window_days = {"riders_1_day": 1, "riders_7_days": 7, "riders_30_days": 30}
    age_days = datediff("date", "_day")
    metrics = (
        daily_sketches.withColumn(
            "date",
            explode_date_range("_day", date_add("_day", max(window_days.values()) - 1)),
        )
        .groupBy("date")
        .agg(
            F.sum(when(age_days == 0, col("rentals"))).alias("rentals"),
            *(
                _estimate_distinct_riders(when(age_days < days, col("riders"))).alias(
                    name
                )
                for name, days in window_days.items()
            ),
        )
    )
    date_bounds = daily_sketches.agg(
        F.min("_day").alias("first"), F.max("_day").alias("last")
    )
    return (
        date_bounds.select(explode_date_range("first", "last").alias("date"))
        .join(metrics, "date", "left")
        .fillna(0)
    )


def duration_quantiles(
    rentals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate duration percentiles of closed rentals per station.

    Each percentile is a duration observed at that station, not an interpolated value.
    """
    quantiles = percentile_approx(
        ride_minutes(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        rentals.where(col("end_time").isNotNull())
        .groupBy("station_name")
        .agg(
            count("*").alias("rentals"),
            *(
                quantiles[index].alias(f"p{percentile}_minutes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_hot_rental_keys(rentals: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find the users, bikes and stations that account for at least ``1 / share_denominator`` of all rentals."""
    heavy_hitters = find_heavy_hitters(
        rentals, ["user_phone", "bike_serial_number", "station_name"], share_denominator
    )
    return heavy_hitters.select(
        "column_name",
        "key_value",
        col("count").alias("rentals_estimate"),
        col("total").alias("total_rentals"),
    )


def _rider_sketch() -> Column:
    """Build an HLL sketch of riders. Phone numbers are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("user_phone"), SKETCH_BITS)


def _estimate_distinct_riders(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))
