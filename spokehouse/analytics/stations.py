"""When stations are busy and how bikes travel between them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    hour,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    weekday,
    when,
)

from spokehouse.functions.dates import explode_date_range, in_period
from spokehouse.functions.durations import (
    SECONDS_TOTAL,
    is_completed_ride,
    seconds_between,
)
from spokehouse.functions.totals import zero_if_null, ratio
from spokehouse.operators.graph import page_rank
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.operators.ordered import last_before, with_running_measures, sum_before
from spokehouse.sources.scratch import snapshot

STATION = "station_name"


def hourly_profile(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Each known station's rentals by weekday and hour, and which of those at most 168 hours is its peak."""
    station = Window.partitionBy(STATION)
    return (
        rentals.groupBy(
            STATION,
            to_date("start_time").alias("date"),
            hour("start_time").alias("hour"),
        )
        .count()
        .groupBy(STATION, (weekday("date") + 1).alias("iso_weekday"), "hour")
        .agg(F.sum("count").alias("rentals"), count("*").alias("active_dates"))
        .join(stations, STATION, "left_semi")
        .withColumn(
            "station_share", ratio(col("rentals"), F.sum("rentals").over(station))
        )
        .withColumn(
            "is_peak",
            row_number().over(station.orderBy(desc("rentals"), "iso_weekday", "hour"))
            == 1,
        )
    )


def daily_rentals(
    rentals: DataFrame, stations: DataFrame, first: date, last: date
) -> DataFrame:
    """``rentals`` for every known station and every ``date`` from ``first`` to ``last``, 0 where there are none."""
    counts = (
        rentals.where(in_period("start_time", first, last + timedelta(days=1)))
        .groupBy(STATION, to_date("start_time").alias("date"))
        .agg(count("*").alias("rentals"))
    )
    days = stations.select(
        STATION, explode_date_range(lit(first), lit(last)).alias("date")
    )
    return days.join(counts, [STATION, "date"], "left").withColumn(
        "rentals", zero_if_null("rentals")
    )


def daily_trend(rentals: DataFrame, stations: DataFrame, year: int) -> DataFrame:
    """Each station's daily rentals through the year, with a seven-day mean and a running total."""
    new_year = date(year, 1, 1)
    in_order = Window.partitionBy(STATION).orderBy("date")
    return (
        daily_rentals(
            rentals, stations, new_year - timedelta(days=6), date(year, 12, 31)
        )
        .withColumn(
            "mean_7_days", F.sum("rentals").over(in_order.rowsBetween(-6, 0)) / 7
        )
        .where(col("date") >= lit(new_year))
        .withColumn("year_to_date", F.sum("rentals").over(in_order))
    )


def peak_load(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """The most bikes ever out at once from each station, and for how long in all that exceeded its capacity.

    Departures and returns are swept in time order. At one instant returns come first, so that a ride which ends
    as another starts does not overlap it.
    """
    steps = array(
        struct(col("start_time").alias("at"), lit(1).alias("step")),
        struct(col("end_time").alias("at"), lit(-1).alias("step")),
    )
    events = rentals.where(is_completed_ride()).select(
        STATION, "rental_id", inline(steps)
    )
    swept = with_running_measures(
        events,
        [STATION],
        ["at", "step", "rental_id"],
        out=sum_before(col("step")),
        since=last_before(col("at")),
    )
    out = col("out")
    known = stations.select(STATION, "capacity")
    loads = (
        lookup(
            swept.where(out > 0),
            known,
            [STATION],
            "inner",
            HotKeys(rentals, "rental_id"),
        )
        .groupBy(STATION)
        .agg(
            F.max(out).alias("peak_out"),
            min_by("since", struct(-out, "since")).alias("peak_at"),
            F.sum(
                when(out > col("capacity"), seconds_between(col("since"), col("at")))
            ).alias("seconds"),
        )
    )
    return known.join(loads, STATION, "left").select(
        *known.columns,
        zero_if_null("peak_out").alias("peak_out"),
        "peak_at",
        zero_if_null("seconds").cast(SECONDS_TOTAL).alias("seconds_over_capacity"),
    )


def bike_moves(rentals: DataFrame, stations: DataFrame, *figures: Column) -> DataFrame:
    """Aggregate the moves between each two known stations. A move links two consecutive rentals of a bike."""
    starts = rentals.select(
        "bike_serial_number",
        "start_time",
        "rental_id",
        col(STATION).alias("to_station"),
    )
    moves = with_running_measures(
        starts,
        ["bike_serial_number"],
        ["start_time", "rental_id"],
        from_station=last_before(col("to_station")),
    )
    pairs = moves.groupBy("from_station", "to_station").agg(*figures)
    # Inner joins stay after the aggregate, where they see few rows. Semi joins would be moved ahead of it.
    for end in ("to_station", "from_station"):
        pairs = pairs.join(stations.select(col(STATION).alias(end)), end)
    return pairs


def move_matrix(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves and distinct bikes between each two stations, and each pair's share of the moves from its origin."""
    figures = count("*").alias("moves"), count_distinct("bike_serial_number").alias(
        "bikes"
    )
    share = ratio(col("moves"), F.sum("moves").over(Window.partitionBy("from_station")))
    return bike_moves(rentals, stations, *figures).withColumn("share", share)


def station_pagerank(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Where bikes end up in the long run: each station's PageRank over the moves between different stations."""
    moves = bike_moves(rentals, stations, count("*")).toDF("source", "node", "weight")
    edges = snapshot(moves.where(col("source") != col("node")))
    ranked = page_rank(stations.select(col(STATION).alias("node")), edges)
    for end, name in (("node", "moves_in"), ("source", "moves_out")):
        ranked = ranked.join(
            edges.groupBy(col(end).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    counts = ["moves_in", "moves_out"]
    return ranked.select(col("node").alias(STATION), *counts, "score").fillna(0, counts)
