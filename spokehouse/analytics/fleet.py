"""Fleet analytics: bike usage, maintenance and ratings.

Date-level analyses first aggregate events to one row per bike and date, so the size of each window partition is
bounded by the number of dates. Analyses that need individual events in order use ``with_running_measures``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lag,
    least,
    lit,
    to_date,
    when,
)

from spokehouse.functions.dates import explode_date_range, in_year
from spokehouse.functions.durations import (
    SECONDS_TOTAL,
    is_completed_ride,
    ride_minutes,
    seconds_between,
)
from spokehouse.functions.totals import money_sum, zero_if_null, ratio
from spokehouse.model.table import MONEY_TOTAL
from spokehouse.model.warehouse import RENTABLE_STATUSES
from spokehouse.operators.dedupe import last_per_key
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.operators.ordered import (
    as_of_join,
    count_smaller,
    max_before,
    with_running_measures,
)
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot

BIKE = "bike_serial_number"
SECONDS_PER_DAY = 86_400


def profitability(
    bikes: DataFrame, rentals: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Compute each bike's lifetime margin (revenue minus repair cost) and rank it within its bike type."""
    rental_totals = rentals.groupBy(BIKE).agg(
        count("*").alias("rentals"), money_sum("total_price").alias("revenue")
    )
    repair_totals = maintenance.groupBy(BIKE).agg(
        count("*").alias("jobs"), money_sum("job_cost").alias("repair_cost")
    )
    margins = snapshot(
        bikes.join(rental_totals, BIKE, "left")
        .join(repair_totals, BIKE, "left")
        .select(BIKE, "bike_type", "rentals", "jobs", "revenue", "repair_cost")
        .fillna(0)
        .withColumn("margin", (col("revenue") - col("repair_cost")).cast(MONEY_TOTAL))
    ).withColumn("_loss", -col("margin"))
    higher_margin_counts = count_smaller(margins, ["bike_type"], "_loss", "_better")
    ranked = lookup(
        margins,
        higher_margin_counts,
        ["bike_type", "_loss"],
        hot=HotKeys(margins, BIKE),
    )
    return ranked.withColumn("rank_in_type", col("_better") + 1).drop(
        "_loss", "_better"
    )


def double_bookings(rentals: DataFrame) -> DataFrame:
    """Find completed rentals that overlap an earlier completed rental of the same bike."""
    rides = rentals.where(is_completed_ride()).select(
        "rental_id", BIKE, "start_time", "end_time"
    )
    overlap = seconds_between(col("start_time"), least("end_time", "busy_until"))
    return (
        with_running_measures(
            rides,
            [BIKE],
            ["start_time", "rental_id"],
            busy_until=max_before(col("end_time")),
        )
        .where(col("start_time") < col("busy_until"))
        .select(
            "rental_id",
            BIKE,
            "busy_until",
            overlap.cast(SECONDS_TOTAL).alias("overlap_seconds"),
        )
    )


def status_at_ride_start(
    rentals: DataFrame,
    bikes: DataFrame,
    bike_changes: DataFrame,
    year: int,
    statuses: Collection[str] = RENTABLE_STATUSES,
) -> DataFrame:
    """Flag whether each rental in the year qualifies by its bike's status as of ride start, and as first stored."""
    status_history = union_all(
        df.drop("bike_type", "bike_model") for df in (bikes, bike_changes)
    )
    initial_eligibility = bikes.select(
        BIKE, col("bike_status").isin(*statuses).alias("_frozen")
    )
    deduped_history = last_per_key(
        status_history, [BIKE, "changed_at"], ["change_id"]
    ).drop("change_id")
    timeline = snapshot(lookup(deduped_history, initial_eligibility, [BIKE]))
    rides = rentals.where(in_year("start_time", year)).select(
        "rental_id", BIKE, "start_time"
    )
    return as_of_join(
        rides, timeline, BIKE, at="start_time", since="changed_at", row_id="rental_id"
    ).select(
        "rental_id",
        BIKE,
        col("bike_status").alias("status_at_start"),
        col("changed_at").alias("status_changed_at"),
        col("bike_status").isin(*statuses).eqNullSafe(True).alias("qualifies"),
        col("_frozen").eqNullSafe(True).alias("qualifies_frozen"),
    )


def rides_while_in_workshop(rentals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Find rentals that start on a date when the bike was under maintenance. An open job covers all later dates.

    To avoid a many-to-many join, jobs are aggregated into a timeline per bike: a closed job is counted on each date
    it covers, and an open job is added to a running count. An as-of join then looks up one entry per rental.
    """
    rides = rentals.select("rental_id", BIKE, to_date("start_time").alias("date"))
    min_ride_date, max_ride_date = rides.agg(F.min("date"), F.max("date")).first()
    is_open = col("date_end").isNull()
    job_id = col("maintenance_id")
    range_start = greatest("date_start", lit(min_ride_date))
    range_end = when(is_open, range_start).otherwise(
        least("date_end", lit(max_ride_date))
    )
    running_window = Window.partitionBy(BIKE).orderBy("_day")
    timeline = snapshot(
        maintenance.where(range_start <= range_end)
        .select(
            BIKE,
            job_id,
            "date_end",
            explode_date_range(range_start, range_end).alias("_day"),
        )
        .groupBy(BIKE, "_day")
        .agg(
            count_if(~is_open).alias("_closed"),
            F.min(when(~is_open, job_id)).alias("_first_closed"),
            count_if(is_open).alias("_open"),
            F.min(when(is_open, job_id)).alias("_first_open"),
        )
        .withColumns(
            {
                "_open": F.sum("_open").over(running_window),
                "_first_open": F.min("_first_open").over(running_window),
            }
        )
    )
    is_same_day = col("_day") == col("date")
    closed_job_count = when(is_same_day, col("_closed")).otherwise(0)
    return (
        as_of_join(rides, timeline, BIKE, at="date", since="_day", row_id="rental_id")
        .select(
            *rides.columns,
            (closed_job_count + col("_open")).alias("jobs"),
            least(when(is_same_day, col("_first_closed")), "_first_open").alias(
                "first_maintenance_id"
            ),
            (closed_job_count == 0).alias("only_open_jobs"),
        )
        .where(col("jobs") > 0)
    )


def downtime_periods(maintenance: DataFrame, report_date: date) -> DataFrame:
    """Merge each bike's overlapping or adjacent jobs into downtime periods. Open jobs run until ``report_date``."""
    jobs_by_start_date = (
        maintenance.withColumn("_end", coalesce("date_end", lit(report_date)))
        .where(col("_end") >= col("date_start"))
        .groupBy(BIKE, "date_start")
        .agg(
            F.max("_end").alias("_end"),
            count("*").alias("jobs"),
            F.sum("job_cost").alias("cost"),
            bool_or(col("date_end").isNull()).alias("_open"),
        )
    )
    bike_window = Window.partitionBy(BIKE).orderBy("date_start")
    max_previous_end = F.max("_end").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        jobs_by_start_date.withColumn(
            "_after_gap", datediff("date_start", max_previous_end) > 1
        )
        .withColumn("_spell", count_if("_after_gap").over(bike_window))
        .groupBy(BIKE, "_spell")
        .agg(
            F.min("date_start").alias("spell_start"),
            F.max("_end").alias("spell_end"),
            (datediff(F.max("_end"), F.min("date_start")) + 1).alias("spell_days"),
            F.sum("jobs").alias("jobs"),
            money_sum("cost").alias("repair_cost"),
            bool_or("_open").alias("has_open_job"),
        )
        .drop("_spell")
    )


def usage_between_visits(maintenance: DataFrame, rentals: DataFrame) -> DataFrame:
    """Compute each bike's usage between maintenance visits. A ride on a visit date counts toward the next visit."""
    visits = maintenance.select(
        BIKE, col("date_start").alias("_day"), lit(True).alias("_is_visit")
    )
    rides = rentals.select(
        BIKE,
        to_date("start_time").alias("_day"),
        lit(False).alias("_is_visit"),
        ride_minutes().alias("minutes"),
    )
    daily_totals = (
        union_all([visits, rides])
        .groupBy(BIKE, "_day")
        .agg(
            count_if("_is_visit").alias("jobs"),
            count_if(~col("_is_visit")).alias("rentals"),
            F.sum("minutes").alias("minutes"),
        )
    )
    bike_window = Window.partitionBy(BIKE).orderBy("_day")
    preceding_window = bike_window.rowsBetween(Window.unboundedPreceding, -1)
    usage_cols = ("rentals", "minutes")
    return (
        daily_totals.withColumns(
            {
                name: zero_if_null(F.sum(name).over(preceding_window))
                for name in usage_cols
            }
        )
        .where(col("jobs") > 0)
        .select(
            BIKE,
            col("_day").alias("visit_date"),
            lag("_day").over(bike_window).alias("previous_visit"),
            "jobs",
            *(
                (col(name) - lag(name, default=0).over(bike_window)).alias(name)
                for name in usage_cols
            ),
        )
    )


def daily_utilisation(rentals: DataFrame, bikes: DataFrame) -> DataFrame:
    """Compute the share of fleet time in use by bike type and date, splitting rides at midnight."""
    midnight, next_midnight = (
        date_add("date", days).cast("timestamp_ntz") for days in (0, 1)
    )
    segment_seconds = seconds_between(
        greatest("start_time", midnight), least("end_time", next_midnight)
    )
    daily_usage = (
        rentals.where(is_completed_ride())
        .withColumn(
            "date", explode_date_range(to_date("start_time"), to_date("end_time"))
        )
        .where(col("end_time") > midnight)
        .groupBy(BIKE, "date")
        .agg(F.sum(segment_seconds).alias("seconds"))
        .join(bikes.select(BIKE, "bike_type"), BIKE)
        .groupBy("bike_type", "date")
        .agg(
            F.sum("seconds").cast(SECONDS_TOTAL).alias("ridden_seconds"),
            count("*").alias("bikes_used"),
        )
    )
    fleet_sizes = bikes.groupBy("bike_type").agg(count("*").alias("fleet_size"))
    utilisation = ratio(col("ridden_seconds"), col("fleet_size") * SECONDS_PER_DAY)
    return daily_usage.join(fleet_sizes, "bike_type").withColumn(
        "utilisation", utilisation
    )


def ratings_by_model(
    feedbacks: DataFrame, rentals: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Aggregate ratings by bike type and model, using the latest feedback per rental and author."""
    rating = col("rate")
    cleaned_feedback = feedbacks.select(
        "feedback_id",
        "rental_id",
        col("user_phone").alias("_author"),
        when(rating.between(1, 5), rating).alias("rate"),
        (col("comment_text") != "").alias("_has_comment"),
    )
    latest_feedback = last_per_key(
        cleaned_feedback, ["rental_id", "_author"], ["feedback_id"]
    )
    rides = rentals.select("rental_id", "user_phone", BIKE)
    models = bikes.select(BIKE, "bike_type", "bike_model")
    ride_feedback = lookup(
        latest_feedback,
        rides,
        ["rental_id"],
        "inner",
        HotKeys(feedbacks, "feedback_id"),
    )
    return (
        lookup(ride_feedback, models, [BIKE], "inner", HotKeys(rentals, "rental_id"))
        .groupBy("bike_type", "bike_model")
        .agg(
            count("*").alias("feedbacks"),
            count(rating).alias("rated"),
            avg(rating).alias("mean_rate"),
            count_if(rating <= 2).alias("low_ratings"),
            count_if("_has_comment").alias("with_comment"),
            count_if(col("_author") != col("user_phone")).alias("by_other_user"),
        )
    )
