"""Rider analytics: cohort retention, RFM scores, top riders and linked accounts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    month,
    quarter,
    row_number,
    to_date,
    unix_date,
)

from spokehouse.functions.dates import in_year, month_start
from spokehouse.functions.durations import ride_minutes
from spokehouse.functions.text import normalize_text
from spokehouse.functions.totals import money_sum, zero_if_null, ratio
from spokehouse.model.table import MONEY_TOTAL
from spokehouse.model.warehouse import RENTABLE_STATUSES
from spokehouse.operators.graph import connected_components
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_existing_keys, lookup
from spokehouse.operators.ordered import count_smaller
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot_with_metric, snapshot

PHONE = "user_phone"


def cohort_retention(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Compute monthly retention for each registration cohort, starting from the registration month."""

    def month_index(column: str) -> Column:
        return F.year(column) * 12 + month(column)

    cohorts = users.select(
        PHONE, month_start("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        rentals.groupBy(PHONE, month_index("start_time").alias("_month"))
        .count()
        .join(cohorts, PHONE)
        .withColumn("months_since", col("_month") - month_index("cohort_month"))
        .where(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_riders"), F.sum("count").alias("rentals"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_size", "active_riders", "rentals"
        )
        .withColumn("retention", ratio(col("active_riders"), col("cohort_size")))
    )


def rfm_scores(users: DataFrame, rentals: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each registered rider's recency, frequency and spend by the fraction of riders with a lower value."""
    riders, rider_count = snapshot_with_metric(
        rentals.groupBy(PHONE)
        .agg(
            to_date(F.max("start_time")).alias("last_ride"),
            count("*").alias("rentals"),
            zero_if_null(money_sum("total_price")).alias("spend"),
        )
        .join(users.select(PHONE), PHONE)
    )
    # Cast the three metrics to a common type so they can be ranked in a single pass.
    metrics = {
        "recency_score": unix_date("last_ride").cast(MONEY_TOTAL),
        "frequency_score": col("rentals").cast(MONEY_TOTAL),
        "spend_score": col("spend"),
    }
    values = riders.withColumns(metrics).unpivot([], list(metrics), "_score", "_value")
    bucket = (
        call_function("div", col("_below") * num_buckets, lit(max(rider_count, 1))) + 1
    )
    buckets = snapshot(
        count_smaller(values, ["_score"], "_value", "_below").withColumn(
            "_grade", bucket.cast("int")
        )
    )
    scored = riders
    for name, value in metrics.items():
        score_lookup = buckets.where(col("_score") == name).select(
            "_value", col("_grade").alias(name)
        )
        hot_keys = HotKeys(riders.withColumn("_value", value), PHONE)
        scored = lookup(
            scored.withColumn("_value", value), score_lookup, ["_value"], hot=hot_keys
        ).drop("_value")
    return scored


def top_riders(
    rentals: DataFrame,
    users: DataFrame,
    bikes: DataFrame,
    stations: DataFrame,
    year: int,
    top_n: int = 10,
    statuses: Collection[str] = RENTABLE_STATUSES,
) -> DataFrame:
    """Return the most frequent registered riders per known station and quarter, on bikes with the given statuses.

    Spark applies the rank limit before the shuffle, so each task emits at most ``top_n`` rows per station and quarter.
    """
    rank_window = Window.partitionBy("station_name", "quarter").orderBy(
        desc("rentals"), desc("minutes"), PHONE
    )
    rides = rentals.where(in_year("start_time", year))
    hot_keys = HotKeys(rentals, "rental_id")
    rentable = bikes.where(col("bike_status").isin(*statuses))
    return (
        filter_existing_keys(
            filter_existing_keys(rides, stations, "station_name", hot_keys),
            rentable,
            "bike_serial_number",
            hot_keys,
        )
        .groupBy("station_name", quarter("start_time").alias("quarter"), PHONE)
        .agg(
            count("*").alias("rentals"),
            zero_if_null(F.sum(ride_minutes())).alias("minutes"),
        )
        .join(users.select(PHONE), PHONE)
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select("station_name", "quarter", "rank_no", PHONE, "rentals", "minutes")
    )


def account_groups(users: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared current or historical emails.

    Each account is linked only to the lowest phone number sharing its email, which yields the same components as
    linking all pairs. Accounts with no shared email are excluded from the graph iteration.
    """
    account_emails = union_all(
        df.select(PHONE, normalize_text("email").alias("email"))
        for df in (users, user_changes)
    )
    nonempty_emails = account_emails.where(col("email") != "")
    shared_emails = (
        nonempty_emails.groupBy("email")
        .agg(F.min(PHONE).alias("b"), F.max(PHONE).alias("_last"))
        .where("b < _last")
    )
    edges = lookup(
        nonempty_emails,
        shared_emails,
        ["email"],
        "inner",
        HotKeys(nonempty_emails, PHONE),
    )
    components = connected_components(edges.select(col(PHONE).alias("a"), "b"))

    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    members_with_size = lookup(
        components, group_sizes, ["root"], hot=HotKeys(components, "node")
    )
    group_members = union_all(
        [members_with_size, group_sizes.withColumn("node", col("root"))]
    )
    return (
        account_emails.select(PHONE)
        .distinct()
        .join(group_members.withColumnRenamed("node", PHONE), PHONE, "left")
        .select(PHONE, coalesce("root", PHONE).alias("group_phone"), "group_size")
        .fillna({"group_size": 1})
    )
