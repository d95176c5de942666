"""Audits for missing, duplicate and stale data caused by the insert-only loads."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from spokehouse.functions.dates import in_year, month_start
from spokehouse.functions.durations import ride_minutes
from spokehouse.functions.totals import money_sum, zero_if_null, ratio
from spokehouse.model.operational import RENTALS
from spokehouse.model.table import MONEY_TOTAL
from spokehouse.model.warehouse import RENTABLE_STATUSES
from spokehouse.operators.dedupe import latest_changes
from spokehouse.operators.diff import diff_snapshots
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_existing_keys, lookup, with_exists_flag
from spokehouse.sources.frames import union_all


def load_reconciliation(
    rentals: DataFrame,
    maintenance: DataFrame,
    users: DataFrame,
    bikes: DataFrame,
    stations: DataFrame,
    year: int,
    statuses: Collection[str] = RENTABLE_STATUSES,
) -> DataFrame:
    """Count all source events and sum their amounts by source table, month and fact load outcome."""

    def select_outcomes(
        events: DataFrame,
        source_table: str,
        start_col: str,
        amount_col: str,
        outcome: Column,
    ) -> DataFrame:
        group_cols = (
            lit(source_table).alias("source_table"),
            month_start(start_col).alias("month_start"),
            outcome.alias("outcome"),
        )
        return events.select(*group_cols, col(amount_col).alias("amount"))

    def loaded_outcome(*exists_flags: str) -> Column:
        return when(least(*exists_flags), "loaded").otherwise("loaded_null_key")

    ride_in_year = in_year("start_time", year)
    job_in_year = in_year("date_start", year)
    rides = rentals.where(ride_in_year)
    hot_keys = HotKeys(rentals, "rental_id")
    rides = with_exists_flag(rides, stations, "station_name", "_station", hot_keys)
    rides = with_exists_flag(rides, users, "user_phone", "_user", hot_keys)
    rides = lookup(
        rides,
        bikes.select("bike_serial_number", "bike_status"),
        ["bike_serial_number"],
        hot=hot_keys,
    )
    ride_outcome = (
        when(col("bike_status").isNull(), "unknown_bike")
        .when(~col("bike_status").isin(*statuses), "bike_not_available")
        .otherwise(loaded_outcome("_user", "_station"))
    )
    jobs = maintenance.where(job_in_year)
    hot_keys = HotKeys(maintenance, "maintenance_id")
    jobs = with_exists_flag(jobs, stations, "station_name", "_station", hot_keys)
    jobs = with_exists_flag(jobs, bikes, "bike_serial_number", "_bike", hot_keys)

    # Events from other years need no foreign key lookup, so they bypass the joins.
    outcomes = [
        select_outcomes(rides, "rentals", "start_time", "total_price", ride_outcome),
        select_outcomes(
            rentals.where(~ride_in_year),
            "rentals",
            "start_time",
            "total_price",
            lit("other_year"),
        ),
        select_outcomes(
            jobs,
            "maintenance",
            "date_start",
            "job_cost",
            loaded_outcome("_bike", "_station"),
        ),
        select_outcomes(
            maintenance.where(~job_in_year),
            "maintenance",
            "date_start",
            "job_cost",
            lit("other_year"),
        ),
    ]
    return (
        union_all(outcomes)
        .groupBy("source_table", "month_start", "outcome")
        .agg(
            count("*").alias("events"),
            zero_if_null(money_sum("amount")).alias("amount"),
        )
    )


def find_duplicate_rentals(rentals: DataFrame) -> DataFrame:
    """Find groups of rentals that match on every column the fact load compares.

    A group with only one distinct start time suggests that the same rental was resent.
    """
    match_cols = [
        "user_phone",
        "bike_serial_number",
        "station_name",
        "date",
        "duration_minutes",
    ]
    return (
        rentals.withColumns(
            {"date": to_date("start_time"), "duration_minutes": ride_minutes()}
        )
        .groupBy(*match_cols)
        .agg(
            F.min("rental_id").alias("first_rental_id"),
            count("*").alias("rentals"),
            count_distinct("start_time").alias("distinct_starts"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .where(col("rentals") > 1)
        .select(
            "first_rental_id",
            *match_cols,
            "rentals",
            "distinct_starts",
            "first_recorded_at",
            "last_recorded_at",
        )
    )


def find_stale_rider_totals(
    rentals: DataFrame,
    bikes: DataFrame,
    load_date: date,
    year: int,
    statuses: Collection[str] = RENTABLE_STATUSES,
) -> DataFrame:
    """Find riders whose facts from the load on ``load_date`` have stale totals due to rentals recorded since."""
    recorded_before_load = col("recorded_at") < lit(load_date)
    rentable_bikes = bikes.where(col("bike_status").isin(*statuses))
    fact_counts = (
        filter_existing_keys(
            rentals, rentable_bikes, "bike_serial_number", HotKeys(rentals, "rental_id")
        )
        .where(recorded_before_load & in_year("start_time", year))
        .groupBy("user_phone")
        .agg(count("*").alias("stale_facts"))
    )
    totals = rentals.groupBy("user_phone").agg(
        count_if(recorded_before_load).alias("stored_count"),
        count("*").alias("current_count"),
        money_sum(when(recorded_before_load, col("total_price"))).alias("stored_price"),
        money_sum("total_price").alias("current_price"),
    )
    return fact_counts.join(
        totals.where(col("current_count") > col("stored_count")), "user_phone"
    )


def arrival_delays(rentals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Count events by days between their start and their arrival in the database, with the cumulative share.

    Use this to decide how long to keep reloading a period for late-arriving data to reach a completeness target.
    """
    delays = union_all(
        events.select(
            lit(source_table).alias("source_table"),
            datediff("recorded_at", start_col).alias("days_late"),
        )
        for source_table, events, start_col in (
            ("rentals", rentals, "start_time"),
            ("maintenance", maintenance, "date_start"),
        )
    )
    source_window = Window.partitionBy("source_table")
    cumulative_share = ratio(
        F.sum("events").over(source_window.orderBy("days_late")),
        F.sum("events").over(source_window),
    )
    counts = delays.groupBy("source_table", "days_late").agg(count("*").alias("events"))
    return counts.withColumn("share_arrived", cumulative_share)


def diff_rental_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rentals inserted, updated or deleted between two snapshots, with the revenue change for each."""
    compare_cols = [
        field.name for field in RENTALS.upload_fields if field.name != RENTALS.key
    ]
    return diff_snapshots(before, after, RENTALS.key, compare_cols).select(
        RENTALS.key,
        "change",
        array_join("changed_columns", ",").alias("changed_columns"),
        (zero_if_null("after.total_price") - zero_if_null("before.total_price"))
        .cast(MONEY_TOTAL)
        .alias("revenue_change"),
    )


def dimension_drift(
    stored: DataFrame, changes: DataFrame, key: str, attributes: Collection[str]
) -> DataFrame:
    """Return one row per attribute that differs between a stored dimension member and its latest change record.

    A deletion is reported as a single row.
    """

    def build_comparison(
        column: str, stored_value: Column, source_value: Column
    ) -> Column:
        string_values = stored_value.cast("string").alias(
            "stored_value"
        ), source_value.cast("string").alias("source_value")
        return struct(lit(column).alias("column_name"), *string_values)

    comparisons = array(
        *(
            build_comparison(name, col(f"_stored.{name}"), col(name))
            for name in attributes
        )
    )
    if "is_deleted" in changes.columns:
        deletion = array(build_comparison("is_deleted", lit(False), lit(True)))
        comparisons = when(col("is_deleted"), deletion).otherwise(comparisons)
    return (
        latest_changes(changes, key)
        .join(stored.select(key, struct(*attributes).alias("_stored")), key)
        .select(col(key).cast("string").alias("natural_key"), inline(comparisons))
        .where(~col("stored_value").eqNullSafe(col("source_value")))
    )
