"""Snapshot facts that complement the star schema: a periodic fleet snapshot and an accumulating rental snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lead, lit, to_date, when

from spokehouse.functions.dates import explode_date_range
from spokehouse.functions.totals import zero_if_null
from spokehouse.operators.dedupe import CHANGE_ORDER, last_per_key
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.operators.ordered import with_running_measures, sum_before
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot


def daily_fleet_status(
    bikes: DataFrame, bike_changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count bikes by type and status at the end of each day from ``start_date`` to ``end_date``, inclusive.

    To avoid generating a row per bike per day, each bike's last change of the day becomes a -1 delta for its old
    state and a +1 delta for its new state. The counts are running sums of these deltas.
    """
    state_cols = ["bike_type", "bike_status"]
    history = union_all([bikes, bike_changes]).withColumn(
        "date", greatest(to_date("changed_at"), lit(start_date))
    )
    daily_states = last_per_key(
        history.where(col("date") <= lit(end_date)),
        ["bike_serial_number", "date"],
        CHANGE_ORDER,
    )
    next_change_date = lead("date").over(
        Window.partitionBy("bike_serial_number").orderBy("date")
    )
    deltas = snapshot(
        daily_states.withColumn("until", next_change_date)
        .selectExpr(*state_cols, "stack(2, date, 1, until, -1) AS (date, step)")
        .groupBy(*state_cols, "date")
        .agg(F.sum("step").alias("step"))
    )
    date_spine = (
        deltas.groupBy(*state_cols)
        .agg(F.min("date").alias("since"))
        .withColumn("date", explode_date_range("since", lit(end_date)))
    )
    return (
        date_spine.join(deltas, [*state_cols, "date"], "left")
        .select(
            "date",
            *state_cols,
            F.sum("step")
            .over(Window.partitionBy(*state_cols).orderBy("date"))
            .alias("bikes"),
        )
        .where(col("bikes") > 0)
    )


def rental_milestones(
    rentals: DataFrame, payments: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Return one row per rental with its start, end, recorded, first payment and paid-in-full timestamps.

    ``paid_in_full_at`` is the time of the first payment, ordered by time and then ID, at which the running total
    reaches the price. A later refund does not reset it.
    """
    order_cols = ["payment_time", "payment_id"]
    running_totals = with_running_measures(
        payments.drop("payment_method"),
        ["rental_id"],
        order_cols,
        _before=sum_before(col("amount")),
    )
    prices = rentals.select("rental_id", "total_price")
    is_paid_in_full = col("_before") + col("amount") >= col("total_price")
    payment_milestones = (
        lookup(
            running_totals,
            prices,
            ["rental_id"],
            "inner",
            HotKeys(payments, "payment_id"),
        )
        .groupBy("rental_id")
        .agg(
            F.min("payment_time").alias("first_payment_at"),
            F.min(when(is_paid_in_full, col("payment_time"))).alias("paid_in_full_at"),
        )
    )
    return (
        rentals.select("rental_id", "start_time", "end_time", "recorded_at")
        .join(payment_milestones, "rental_id", "left")
        .join(
            feedbacks.groupBy("rental_id").agg(count("*").alias("feedbacks")),
            "rental_id",
            "left",
        )
        .withColumn("feedbacks", zero_if_null("feedbacks"))
    )
