"""Revenue, payments and tariffs. These read the operational tables, because the facts hold no per-ride price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    make_date,
    quarter,
    row_number,
    sequence,
    struct,
    when,
)

from spokehouse.functions.dates import month_start
from spokehouse.functions.durations import (
    SECONDS_TOTAL,
    is_completed_ride,
    ride_seconds,
    seconds_between,
)
from spokehouse.functions.text import normalize_text
from spokehouse.functions.totals import money_sum, zero_if_null, ratio
from spokehouse.model.table import MONEY_TOTAL
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup, null_if_unknown
from spokehouse.operators.ordered import last_before, with_running_measures
from spokehouse.sources.scratch import snapshot


def quarterly_station_revenue(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Report revenue by station and quarter, with the prior-year quarter's revenue and the share across stations."""
    period_cols = F.year("start_time").alias("year"), quarter("start_time").alias(
        "quarter"
    )
    station_totals = rentals.groupBy("station_name", *period_cols).agg(
        count("*").alias("rentals"),
        count_if(col("total_price").isNull()).alias("unpriced"),
        F.sum("total_price").alias("revenue"),
    )
    prior_year_window = (
        Window.partitionBy("station_name", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    revenue = col("revenue")
    return (
        null_if_unknown(station_totals, stations, "station_name")
        .groupBy("station_name", "year", "quarter")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.sum("unpriced").alias("unpriced"),
            zero_if_null(money_sum(revenue)).alias("revenue"),
        )
        .withColumn("prior_year_revenue", F.max(revenue).over(prior_year_window))
        .withColumn(
            "revenue_share",
            ratio(revenue, F.sum(revenue).over(Window.partitionBy("year", "quarter"))),
        )
    )


def reconcile_payments(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each rental's price against its payments, returning the balance and settlement status."""
    payment_totals = payments.groupBy("rental_id").agg(
        count("*").alias("payments"), money_sum("amount").alias("paid")
    )
    balance = col("balance")
    settlement = (
        when(col("_is_rental").isNull(), "no_rental")
        .when(balance.isNull(), "unpriced")
        .when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(col("payments") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        rentals.select("rental_id", "total_price", lit(True).alias("_is_rental"))
        .join(payment_totals, "rental_id", "full")
        .withColumns(
            {"payments": zero_if_null("payments"), "paid": zero_if_null("paid")}
        )
        .withColumn("balance", (col("total_price") - col("paid")).cast(MONEY_TOTAL))
        .withColumn("settlement", settlement)
        .drop("_is_rental")
    )


def age_receivables(rentals: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Report receivables and credit balances at each month end of the year, by age of the charge in months.

    A rental is charged on its end date. Payments are pre-aggregated to one narrow row per rental and payment month,
    so a rental has at most twelve rows regardless of how many payments it has.
    """

    def month_index(column: str) -> Column:
        """Return the month number relative to ``year``: 1 for its January, and 0 or less for earlier months."""
        return (F.year(column) - year) * 12 + F.month(column)

    payment_month = month_index("payment_time")
    charge_month = col("_charged_in")
    month = col("_month")
    monthly_payments = payments.where(payment_month <= 12).groupBy(
        "rental_id", greatest(payment_month, lit(1)).alias("_since")
    )
    rental_window = Window.partitionBy("rental_id").orderBy("_since")
    cumulative_payments = monthly_payments.agg(F.sum("amount").alias("amount")).select(
        "rental_id",
        "_since",
        F.sum("amount")
        .over(rental_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_paid"),
        when(row_number().over(rental_window) > 1, col("_since")).alias("_from"),
        (lead("_since").over(rental_window) - 1).alias("_to"),
    )
    # A rental's rows split the year into non-overlapping ranges. The first also covers the months before any payment.
    months = sequence(coalesce("_from", lit(1)), coalesce("_to", lit(12)))
    balance = col("balance")
    month_end = last_day(make_date(lit(year), month, lit(1)))
    receivable = when(balance > 0, balance)
    credit = when(balance < 0, -balance)
    return (
        rentals.withColumn("_charged_in", month_index("end_time"))
        .where(charge_month <= 12)
        .join(cumulative_payments, "rental_id", "left")
        .withColumn("_month", explode(months))
        .withColumn(
            "balance",
            col("total_price")
            - zero_if_null(when(month >= col("_since"), col("_paid"))),
        )
        .where((charge_month <= month) & (balance != 0))
        .groupBy(
            month_end.alias("month_end"), (month - charge_month).alias("age_months")
        )
        .agg(
            count(receivable).alias("owing_rentals"),
            zero_if_null(money_sum(receivable)).alias("owed"),
            count_distinct(when(balance > 0, col("user_phone"))).alias("debtors"),
            count(credit).alias("credit_rentals"),
            zero_if_null(money_sum(credit)).alias("credit"),
        )
    )


def monthly_payment_methods(payments: DataFrame) -> DataFrame:
    """Report receipts and refunds by month and payment method, ignoring case and surrounding spaces in the method."""
    amount = col("amount")
    received = col("received")
    refunded = col("refunded")
    raw_method_totals = payments.groupBy(
        month_start("payment_time").alias("month_start"), "payment_method"
    ).agg(
        count("*").alias("payments"),
        F.sum(when(amount > 0, amount)).alias("received"),
        F.sum(when(amount < 0, -amount)).alias("refunded"),
    )
    running_window = Window.partitionBy("payment_method").orderBy("month_start")
    return (
        raw_method_totals.groupBy(
            "month_start", normalize_text("payment_method").alias("payment_method")
        )
        .agg(
            F.sum("payments").alias("payments"),
            zero_if_null(money_sum(received)).alias("received"),
            zero_if_null(money_sum(refunded)).alias("refunded"),
        )
        .withColumn(
            "received_share",
            ratio(received, F.sum(received).over(Window.partitionBy("month_start"))),
        )
        .withColumn(
            "net_to_date",
            F.sum(received - refunded).over(running_window).cast(MONEY_TOTAL),
        )
    )


def find_duplicate_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find likely duplicates: charges that repeat the same rental, amount and method within ``within_seconds``."""
    charges = payments.where(col("amount") > 0)
    match_cols = ["rental_id", "amount", "payment_method"]
    order_cols = ["payment_time", "payment_id"]
    gap_seconds = seconds_between(col("_previous.payment_time"), col("payment_time"))
    return (
        with_running_measures(
            charges, match_cols, order_cols, _previous=last_before(struct(*order_cols))
        )
        .where(gap_seconds <= within_seconds)
        .select(
            "payment_id",
            col("_previous.payment_id").alias("previous_payment_id"),
            "rental_id",
            "amount",
            gap_seconds.cast(SECONDS_TOTAL).alias("gap_seconds"),
        )
    )


def compare_with_tariff(
    rentals: DataFrame, bikes: DataFrame, bike_types: DataFrame
) -> DataFrame:
    """Compare charged prices with list prices (hourly rate times exact ride duration) by bike type and month."""
    priced_rentals = rentals.where(is_completed_ride() & col("total_price").isNotNull())
    rates = bikes.join(bike_types, "bike_type").select(
        "bike_serial_number", "bike_type", "hourly_rate"
    )
    list_price = F.round(col("hourly_rate") * ride_seconds() / 3600, 2)
    return (
        lookup(
            priced_rentals,
            snapshot(rates),
            ["bike_serial_number"],
            "inner",
            HotKeys(rentals, "rental_id"),
        )
        .withColumn("_list", list_price)
        .groupBy("bike_type", month_start("start_time").alias("month_start"))
        .agg(
            count("*").alias("rentals"),
            money_sum("total_price").alias("charged"),
            money_sum("_list").alias("list_amount"),
            (money_sum("total_price") - money_sum("_list"))
            .cast(MONEY_TOTAL)
            .alias("difference"),
            count_if(col("total_price") < col("_list")).alias("below_list"),
        )
    )
