"""Analyses of revenue, bikes, stations and riders that read the exported tables directly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import fleet, revenue, riders, snapshots, stations
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    FEEDBACKS,
    MAINTENANCE,
    PAYMENTS,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.warehouse import REPORT_YEAR
from spokehouse.queries.common import REPORT_DATE, read


def revenue_by_station_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's quarterly revenue year over year.

    Shows which stations are growing. The rental fact table cannot answer this because it has no per-ride price.
    """
    return revenue.quarterly_station_revenue(*read(spark, data_dir, RENTALS, STATIONS))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rental's price with its payments.

    Identifies underpayments and overpayments.
    """
    return revenue.reconcile_payments(*read(spark, data_dir, RENTALS, PAYMENTS))


def receivables_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end receivables and credit balances by ageing bucket for the report year.

    Supports month-end close and write-offs of old debt. A later payment never changes an earlier month.
    """
    return revenue.age_receivables(
        *read(spark, data_dir, RENTALS, PAYMENTS), REPORT_YEAR
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly payments and refunds by payment method.

    Shows how the payment method mix changes over time.
    """
    return revenue.monthly_payment_methods(*read(spark, data_dir, PAYMENTS))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made within ten minutes of each other.

    These are candidates for a refund.
    """
    return revenue.find_duplicate_charges(*read(spark, data_dir, PAYMENTS))


def tariff_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with list prices by bike type and month.

    Shows the cost of discounts and pricing errors.
    """
    return revenue.compare_with_tariff(
        *read(spark, data_dir, RENTALS, BIKES, BIKE_TYPES)
    )


def bike_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's margin and its rank within its bike type.

    The lowest-ranked bikes are candidates for retirement.
    """
    return fleet.profitability(*read(spark, data_dir, BIKES, RENTALS, MAINTENANCE))


def bike_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that overlap an earlier rental of the same bike.

    A bike cannot be on two rides at once, so each overlap is a resubmitted rental or an unrecorded return.
    """
    return fleet.double_bookings(*read(spark, data_dir, RENTALS))


def fact_rentals_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the report year's rentals against the bike's status as of the rental start.

    Shows which rentals the fact table wrongly includes or excludes because it uses the first loaded status.
    """
    return fleet.status_at_ride_start(
        *read(spark, data_dir, RENTALS, BIKES, BIKE_CHANGES), REPORT_YEAR
    )


def rentals_during_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals of bikes that were under maintenance on the rental date.

    Either an unsafe bike was rented out, or a maintenance job was never closed.
    """
    return fleet.rides_while_in_workshop(*read(spark, data_dir, RENTALS, MAINTENANCE))


def bike_downtime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bike's maintenance jobs into continuous downtime intervals.

    Summing the durations of overlapping jobs would overstate downtime.
    """
    return fleet.downtime_periods(*read(spark, data_dir, MAINTENANCE), REPORT_DATE)


def bike_usage_between_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's ride count and minutes ridden between maintenance jobs.

    Provides the basis for choosing service intervals.
    """
    return fleet.usage_between_visits(*read(spark, data_dir, MAINTENANCE, RENTALS))


def fleet_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet utilisation by bike type.

    Shows which types are in short supply and which are underused.
    """
    return fleet.daily_utilisation(*read(spark, data_dir, RENTALS, BIKES))


def fleet_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes by type and status at the end of each day of the report year.

    Shows how much of the fleet was available to rent on any day.
    """
    date_range = date(REPORT_YEAR, 1, 1), date(REPORT_YEAR, 12, 31)
    return snapshots.daily_fleet_status(
        *read(spark, data_dir, BIKES, BIKE_CHANGES), *date_range
    )


def rental_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each rental started, ended, was recorded and was paid for.

    The lags between these milestones reveal late payments and late-arriving data.
    """
    return snapshots.rental_milestones(
        *read(spark, data_dir, RENTALS, PAYMENTS, FEEDBACKS)
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rider ratings by bike type and model.

    Shows which models to buy again.
    """
    return fleet.ratings_by_model(*read(spark, data_dir, FEEDBACKS, RENTALS, BIKES))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's rentals by weekday and hour.

    Shows when a station needs bikes and staff.
    """
    return stations.hourly_profile(*read(spark, data_dir, RENTALS, STATIONS))


def station_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's daily time series for the report year.

    Days with no rentals are included, so the weekly mean and the running total can be charted directly.
    """
    return stations.daily_trend(*read(spark, data_dir, RENTALS, STATIONS), REPORT_YEAR)


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's peak concurrent rentals with its capacity.

    Shows which stations need more docks.
    """
    return stations.peak_load(*read(spark, data_dir, RENTALS, STATIONS))


def station_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of bike movements between stations.

    Rentals do not record an end station, so it is inferred from the start of the bike's next rental.
    """
    return stations.move_matrix(*read(spark, data_dir, RENTALS, STATIONS))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank over bike movements.

    Bikes accumulate at the top-ranked stations over time, so rebalancing vans should collect them there.
    """
    return stations.station_pagerank(*read(spark, data_dir, RENTALS, STATIONS))


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rider retention for each monthly sign-up cohort.

    Shows whether newer cohorts stay active longer than older ones.
    """
    return riders.cohort_retention(*read(spark, data_dir, USERS, RENTALS))


def rider_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rider from 1 to 5 on recency, frequency and monetary value (RFM).

    The scores identify riders to target with rewards or win-back campaigns.
    """
    return riders.rfm_scores(*read(spark, data_dir, USERS, RENTALS))


def top_riders_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent riders per station and quarter of the report year.

    Identifies each station's regular riders.
    """
    return riders.top_riders(
        *read(spark, data_dir, RENTALS, USERS, BIKES, STATIONS), REPORT_YEAR
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a current or previous email address.

    Each group is probably one person whose duplicate accounts passed the exact-match unique constraint on email.
    """
    return riders.account_groups(*read(spark, data_dir, USERS, USER_CHANGES))
