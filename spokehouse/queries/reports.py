"""Report queries, each run against a new warehouse loaded with the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import reports
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.warehouse import REPORT_YEAR
from spokehouse.queries.common import build_payments_warehouse, build_star_schema


def report_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rentals, riders and minutes by quarter and station.

    This is the main report, showing where and when bikes are used.
    """
    return reports.rental_report(
        build_star_schema(spark, data_dir, RENTALS, USERS, BIKES, STATIONS), REPORT_YEAR
    )


def report_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report maintenance jobs, bikes and days out of service by quarter and station.

    Shows which stations have the most bikes needing repair.
    """
    return reports.maintenance_report(
        build_star_schema(spark, data_dir, MAINTENANCE, BIKES, STATIONS), REPORT_YEAR
    )


def report_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental report with subtotals by quarter and by station, and a grand total for the year.

    Distinct rider counts are non-additive, so dashboards need each aggregation level precomputed.
    """
    warehouse = build_star_schema(spark, data_dir, RENTALS, USERS, BIKES, STATIONS)
    return reports.subtotals(warehouse, reports.RENTALS, REPORT_YEAR)


def report_maintenance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance report with subtotals by quarter and by station, and a grand total for the year."""
    warehouse = build_star_schema(spark, data_dir, MAINTENANCE, BIKES, STATIONS)
    return reports.subtotals(warehouse, reports.MAINTENANCE, REPORT_YEAR)


def report_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments, payers and revenue net of refunds by quarter and station, from the payment fact table."""
    return reports.takings_report(
        build_payments_warehouse(spark, data_dir), REPORT_YEAR
    )


def report_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rentals and maintenance jobs by station and month.

    Shows where repairs are disproportionate to usage.
    """
    return reports.drill_across(
        build_star_schema(spark, data_dir, RENTALS, MAINTENANCE, BIKES, STATIONS),
        REPORT_YEAR,
    )


def report_bike_type_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekend and weekday usage by bike type and quarter.

    Distinguishes commuter bikes from leisure bikes.
    """
    return reports.weekend_use_by_bike_type(
        build_star_schema(spark, data_dir, RENTALS, BIKES, BIKE_TYPES), REPORT_YEAR
    )


def report_rider_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report riders, rentals and lifetime spend by ten-year age group.

    Shows which age groups drive revenue.
    """
    return reports.riders_by_age(
        build_star_schema(spark, data_dir, RENTALS, USERS, BIKES), REPORT_YEAR
    )
