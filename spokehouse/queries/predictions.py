"""Approximate aggregations, forecasts and model scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import estimates
from spokehouse.learning.churn import predict_churn
from spokehouse.learning.demand import forecast_demand
from spokehouse.learning.repair_cost import predict_costs
from spokehouse.learning.repair_risk import predict_repairs
from spokehouse.learning.segments import segment_riders
from spokehouse.model.operational import BIKES, MAINTENANCE, RENTALS, STATIONS, USERS
from spokehouse.model.warehouse import REPORT_YEAR
from spokehouse.queries.common import REPORT_DATE, create_empty_store, read

# Each model is trained on data before its cutoff date and evaluated on the data that follows.
CHURN_CUTOFF_DATE = date(2024, 10, 1)
REPAIR_RISK_CUTOFF_DATE = date(2024, 7, 1)
REPAIR_COST_CUTOFF_DATE = date(2024, 10, 1)
DEMAND_CUTOFF_DATE = date(2025, 1, 1)


def approx_riders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report year's distinct riders at every grain from stored sketches.

    Sketches are mergeable, so any filter can be applied without rescanning the rentals.
    """
    store = create_empty_store(spark)
    estimates.store_rider_sketches(store, *read(spark, data_dir, RENTALS), REPORT_YEAR)
    return estimates.rider_rollup(store, REPORT_YEAR)


def approx_rolling_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active riders per day and over rolling 7-day and 30-day windows.

    Tracks the size of the active user base in a single pass over the rentals.
    """
    return estimates.rolling_riders(*read(spark, data_dir, RENTALS))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rental duration per station.

    Unlike the mean, quantiles are robust to outliers such as multi-day rentals.
    """
    return estimates.duration_quantiles(*read(spark, data_dir, RENTALS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, bikes and stations with at least 1% of all rentals.

    These hot keys, such as shared accounts and hub stations, can cause data skew.
    """
    return estimates.find_hot_rental_keys(*read(spark, data_dir, RENTALS))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily rentals per station for the quarter after the cutoff date.

    Used to allocate bikes ahead of demand.
    """
    return forecast_demand(
        *read(spark, data_dir, RENTALS, STATIONS), DEMAND_CUTOFF_DATE, REPORT_DATE
    )


def rider_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active rider's probability of churn (no rentals in the 90 days after the cutoff date).

    Used to target retention offers.
    """
    return predict_churn(*read(spark, data_dir, RENTALS, USERS), CHURN_CUTOFF_DATE)


def bike_repair_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bike's probability of needing a repair in the 90 days after the cutoff date.

    Used to prioritise inspections.
    """
    return predict_repairs(
        *read(spark, data_dir, BIKES, MAINTENANCE, RENTALS), REPAIR_RISK_CUTOFF_DATE
    )


def repair_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of each maintenance job after the cutoff date from its description.

    Jobs whose actual cost is far from the prediction should be reviewed.
    """
    return predict_costs(*read(spark, data_dir, MAINTENANCE), REPAIR_COST_CUTOFF_DATE)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster riders into three segments by when and how long they ride.

    Supports per-segment pricing.
    """
    return segment_riders(*read(spark, data_dir, RENTALS, USERS))
