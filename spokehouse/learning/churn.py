"""Churn prediction for recently active riders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    least,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from spokehouse.learning.linear_models import fit_logistic_regression
from spokehouse.sources.scratch import snapshot


def predict_churn(
    rentals: DataFrame, users: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the churn probability of each registered rider active in the ``horizon_days`` before ``cutoff``.

    A rider churns if they have no rentals in the ``horizon_days`` starting at the cutoff. The model is trained on
    two earlier cutoffs whose labels are known by ``cutoff``: one horizon earlier, and one year earlier to capture
    seasonality. The returned ``churned`` column is the ground-truth label, for evaluation only.
    """
    cutoffs = {
        cutoff,
        cutoff - timedelta(days=horizon_days),
        cutoff - timedelta(days=max(365, horizon_days)),
    }

    def aggregate_activity(as_of_date: date) -> Column:
        days_ago = datediff(lit(as_of_date), to_date("start_time"))
        days_before_cutoff = when(days_ago > 0, days_ago)
        return struct(
            lit(as_of_date).alias("cut"),
            count(days_before_cutoff).alias("all_rentals"),
            count_if(days_before_cutoff <= horizon_days).alias("recent_rentals"),
            count_if(days_before_cutoff <= horizon_days // 3).alias("latest_rentals"),
            F.min(days_before_cutoff).alias("idle_days"),
            F.max(days_before_cutoff).alias("tenure_days"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )

    rider_activity = snapshot(
        rentals.groupBy("user_phone")
        .agg(array(*map(aggregate_activity, sorted(cutoffs))).alias("_at_cuts"))
        .join(users.select("user_phone"), "user_phone")
        .select("user_phone", inline("_at_cuts"))
        .where(col("recent_rentals") > 0)
    )
    estimated_missed_rides = (
        col("idle_days")
        * col("recent_rentals")
        / least("tenure_days", lit(horizon_days))
    )
    raw_features = (
        "all_rentals",
        "recent_rentals",
        "latest_rentals",
        "idle_days",
        estimated_missed_rides,
    )
    features = [log1p(feature) for feature in raw_features]
    probability = fit_logistic_regression(
        rider_activity.where(col("cut") < lit(cutoff)), features, col("churned")
    )
    return rider_activity.where(col("cut") == lit(cutoff)).select(
        "user_phone",
        "recent_rentals",
        "churned",
        probability.alias("churn_probability"),
    )
