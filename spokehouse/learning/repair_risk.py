"""Near-term repair risk prediction per bike."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    lit,
    log,
    sequence,
    struct,
)

from spokehouse.learning.linear_models import fit_logistic_regression
from spokehouse.operators.joins import lookup
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot

BIKE = "bike_serial_number"
TRAINING_CUTOFFS = 3
# Additive smoothing for count ratios, so that a bike with little history stays near the fleet average.
PRIOR_EVENTS = 2
COUNT_FEATURES = ("prior_jobs", "prior_rentals", "recent_rentals")


def predict_repairs(
    bikes: DataFrame,
    maintenance: DataFrame,
    rentals: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each bike starts a maintenance job within ``horizon_days`` from ``cutoff``.

    The model trains on earlier cutoffs whose labels are known by this one. Counts are normalised by the fleet
    average at the same cutoff, so that shorter histories are comparable. ``needed_repair`` is the observed
    outcome, for evaluation only.
    """

    def log_ratio(column: str, feature: str) -> Column:
        return log(
            (col(column) + PRIOR_EVENTS) / (col(f"_fleet_{feature}") + PRIOR_EVENTS)
        )

    fleet = _with_averages(
        snapshot(_counts_at_cutoffs(bikes, maintenance, rentals, cutoff, horizon_days))
    )
    features = [
        *(log_ratio(name, name) for name in COUNT_FEATURES),
        log_ratio("_type_jobs", "prior_jobs"),
    ]
    probability = fit_logistic_regression(
        fleet.where(col("cuts_back") > 0), features, col("needed_repair")
    )
    return fleet.where(col("cuts_back") == 0).select(
        BIKE,
        "prior_jobs",
        "prior_rentals",
        "needed_repair",
        probability.alias("repair_probability"),
    )


def _counts_at_cutoffs(
    bikes: DataFrame,
    maintenance: DataFrame,
    rentals: DataFrame,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Return one row per bike and cutoff, with point-in-time counts and whether a repair followed."""
    is_job = col("_is_job")

    def aggregate_at_cutoff(cutoff_index: int) -> Column:
        days_ago = datediff(
            lit(cutoff - timedelta(days=horizon_days * cutoff_index)), "_day"
        )
        return struct(
            count_if(is_job & (days_ago > 0)).alias("prior_jobs"),
            count_if(~is_job & (days_ago > 0)).alias("prior_rentals"),
            count_if(~is_job & days_ago.between(1, horizon_days)).alias(
                "recent_rentals"
            ),
            bool_or(is_job & days_ago.between(1 - horizon_days, 0)).alias(
                "needed_repair"
            ),
        )

    jobs = maintenance.selectExpr(BIKE, "date_start AS _day", "true AS _is_job")
    rides = rentals.selectExpr(BIKE, "to_date(start_time) AS _day", "false AS _is_job")
    cutoff_counts = array(*map(aggregate_at_cutoff, range(TRAINING_CUTOFFS + 1))).alias(
        "_at_cuts"
    )
    return (
        bikes.join(
            union_all([jobs, rides]).groupBy(BIKE).agg(cutoff_counts), BIKE, "left"
        )
        .withColumn("cuts_back", explode(sequence(lit(0), lit(TRAINING_CUTOFFS))))
        .withColumn("_counts", get("_at_cuts", "cuts_back"))
        .select(BIKE, "bike_type", "cuts_back", "_counts.*")
        .fillna(dict.fromkeys(COUNT_FEATURES, 0) | {"needed_repair": False})
    )


def _with_averages(fleet: DataFrame) -> DataFrame:
    """Add the fleet-wide mean of each count and the mean job count for the bike's type, both per cutoff."""
    cutoff_window = Window.partitionBy("cuts_back")
    fleet_size = F.sum(count("*")).over(cutoff_window)
    means = fleet.groupBy("cuts_back", "bike_type").agg(
        avg("prior_jobs").alias("_type_jobs"),
        *(
            (F.sum(F.sum(name)).over(cutoff_window) / fleet_size).alias(
                f"_fleet_{name}"
            )
            for name in COUNT_FEATURES
        ),
    )
    return lookup(fleet, means, ["cuts_back", "bike_type"])
