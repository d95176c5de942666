"""Evaluate the models on holdout periods and check for data leakage from those periods."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, translate, when

from spokehouse.learning.churn import predict_churn
from spokehouse.learning.demand import forecast_demand
from spokehouse.learning.repair_cost import predict_costs
from spokehouse.learning.repair_risk import predict_repairs
from spokehouse.learning.segments import segment_riders
from spokehouse.model.operational import BIKES, MAINTENANCE, RENTALS, STATIONS, USERS
from spokehouse.queries import predictions
from spokehouse.queries.common import REPORT_DATE, read
from spokehouse.queries.predictions import (
    CHURN_CUTOFF_DATE,
    DEMAND_CUTOFF_DATE,
    REPAIR_COST_CUTOFF_DATE,
    REPAIR_RISK_CUTOFF_DATE,
)
from tests.building import make_bike, make_df, job, make_rental, collect_sorted, user
from tests.comparing import assert_matches_sql

RIDER_FEATURES = ["weekend_share", "night_share", "mean_log_minutes"]
PREDICTIONS = {
    predictions.rider_churn_model: ("churn_probability", "churn_outcomes", 1),
    predictions.bike_repair_risk: ("repair_probability", "repair_outcomes", 1),
    predictions.repair_cost_model: ("predicted_cost", "repair_cost_baseline", 1e8),
    predictions.station_demand_forecast: ("forecast", "demand_baseline", 1e4),
    predictions.rider_segments: ("segment", "rider_habits", 2),
}


@pytest.fixture(params=["medium_exports", "large_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def assert_beats_mean_cost_baseline(predictions_df):
    jobs_pdf = predictions_df.toPandas().astype(float)
    assert (jobs_pdf.predicted_cost - jobs_pdf.job_cost).abs().mean() <= 0.7 * (
        jobs_pdf.baseline_cost - jobs_pdf.job_cost
    ).abs().mean()


def assert_beats_prior_year_baseline(forecast_df):
    forecast_pdf = forecast_df.toPandas()
    forecast_rmse, baseline_rmse = (
        np.sqrt(((forecast_pdf[column] - forecast_pdf.actual_rentals) ** 2).mean())
        for column in ("forecast", "baseline")
    )
    assert (
        forecast_rmse
        < (0.85 if forecast_pdf.actual_rentals.sum() >= 10_000 else 1) * baseline_rmse
    )


def assert_same_predictions(first, second, *columns):
    first, second = collect_sorted(first, *columns), collect_sorted(second, *columns)
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert [row[-1] for row in first] == pytest.approx(
        [row[-1] for row in second], abs=2e-6
    )


@pytest.mark.parametrize("dataset", ["small_exports", "odd_exports"])
@pytest.mark.parametrize("query", PREDICTIONS)
def test_predictions_are_in_range_and_other_columns_match_sql(
    request, spark, query, dataset
):
    (prediction_column, sql_name, upper_bound), folder = PREDICTIONS[
        query
    ], request.getfixturevalue(dataset)
    result = query(spark, folder).toArrow()
    assert all(
        0 <= value <= upper_bound for value in result[prediction_column].to_pylist()
    )
    assert_matches_sql(result.drop_columns(prediction_column), sql_name, folder)


def test_churn_model_meets_auc_threshold(spark, folder):
    riders_pdf = predictions.rider_churn_model(spark, folder).toPandas()
    assert area_under_roc(riders_pdf.churned, riders_pdf.churn_probability) >= 0.68


def test_repair_risk_model_meets_auc_threshold(spark, folder):
    bikes_pdf = predictions.bike_repair_risk(spark, folder).toPandas()
    assert area_under_roc(bikes_pdf.needed_repair, bikes_pdf.repair_probability) >= 0.65


def test_cost_model_beats_mean_baseline(spark, folder):
    assert_beats_mean_cost_baseline(predictions.repair_cost_model(spark, folder))


def test_cost_model_learns_rare_part_numbers_in_large_vocabulary(spark):
    rng = random.Random(0)
    noise_tokens = [
        "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    prices = {str(part): rng.uniform(10, 500) for part in range(200)}
    jobs = []
    for job_id, part in enumerate(rng.choices(list(prices), k=4000)):
        start = REPAIR_COST_CUTOFF_DATE if job_id % 10 == 0 else date(2024, 1, 1)
        cost = f"{prices[part] * rng.uniform(0.9, 1.1):.2f}"
        tokens = [*rng.sample(noise_tokens, 40), part]
        jobs.append(job(job_id, start=start, cost=cost, description=" ".join(tokens)))
    assert_beats_mean_cost_baseline(
        predict_costs(make_df(spark, MAINTENANCE, *jobs), REPAIR_COST_CUTOFF_DATE)
    )


def test_cost_model_extrapolates_to_unseen_token_combinations(spark):
    costs = {"bell": "10", "bell motor": "100", "bell urgent": "50"}
    jobs = [
        job(n, cost=cost, description=text)
        for n, (text, cost) in enumerate([*costs.items()] * 100)
    ]
    jobs.append(
        job(999, start=REPAIR_COST_CUTOFF_DATE, description="bell motor urgent")
    )
    assert (
        predict_costs(make_df(spark, MAINTENANCE, *jobs), REPAIR_COST_CUTOFF_DATE)
        .first()
        .predicted_cost
        > 200
    )


def test_forecast_beats_prior_year_baseline(spark, folder):
    assert_beats_prior_year_baseline(predictions.station_demand_forecast(spark, folder))


@pytest.mark.parametrize(
    ("history_days", "stray_years"),
    [(449, []), (370, []), (999, [2021]), (999, [1970, 1900])],
)
def test_forecast_is_robust_to_short_history_and_outlier_dates(
    spark, large_exports, history_days, stray_years
):
    rentals_df, stations_df = read(spark, large_exports, RENTALS, STATIONS)
    outliers_df = make_df(
        spark,
        RENTALS,
        *(make_rental(-year, start=datetime(year, 1, 1)) for year in stray_years),
    )
    history_df = rentals_df.where(
        col("start_time") >= DEMAND_CUTOFF_DATE - timedelta(history_days)
    ).union(outliers_df)
    assert_beats_prior_year_baseline(
        forecast_demand(history_df, stations_df, DEMAND_CUTOFF_DATE, REPORT_DATE)
    )


def test_segments_have_low_within_cluster_variance(spark, folder):
    riders_pdf = predictions.rider_segments(spark, folder).toPandas()
    scaled_features = (
        riders_pdf[RIDER_FEATURES] - riders_pdf[RIDER_FEATURES].mean()
    ) / riders_pdf[RIDER_FEATURES].std(ddof=0)
    centroids = scaled_features.groupby(riders_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2]
    assert (squared_distances.argmin(axis=1) == riders_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(riders_pdf)), riders_pdf.segment].sum()
        <= 0.3 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_holdout_rentals_do_not_leak_into_churn_model(spark, small_exports):
    rentals_df, users_df = read(spark, small_exports, RENTALS, USERS)
    prediction_dfs = (
        predict_churn(df, users_df, CHURN_CUTOFF_DATE)
        for df in (rentals_df, rentals_df.where(col("start_time") < CHURN_CUTOFF_DATE))
    )
    assert_same_predictions(*prediction_dfs, "user_phone", "churn_probability")


def test_holdout_events_do_not_leak_into_repair_risk_model(spark, small_exports):
    bikes_df, jobs_df, rentals_df = read(
        spark, small_exports, BIKES, MAINTENANCE, RENTALS
    )
    pre_cutoff_dfs = jobs_df.where(
        col("date_start") < REPAIR_RISK_CUTOFF_DATE
    ), rentals_df.where(col("start_time") < REPAIR_RISK_CUTOFF_DATE)
    prediction_dfs = (
        predict_repairs(bikes_df, *event_dfs, REPAIR_RISK_CUTOFF_DATE)
        for event_dfs in ((jobs_df, rentals_df), pre_cutoff_dfs)
    )
    assert_same_predictions(*prediction_dfs, "bike_serial_number", "repair_probability")


def test_holdout_rentals_do_not_leak_into_forecast(spark, small_exports):
    rentals_df, stations_df = read(spark, small_exports, RENTALS, STATIONS)
    pre_cutoff_df = rentals_df.where(col("start_time") < DEMAND_CUTOFF_DATE)
    prediction_dfs = (
        forecast_demand(df, stations_df, DEMAND_CUTOFF_DATE, REPORT_DATE)
        for df in (rentals_df, pre_cutoff_df)
    )
    assert_same_predictions(*prediction_dfs, "station_name", "date", "forecast")


def test_cost_model_ignores_holdout_costs_and_description_case(spark, small_exports):
    [jobs_df] = read(spark, small_exports, MAINTENANCE)
    masked_cost = when(
        col("date_start") < REPAIR_COST_CUTOFF_DATE, col("job_cost")
    ).otherwise(0)
    modified_df = jobs_df.withColumns(
        {
            "job_cost": masked_cost,
            "job_description": translate("job_description", "aeiou", "AEIOU"),
        }
    )
    prediction_dfs = (
        predict_costs(df, REPAIR_COST_CUTOFF_DATE) for df in (jobs_df, modified_df)
    )
    assert_same_predictions(*prediction_dfs, "maintenance_id", "predicted_cost")


@pytest.mark.parametrize(
    "descriptions", [["brakes", "brakes"], ["", "?"], ["brakes worn", "brakes bent"]]
)
def test_cost_model_handles_constant_training_costs(spark, descriptions):
    jobs = [job(n, description=text) for n, text in enumerate(descriptions)]
    jobs.append(job(9, start=REPAIR_COST_CUTOFF_DATE, description="new"))
    assert collect_sorted(
        predict_costs(make_df(spark, MAINTENANCE, *jobs), REPAIR_COST_CUTOFF_DATE)
    ) == [(9, 10, 10, pytest.approx(10))]


def test_models_handle_minimal_training_data(spark):
    rentals_df = make_df(
        spark,
        RENTALS,
        make_rental(1, start=datetime(2024, 9, 1)),
        make_rental(2, start=datetime(2024, 12, 31)),
    )
    users_df = make_df(spark, USERS, user("1"))
    stations_df = make_df(spark, STATIONS, ("Quay", "1 Row", 5))
    assert collect_sorted(predict_churn(rentals_df, users_df, CHURN_CUTOFF_DATE)) == [
        ("1", 1, True, 0.5)
    ]
    assert collect_sorted(segment_riders(rentals_df, users_df), "segment") == [(0,)]
    repair_risk_df = predict_repairs(
        make_df(spark, BIKES, make_bike(1)),
        make_df(spark, MAINTENANCE, job(1)),
        rentals_df,
        REPAIR_RISK_CUTOFF_DATE,
    )
    assert 0 < repair_risk_df.first().repair_probability < 1
    for history_df in (rentals_df, rentals_df.where("rental_id = 2")):
        forecast_rows = forecast_demand(
            history_df, stations_df, DEMAND_CUTOFF_DATE, REPORT_DATE
        ).collect()
        assert all(0 <= row.forecast <= 1 for row in forecast_rows)
