import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from spokehouse.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    last_before,
    max_before,
    next_value,
    with_running_measures,
    sum_before,
)
from spokehouse.queries.catalog import all_queries
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.comparing import assert_matches_sql

ORDERED_QUERIES = (
    "bike_double_bookings",
    "bike_profitability",
    "dim_bikes_history",
    "dim_users_history",
    "duplicate_payments",
    "fact_rentals_status_as_of",
    "rental_lifecycle",
    "rentals_during_maintenance",
    "rider_value_scores",
    "station_bike_moves",
    "station_peak_load",
)


@pytest.mark.parametrize("slice_rows", [1, 40, 10_000])
def test_running_measures_match_reference_for_any_slice_size(
    spark, configure, slice_rows
):
    rng = random.Random(slice_rows)
    values = [None] * 12 + list(range(-3, 3))
    rows = [
        (
            n,
            rng.choice(["hot", "hot", None, str(n % 50)]),
            n * 7 % 11,
            rng.choice(values),
        )
        for n in range(600)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[1]), row[2], row[0])),
        key=lambda row: row[1],
    ):
        group_rows = list(group_rows)
        for index, row in enumerate(group_rows):
            prior_values = [
                prior_row[3]
                for prior_row in group_rows[:index]
                if prior_row[3] is not None
            ]
            next_id = group_rows[index + 1][0] if index + 1 < len(group_rows) else None
            expected.append(
                (
                    *row,
                    sum(prior_values),
                    max(prior_values, default=None),
                    (prior_values or [None])[-1],
                    next_id,
                )
            )

    configure({MIN_SLICE_ROWS_SETTING: slice_rows})
    value = col("value")
    result_df = with_running_measures(
        create_small_df(spark, rows, "id int, key string, at int, value int"),
        ["key"],
        ["at", "id"],
        total=sum_before(value),
        highest=max_before(value),
        last=last_before(value),
        following=next_value(col("id")),
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_skewed_key_with_tied_timestamps_is_spread_across_partitions(spark, configure):
    configure(
        {
            MIN_SLICE_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(50_000).selectExpr("id", "'hot' AS key", "0 AS at")
    result_df = with_running_measures(
        skewed_df, ["key"], ["at", "id"], earlier=sum_before(lit(1))
    )
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") == col("id")).alias("right")
    )
    counts = [row.right for row in partition_counts_df.collect()]
    assert sum(counts) == 50_000 and max(counts) < 50_000 / 3


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_slicing_does_not_change_query_results(spark, configure, odd_exports, name):
    configure({MIN_SLICE_ROWS_SETTING: 2})
    assert_matches_sql(
        all_queries()[name](spark, odd_exports).toArrow(), name, odd_exports
    )
