"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokehouse.analytics.fleet import daily_utilisation
from spokehouse.model.operational import BIKES, RENTALS, STATIONS, USERS
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import (
    filter_missing_keys,
    filter_existing_keys,
    lookup,
    filter_new_rows,
    with_totals,
)
from spokehouse.plans.facts import build_rental_facts
from spokehouse.queries.analyses import top_riders_by_station
from spokehouse.queries.common import build_star_schema, read
from spokehouse.sources.scratch import snapshot
from tests.building import collect_sorted

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    return spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )


def test_with_totals_uses_skew_join_for_hot_key(configure, skewed):
    configure(NO_BROADCAST_SETTINGS)
    plan = get_final_plan(with_totals(skewed, "key", rows=F.count("*")))
    assert "skew=true" in plan and "Window" not in plan


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_hot_key_without_aqe(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": False,
        }
    )
    events = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    totals_df = with_totals(events, "key", HotKeys(events, "id"), rows=F.count("*"))
    assert collect_sorted(totals_df.groupBy("rows").count()) == [
        (1, 60_000),
        (30_000, 30_000),
    ]
    assert (
        max(
            count
            for _, count in collect_sorted(
                totals_df.groupBy(spark_partition_id()).count()
            )
        )
        < 90_000 / 5
    )


def test_salt_count_is_proportional_to_key_frequency(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    events = spark.range(0, 2_000_000, 1, 8).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN id ELSE -2 - id div 4 % 100 END AS key",
    )
    _, replicated_df = HotKeys(events, "id").salted(
        events, spark.range(-101, 100).toDF("key"), ["key"]
    )
    salt_counts = dict(collect_sorted(replicated_df.groupBy("key").count()))
    assert salt_counts[-1] >= 1000
    assert all(8 <= salt_counts[key] <= 64 for key in range(-101, -1))
    assert all(salt_counts[key] == 1 for key in range(100))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_preserves_join_results_with_mixed_type_composite_key(
    spark, configure, how
):
    configure(NO_BROADCAST_SETTINGS)
    events = spark.range(3000).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "nullif(string(id % 3), '0') AS b"
    )
    lookup_df = events.where("id < 12").selectExpr("int(a) AS a", "b", "id AS found")
    salted_df = lookup(events, lookup_df, ["a", "b"], how, HotKeys(events, "id"))
    assert "_salt" in get_final_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        lookup(events, lookup_df, ["a", "b"], how)
    )


def test_broadcast_join_is_not_salted(spark, configure, skewed):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert "_salt" not in get_final_plan(
        filter_existing_keys(
            skewed, spark.range(5).toDF("key"), "key", HotKeys(skewed, "id")
        )
    )


def test_filter_new_rows_uses_skew_join_for_hot_key(configure, skewed):
    configure(NO_BROADCAST_SETTINGS)
    assert "skew=true" in get_final_plan(
        filter_new_rows(skewed, skewed.where("id < 50000"), ["key"], nulls_match=True)
    )


def test_small_batch_does_not_shuffle_large_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    batch_df = snapshot(spark.range(-5, 5, 1, 1))
    large_df = snapshot(spark.range(1_000_000))
    missing_df = filter_missing_keys(batch_df, large_df, "id")
    assert (
        "SortMergeJoin"
        not in missing_df._jdf.queryExecution().executedPlan().toString()
    )
    assert missing_df.count() == 5


def test_fact_load_pushes_down_year_filter_and_prunes_columns_for_totals(
    spark, configure, small_exports
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = build_star_schema(spark, small_exports, RENTALS, USERS, BIKES, STATIONS)
    plan = get_final_plan(
        build_rental_facts(
            warehouse, *read(spark, small_exports, RENTALS), [2024], ["available"]
        )
    )
    assert (
        "GreaterThanOrEqual(start_time,2024-01-01T00:00), LessThan(start_time,2025-01-01T00:00)"
        in plan
    )
    assert (
        "struct<user_phone:string,start_time:timestamp_ntz,end_time:timestamp_ntz,total_price:decimal(10,2)>"
        in plan
    )
    assert "Window" not in plan


def test_daily_utilisation_partially_aggregates_before_shuffle(
    spark, configure, small_exports
):
    configure(NO_BROADCAST_SETTINGS)
    plan = get_final_plan(
        daily_utilisation(*read(spark, small_exports, RENTALS, BIKES))
    )
    assert re.search(
        r"hashpartitioning\(bike_serial_number#\w+, date#\w+, \d+\).*\n.*partial_sum",
        plan,
    )


def test_top_riders_applies_group_limit_before_shuffle(spark, small_exports):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(top_riders_by_station(spark, small_exports)),
    )
