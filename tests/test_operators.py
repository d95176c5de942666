import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    FEEDBACKS,
    OPERATIONAL_TABLES,
    RENTALS,
    USERS,
)
from spokehouse.model.table import IDS_PER_BLOCK
from spokehouse.operators.cascade import cascade_delete
from spokehouse.operators.diff import diff_snapshots
from spokehouse.operators.graph import connected_components, page_rank
from spokehouse.operators.heavy_values import find_heavy_hitters
from spokehouse.operators.joins import filter_new_rows
from spokehouse.operators.keys import with_dense_keys, fill_missing_keys
from spokehouse.plans.inventory import key_integrity_stats, row_counts
from spokehouse.queries.analyses import station_bike_moves, station_flow_rank
from spokehouse.queries.common import create_store_from_exports
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.store import Store
from tests.building import make_df, make_rental, collect_sorted
from tests.failing import stopping_at


def test_dense_keys_are_contiguous_and_independent_of_partitioning(spark):
    def assign_keys(num_partitions: int) -> list[tuple]:
        return collect_sorted(
            with_dense_keys(
                spark.range(70_000).repartition(num_partitions),
                70_000,
                "key",
                ["id"],
                after=10,
            )
        )

    keyed_rows = assign_keys(1)
    assert keyed_rows == assign_keys(16)
    assert sorted(key for _, key in keyed_rows) == list(range(11, 70_011))


@pytest.mark.parametrize("small_up_to", ["-1", "10m"])
def test_fill_missing_keys_preserves_existing_keys(spark, configure, small_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": small_up_to})
    df = spark.range(0, 100, 1, 4).withColumn("key", when(col("id") < 10, col("id")))
    keys = [key for _, key in collect_sorted(fill_missing_keys(df, "key", after=9))]
    assert keys == list(range(100))


@pytest.mark.parametrize(
    ("nulls_match", "expected"), [(False, [(None,), (2,), (2,)]), (True, [(2,), (2,)])]
)
def test_filter_new_rows_excludes_existing_keys(spark, nulls_match, expected):
    batch_df, existing_df = (
        create_small_df(spark, zip(values), "n int")
        for values in ([None, 1, 2, 2], [None, 1, 1])
    )
    assert (
        collect_sorted(filter_new_rows(batch_df, existing_df, ["n"], nulls_match))
        == expected
    )


def test_snapshot_diff_distinguishes_all_null_rows_from_missing_rows(spark):
    old_rows = [(1, None, None), (2, "a", None), (3, "a", 1), (4, None, None)]
    new_rows = [(1, None, None), (2, "a", 0), (3, "A", None), (5, None, None)]
    snapshot_dfs = (
        create_small_df(spark, rows, "id int, text string, n int")
        for rows in (old_rows, new_rows)
    )
    assert collect_sorted(
        diff_snapshots(*snapshot_dfs, "id", ["text", "n"]),
        "id",
        "change",
        "changed_columns",
    ) == [
        (2, "update", ["n"]),
        (3, "update", ["text", "n"]),
        (4, "delete", []),
        (5, "insert", []),
    ]


def test_heavy_hitters_are_exact_at_threshold(spark):
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1999 THEN -2 ELSE id END AS n"
    )
    assert collect_sorted(
        find_heavy_hitters(df, ["n"], one_in=100), "key_value", "count", "total"
    ) == [("-1", 1000, 100_000)]


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(999, n) for n in range(500, 600)]
    cycle_edges = [(700, 701), (701, 702), (702, 700)]
    edges = [*pairwise(path_nodes), *star_edges, *cycle_edges, (800, 800)]
    components = {0: range(1, 300), 500: [*range(501, 600), 999], 700: [701, 702]}
    expected = sorted(
        (node, root) for root, nodes in components.items() for node in nodes
    )
    assert (
        collect_sorted(
            connected_components(create_small_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def exact_page_rank(nodes: list, edges: list[tuple]) -> np.ndarray:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


def test_page_rank_handles_rank_sink_dangling_and_isolated_nodes(spark):
    nodes = list(range(6))
    edges = [(0, 1, 5), (1, 0, 1), (2, 0, 1), (2, 3, 9), (3, 4, 1)]
    edges_df = create_small_df(spark, edges, "source int, node int, weight int")
    ranks_df = page_rank(create_small_df(spark, zip(nodes), "node int"), edges_df)
    assert [score for _, score in collect_sorted(ranks_df)] == pytest.approx(
        exact_page_rank(nodes, edges), rel=1e-4
    )


@pytest.mark.parametrize("dataset", ["small_exports", "odd_exports"])
def test_flow_rank_matches_exact_page_rank(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    edges = [
        move[:3]
        for move in collect_sorted(station_bike_moves(spark, folder))
        if move[0] != move[1]
    ]
    stations, moves_in, moves_out, scores = map(
        list, zip(*collect_sorted(station_flow_rank(spark, folder)))
    )
    assert moves_in == [
        sum(weight for _, target, weight in edges if target == station)
        for station in stations
    ]
    assert moves_out == [
        sum(weight for source, _, weight in edges if source == station)
        for station in stations
    ]
    assert scores == pytest.approx(exact_page_rank(stations, edges), rel=1e-4)
    assert sum(scores) == pytest.approx(1, abs=1e-12)


def test_interrupted_cascade_delete_is_atomic_and_completes_on_retry(
    spark, odd_exports
):
    store = create_store_from_exports(spark, odd_exports, *OPERATIONAL_TABLES)
    stats_before = collect_sorted(key_integrity_stats(store, OPERATIONAL_TABLES))
    predicates = {
        BIKE_TYPES: col("bike_type") == "Trail Hardtail",
        USERS: col("user_phone") == "007",
    }
    with stopping_at("stage", FEEDBACKS):
        cascade_delete(store, OPERATIONAL_TABLES, predicates)
    store = Store(spark, store.location)
    assert collect_sorted(row_counts(store, OPERATIONAL_TABLES)) == [
        row[:2] for row in stats_before
    ]

    assert cascade_delete(store, OPERATIONAL_TABLES, predicates)[BIKES].count > 0
    stats_after = collect_sorted(key_integrity_stats(store, OPERATIONAL_TABLES))
    assert all(
        current[3] <= previous[3]
        for current, previous in zip(stats_after, stats_before, strict=True)
    )
    assert not any(
        deleted.count
        for deleted in cascade_delete(store, OPERATIONAL_TABLES, predicates).values()
    )


def test_cascade_delete_rewrites_only_affected_partitions(spark, store):
    store.create(RENTALS)
    store.append(
        RENTALS,
        make_df(
            spark,
            RENTALS,
            make_rental(1),
            make_rental(2, price=None),
            make_rental(IDS_PER_BLOCK, price="1.00"),
        ),
    )
    unaffected_folders = store.folders(RENTALS, [1])
    cascade_delete(store, [RENTALS], {RENTALS: col("total_price") > 2})
    assert collect_sorted(store.read(RENTALS), "rental_id") == [(2,), (IDS_PER_BLOCK,)]
    assert store.folders(RENTALS, [1]) == unaffected_folders
