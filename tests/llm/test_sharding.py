from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm.sharding import (
    VirtualNode,
    assign_shards,
    compute_shard_capacities,
    plan_allocations,
    write_shards,
)
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


def get_shard_sizes(sharded_df) -> list[int]:
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    assignments = collect_sorted(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard, size in sorted(shard_sizes.items())
        for slot in range(size)
    ]
    return list(shard_sizes.values())


@given(st.data(), st.integers(1, 6), st.integers(1, 4), st.sampled_from([0, 0.1, 1]))
def test_allocation_skips_only_full_shards(data, num_shards, num_replicas, slack):
    nodes = data.draw(
        st.permutations(
            [
                VirtualNode(shard, replica)
                for shard in range(num_shards)
                for replica in range(num_replicas)
            ]
        )
    )
    arc_sizes = data.draw(
        st.dictionaries(st.integers(0, len(nodes) - 1), st.integers(1, 50))
    )
    capacities = compute_shard_capacities(sum(arc_sizes.values()), num_shards, slack)
    allocations = plan_allocations(nodes, arc_sizes, capacities)
    shard_sizes = Counter()
    allocated_by_arc = Counter()
    for arc, row_count, shard, first_slot in allocations:
        assert first_slot == shard_sizes[shard] <= capacities[shard] - row_count
        shard_sizes[shard] += row_count
        allocated_by_arc[arc] += row_count
    assert allocated_by_arc == arc_sizes
    for arc, _, shard, _ in allocations:
        probe_order = [node.shard for node in nodes[arc:] + nodes[:arc]]
        assert all(
            shard_sizes[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_rows_map_to_next_clockwise_node_when_no_shard_is_full(spark):
    ring = collect_sorted(
        spark.range(12).selectExpr("xxhash64(id div 3, id % 3) >>> 2", "id div 3")
    )
    key_hashes = collect_sorted(spark.range(500).selectExpr("id", "xxhash64(id) >>> 2"))
    expected = [
        (
            key,
            next(
                (shard for node_hash, shard in ring if node_hash >= key_hash),
                ring[0][1],
            ),
        )
        for key, key_hash in key_hashes
    ]
    assert any(key_hash > ring[-1][0] for _, key_hash in key_hashes)
    assert (
        collect_sorted(
            assign_shards(spark.range(500), "id", 4, virtual_nodes=3, slack=3),
            "id",
            "shard",
        )
        == expected
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.1), (0.25, 0.05)])
def test_shard_sizes_are_bounded_and_adding_a_shard_reassigns_few_rows(
    spark, slack, most_moved
):
    before_df, after_df = (
        assign_shards(spark.range(24_010), "id", num_shards, slack=slack)
        for num_shards in (24, 25)
    )
    shard_sizes = get_shard_sizes(before_df)
    assert max(shard_sizes) <= 1251 if slack else set(shard_sizes) == {1000, 1001}
    assert (
        len(
            set(collect_sorted(before_df, "id", "shard"))
            - set(collect_sorted(after_df, "id", "shard"))
        )
        < most_moved * 24_010
    )


def test_hot_key_balancing_is_independent_of_partitioning(spark, configure):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS source")
    expected = collect_sorted(assign_shards(skewed_df.coalesce(1), "source", 10))
    configure({"spark.sql.shuffle.partitions": "50"})
    sharded_df = assign_shards(skewed_df.repartition(7), "source", 10)
    assert get_shard_sizes(sharded_df) == [300] * 10
    assert collect_sorted(sharded_df) == expected


def test_edge_case_and_duplicate_rows_get_unique_slots_and_preserve_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (4, "one"), (None, None)]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = assign_shards(documents_df, "doc_id", 24)
    assert get_shard_sizes(sharded_df) == [1] * len(rows)
    assert Counter(collect_sorted(sharded_df, "doc_id", "text")) == Counter(rows)
    assert_conflicting_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 3).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(900), "id", 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))


def test_rejects_empty_hash_ring(spark):
    with pytest.raises(ValueError, match="ring"):
        assign_shards(spark.range(1), "id", 0)
