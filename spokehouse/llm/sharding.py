"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using the DataFrame API.

Each shard has many virtual nodes on a hash ring. A row's key hashes to a ring position, and the row is assigned to
the next node clockwise whose shard has spare capacity. All rows on the arc before a node share a probe sequence, so
overflow is computed per arc from row counts. Rows are assigned in parallel and shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from spokehouse.llm.columns import named, unwrap_rows, wrap_rows
from spokehouse.llm.dealing import assign_runs, group_sizes, row_hash

RING_BITS = 62
RING_SIZE = 2**RING_BITS
# The ring and its per-arc row counts must fit in driver memory.
MAX_NODES = 2**20


class VirtualNode(NamedTuple):
    """One replica of a shard on the hash ring."""

    shard: int
    replica: int


class ShardAllocation(NamedTuple):
    """The number of rows assigned from an arc to a shard, in consecutive slots starting at ``first_slot``."""

    arc: int
    rows: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that fraction,
    rounded up, and fewer rows overflow. Adding a shard reassigns only slightly more than that shard's share of rows.

    Null is a valid key. Duplicate rows and rows that share a key each get their own slot and overflow normally, so a
    hot key cannot skew the shards. Ties are broken by a hash of the whole row. All columns are preserved, except that
    an existing ``shard`` or ``slot`` is overwritten. Empty input gives empty output. The input is read multiple times,
    so pass a snapshot.
    """
    if (
        num_shards < 1
        or virtual_nodes < 1
        or slack < 0
        or num_shards * virtual_nodes > MAX_NODES
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_NODES} nodes and a slack that is not negative"
        )
    ring = _build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    hashed = wrap_rows(df, point=_ring_position(named(key)), tie=row_hash(df))
    with_arcs = _with_arcs(hashed, ring, num_shards * virtual_nodes)

    arc_sizes = group_sizes(with_arcs, "arc")
    nodes = [
        VirtualNode(*node)
        for node in ring.orderBy("arc").select("shard", "replica").collect()
    ]
    allocations = plan_allocations(
        nodes,
        arc_sizes,
        compute_shard_capacities(sum(arc_sizes.values()), num_shards, slack),
    )
    assigned = assign_runs(
        with_arcs, "arc", "tie", allocations, ["shard", "first_slot"]
    )
    return unwrap_rows(
        assigned,
        {"shard": col("shard").cast("int"), "slot": col("first_slot") + col("place")},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard. File names within a shard sort in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_capacities(
    row_count: int, num_shards: int, slack: float
) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * row_count / num_shards)] * num_shards
    return [
        row_count // num_shards + (shard < row_count % num_shards)
        for shard in range(num_shards)
    ]


def plan_allocations(
    nodes: Sequence[VirtualNode],
    arc_sizes: Mapping[int, int],
    capacities: Sequence[int],
) -> list[ShardAllocation]:
    """Allocate each arc's rows by probing clockwise, one node per step, filling each shard up to its capacity.

    Arc ``n`` ends at ``nodes[n]``. Within a step, a shard's nodes are processed in replica order. The same few arcs
    therefore always overflow, which keeps assignments stable when the data or the number of shards changes.
    """
    pending, loads, allocations, step = dict(arc_sizes), [0] * len(capacities), [], 0
    while pending:
        for (shard, _), arc in sorted(
            (nodes[(arc + step) % len(nodes)], arc) for arc in pending
        ):
            if num_assigned := min(pending[arc], capacities[shard] - loads[shard]):
                allocations.append(
                    ShardAllocation(arc, num_assigned, shard, loads[shard])
                )
                loads[shard] += num_assigned
                pending[arc] -= num_assigned
        pending, step = {
            arc: row_count for arc, row_count in pending.items() if row_count
        }, step + 1
    return allocations


def _ring_position(*values: Column) -> Column:
    return shiftrightunsigned(xxhash64(*values), 64 - RING_BITS)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each virtual node with its arc ``(after, position]``, where ``after`` is the previous node's position."""
    shard = col("shard")
    replica = col("replica")
    ring_window = Window.orderBy("position", "shard", "replica")
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"id div {virtual_nodes} AS shard", f"id % {virtual_nodes} AS replica"
    )
    max_position = F.max("position").over(
        ring_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return nodes.withColumn("position", _ring_position(shard, replica)).withColumns(
        {
            "arc": row_number().over(ring_window) - 1,
            "after": coalesce(
                lag("position").over(ring_window), max_position - RING_SIZE
            ),
        }
    )


def _with_arcs(df: DataFrame, ring: DataFrame, node_count: int) -> DataFrame:
    """Add each ``point``'s arc. Binning the ring into equal cells, of one or two arcs each, enables a hash join."""
    cell_bits = node_count.bit_length()

    def to_cell(position_column: str) -> Column:
        return shiftright(position_column, RING_BITS - cell_bits)

    arcs = ring.select(
        "arc",
        "after",
        "position",
        explode(sequence(to_cell("after"), to_cell("position"))).alias("cell"),
    )
    # The first arc starts below zero; its negative cells wrap around to the end of the ring.
    point = col("point") - when(col("cell") < 0, RING_SIZE).otherwise(0)
    in_cell = to_cell("point") == pmod("cell", lit(2**cell_bits))
    join_condition = in_cell & (point > col("after")) & (point <= col("position"))
    return df.join(broadcast(arcs), join_condition).select(*df.columns, "arc")
