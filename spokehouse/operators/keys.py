"""Surrogate key generation without a global sort or a single-task bottleneck."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from spokehouse.operators.hot_keys import sources_fit_broadcast
from spokehouse.sources.scratch import snapshot

ROWS_PER_BUCKET = 20_000
MAX_BUCKETS = 16_384
# monotonically_increasing_id() stores the row position in this many low bits, and the partition ID above them.
ROW_POSITION_BITS = 33


def with_dense_keys(
    df: DataFrame,
    row_count: int,
    key_column: str,
    natural_key: Sequence[str],
    after: int,
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``. The result is deterministic regardless of partitioning.

    ``natural_key`` must be unique, so its hash distributes rows evenly across buckets. Each bucket is numbered
    independently and offset by the sizes of the preceding buckets. ``df`` is read twice, so pass a snapshot.
    """
    num_buckets = min(max(math.ceil(row_count / ROWS_PER_BUCKET), 1), MAX_BUCKETS)
    df = df.withColumn(
        "_bucket", pmod(xxhash64(*natural_key), lit(num_buckets)).cast("int")
    )
    bucket_sizes = (
        dict(df.groupBy("_bucket").count().collect()) if num_buckets > 1 else {}
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_key)
    )
    return df.withColumn(
        key_column, _group_offset(col("_bucket"), bucket_sizes) + row_number + after
    ).drop("_bucket")


def fill_missing_keys(df: DataFrame, key_column: str, after: int) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1`` to the rows that have none, without shuffling them.

    Each partition is numbered independently, snapshotted, and offset by the sizes of the preceding partitions, so
    retried tasks produce the same keys. If ``df`` already has ``key_column`` it is read twice, so pass a snapshot.
    """
    if key_column in df.columns:
        has_key = col(key_column).isNotNull()
        return df.where(has_key).unionByName(
            fill_missing_keys(df.where(~has_key).drop(key_column), key_column, after)
        )
    if sources_fit_broadcast(df):
        # A small load fits in one partition, where sorting makes the keys deterministic without a snapshot.
        sorted_df = df.coalesce(1).sortWithinPartitions(*df.columns)
        return sorted_df.withColumn(
            key_column, monotonically_increasing_id() + (after + 1)
        )
    partition_id = shiftright(key_column, ROW_POSITION_BITS).cast("int")
    row_number = col(key_column) % 2**ROW_POSITION_BITS + 1
    numbered_df = snapshot(df.withColumn(key_column, monotonically_increasing_id()))
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    return numbered_df.withColumn(
        key_column, _group_offset(partition_id, partition_sizes) + row_number + after
    )


def _group_offset(group_id: Column, group_sizes: Mapping[int, int]) -> Column:
    """Return the total row count of all groups with a lower ID."""
    if not group_sizes:
        return lit(0).cast("bigint")
    offsets = list(
        accumulate(
            (group_sizes.get(index, 0) for index in range(max(group_sizes))), initial=0
        )
    )
    return from_json(lit(json.dumps(offsets)), "array<bigint>")[group_id]
