"""Assign rows to runs using a plan computed from group sizes alone."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from spokehouse.llm.columns import named
from spokehouse.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4


def group_sizes(df: DataFrame, group_column: str) -> dict[int, int]:
    """Collect the row count per group to the driver. The caller must ensure the number of groups is bounded."""
    return dict(df.groupBy(group_column).count().collect())


def row_hash(df: DataFrame) -> Column:
    """Hash all hashable columns to give the rows of a group a deterministic order."""
    hashable = [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(lit(0), *hashable)


def assign_runs(
    df: DataFrame,
    group_column: str,
    hash_column: str,
    runs: Iterable[Sequence[int]],
    fields: Sequence[str],
) -> DataFrame:
    """Assign each row to a run, adding the run's ``fields`` and the row's zero-based position in it as ``place``.

    A run consists of a group key, a row count and one integer per field. A group's runs must cover all its rows,
    which are assigned in order of ``hash_column``, a column containing a ``row_hash``.
    """
    sizes, plan_rows = Counter(), []
    for group_key, count, *field_values in runs:
        plan_rows.append([group_key, sizes[group_key], count, *field_values])
        sizes[group_key] += count
    plan_df = _broadcast_table(
        df.sparkSession, plan_rows, [group_column, "run_start", "run_rows", *fields]
    )
    position = col("rank") - col("run_start")
    assigned_df = (
        _with_group_rank(df, group_column, hash_column, sizes)
        .join(plan_df, group_column)
        .where((position >= 0) & (position < col("run_rows")))
    )
    return assigned_df.select(*df.columns, *fields, position.alias("place"))


def _with_group_rank(
    df: DataFrame, group_column: str, hash_column: str, sizes: Counter[int]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group.

    Large groups are sliced into equal hash ranges. Each slice is ranked separately and offset by the row count of the
    preceding slices, so ranks do not depend on the number of slices. There are at most a few slices per partition.
    """
    spark = df.sparkSession
    rows_per_slice = math.ceil(
        sizes.total() / (SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    )
    large_groups = [
        [group_key, math.ceil(size / rows_per_slice)]
        for group_key, size in sizes.items()
        if size > rows_per_slice
    ]
    sliced_df = df.join(
        _broadcast_table(spark, large_groups, [group_column, "slices"]),
        group_column,
        "left",
    )
    sliced_df = sliced_df.withColumn(
        "slice", shiftright((shiftright(hash_column, 32) + 2**31) * col("slices"), 32)
    )

    slice_sizes = (
        sliced_df.dropna(subset="slice")
        .groupBy(group_column, "slice")
        .count()
        .collect()
        if large_groups
        else []
    )
    running_counts, offsets = Counter(), []
    for group_key, slice_id, count in sorted(slice_sizes):
        offsets.append([group_key, slice_id, running_counts[group_key]])
        running_counts[group_key] += count
    rank_in_slice = (
        row_number().over(
            Window.partitionBy(group_column, "slice").orderBy(hash_column)
        )
        - 1
    )
    offset_df = sliced_df.join(
        _broadcast_table(spark, offsets, [group_column, "slice", "shift"]),
        [group_column, "slice"],
        "left",
    )
    return offset_df.withColumn("rank", coalesce("shift", lit(0)) + rank_in_slice)


def _broadcast_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Broadcast a small integer table, embedded in the query plan as one literal so no Python runs on the executors."""
    cells = explode(
        from_json(lit(json.dumps(rows, separators=",:")), "array<array<bigint>>")
    ).alias("cells")
    df = spark.range(1, numPartitions=1).select(cells)
    return broadcast(
        df.select(
            *(col("cells")[index].alias(name) for index, name in enumerate(columns))
        )
    )
