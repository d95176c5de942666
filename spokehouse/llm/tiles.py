"""Split the pairwise comparisons within a large bucket into tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.sources.scratch import snapshot_with_metric


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_column: str,
    rows_per_split: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with a ``tile`` column so that each left/right pair with equal keys shares exactly one tile.

    Each side of a bucket is hash-partitioned by ``id_column`` into splits of about ``rows_per_split`` rows. A tile
    pairs one left split with one right split. A small bucket is a single tile, so its rows are not replicated. Both
    sides are read twice.
    """
    all_keys = left.select(*join_keys, lit(True).alias("is_left")).union(
        right.select(*join_keys, lit(False))
    )

    def count_splits(is_on_side: Column) -> Column:
        return ceil(count_if(is_on_side) / rows_per_split)

    split_counts = all_keys.groupBy(*join_keys).agg(
        count_splits(col("is_left")).alias("_left"),
        count_splits(~col("is_left")).alias("_right"),
    )
    large_buckets, large_bucket_count = snapshot_with_metric(
        split_counts.where("_left * _right > 1")
    )
    if not large_bucket_count:
        return left.selectExpr("*", "0L AS tile"), right.selectExpr("*", "0L AS tile")

    left_splits = coalesce("_left", lit(1))
    right_splits = coalesce("_right", lit(1))
    left_salt = pmod(xxhash64(id_column), left_splits)
    right_salt = pmod(xxhash64(id_column), right_splits)

    def with_tiles(df: DataFrame, tiles: Column) -> DataFrame:
        with_split_counts = lookup(
            df, large_buckets, join_keys, hot=HotKeys(df, id_column)
        )
        return with_split_counts.select(*df.columns, explode(tiles).alias("tile"))

    return (
        with_tiles(
            left, sequence(left_salt * right_splits, (left_salt + 1) * right_splits - 1)
        ),
        with_tiles(
            right, sequence(right_salt, left_splits * right_splits - 1, right_splits)
        ),
    )
