"""Deduplication by key.

These functions use aggregates rather than windows, so hot keys are partially aggregated before the shuffle.
They also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

CHANGE_ORDER = ("changed_at", "change_id")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    return _pick_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first."""
    return _pick_per_key(df, keys, order, max_by)


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, regardless of out-of-order or duplicate delivery."""
    return last_per_key(changes, [key], CHANGE_ORDER)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    if not value_columns:
        return df.distinct()
    selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_row")
    return (
        df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*").select(*df.columns)
    )
