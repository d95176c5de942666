"""Many-to-one joins between a large, possibly skewed DataFrame and a lookup table.

Given the large side's ``HotKeys``, shuffle joins are salted to spread each of the hottest keys across all tasks.
Any remaining skew is left to adaptive query execution (AQE).

AQE splits a skewed partition only when both join inputs come directly from a shuffle and nothing downstream relies
on the join's partitioning. The usual ``groupBy`` and join back prevents this, as the aggregate's shuffle is reused.
Null-safe keys hash differently from plain ones, so a ``lookup`` always gets its own shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from spokehouse.operators.hot_keys import HotKeys, fits_broadcast


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` using null-safe equality. ``lookup_df`` must be unique on the ``on`` columns."""
    if hot and hot.could_skew(lookup_df):
        return lookup(*hot.salted(rows, lookup_df, on), [*on, "_salt"], how).drop(
            "_salt"
        )
    key_aliases = {column: f"_match_{column}" for column in on}
    condition = expr(
        " AND ".join(
            f"`{column}` <=> `{alias}`" for column, alias in key_aliases.items()
        )
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_totals(
    rows: DataFrame, key: str, /, hot: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, as a skew-safe alternative to an unbounded window."""
    aggregated = rows.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(rows, aggregated, [key], hot=hot)


def with_exists_flag(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column for whether each row's ``key`` exists in ``lookup_df``, whose keys must be unique."""
    existing_keys = lookup_df.selectExpr(key, f"true AS {flag}")
    return lookup(rows, existing_keys, [key], hot=hot).withColumn(
        flag, expr(f"{flag} IS NOT NULL")
    )


def filter_existing_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose ``key`` exists in ``lookup_df``, whose keys must be unique."""
    return lookup(rows, lookup_df.select(key), [key], "left_semi", hot)


def null_if_unknown(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Set ``key`` to null where it has no match in ``lookup_df``."""
    flagged = with_exists_flag(rows, lookup_df, key, "_known", hot)
    return flagged.withColumn(key, when(col("_known"), col(key))).drop("_known")


def filter_new_rows(
    batch_df: DataFrame,
    target_df: DataFrame,
    on: Sequence[str],
    nulls_match: bool,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the batch rows that match no target row in the ``on`` columns. Duplicates within the batch are kept."""
    existing_keys = target_df.select(*on)
    return lookup(
        batch_df,
        (existing_keys if nulls_match else existing_keys.dropna()).distinct(),
        on,
        "left_anti",
        hot,
    )


def semi_join_batch(
    target_df: DataFrame, batch_df: DataFrame, *keys: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the target rows whose ``keys`` occur in the batch. A small batch is broadcast to avoid a target shuffle."""
    return lookup(target_df, batch_df.select(*keys).distinct(), keys, "left_semi", hot)


def filter_missing_keys(
    batch_df: DataFrame,
    target_df: DataFrame,
    *keys: str,
    within: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the batch rows whose ``keys`` are not in the target, which must have unique keys and may be much larger.

    Spark cannot estimate the size of a batch produced by a join. In that case, pass a scan that contains all of the
    batch's keys as ``within``.
    """
    lookup_keys = select_lookup_keys(
        target_df, batch_df if within is None else within, *keys
    )
    return (
        lookup(batch_df, lookup_keys, keys, "left_anti", hot)
        if hot
        else batch_df.join(lookup_keys, list(keys), "left_anti")
    )


def select_lookup_keys(
    target_df: DataFrame, batch_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the target's unique keys to join the batch against, possibly pruned to those present in the batch.

    An anti or outer join cannot broadcast its left side, so it would shuffle a large target even for a small batch.
    If the batch's keys are small enough to broadcast, the target is filtered without a shuffle, and the matching
    keys, which cannot outnumber the batch's, are broadcast in turn.
    """
    target_keys = target_df.select(*keys)
    batch_keys = batch_df.select(*keys)
    return (
        broadcast(semi_join_batch(target_keys, batch_keys, *keys))
        if not fits_broadcast(target_keys) and fits_broadcast(batch_keys)
        else target_keys
    )
