"""Snapshot-based change data capture, for changes that the source did not log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, when


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key whose ``columns`` differ between two snapshots, using null-safe comparison.

    ``key`` must be unique in each snapshot. ``change`` is ``insert``, ``update`` or ``delete``, ``before`` and
    ``after`` hold the old and new values, and ``changed_columns`` lists the columns modified by an update.
    """
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = (
        when((change_type == "update") & ~before[name].eqNullSafe(after[name]), name)
        for name in columns
    )
    return (
        old_df.select(key, struct(*columns).alias("before"))
        .join(new_df.select(key, struct(*columns).alias("after")), key, "full")
        .where(~before.eqNullSafe(after))
        .withColumns(
            {
                "change": change_type,
                "changed_columns": array_compact(array(*changed_columns)),
            }
        )
    )
