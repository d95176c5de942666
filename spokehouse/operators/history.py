"""Type 2 slowly changing dimension (SCD2) history built from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from spokehouse.operators.ordered import (
    SlicedWindow,
    last_before,
    next_value,
    sum_before,
)
from spokehouse.sources.scratch import snapshot_with_metric, snapshot


def build_versions(
    change_log: DataFrame,
    key: str,
    order: Sequence[str],
    attributes: Sequence[str],
    at: str,
    deleted: str | None = None,
) -> DataFrame:
    """Build SCD2 rows with the key, ``version_no``, the attributes, ``valid_from``, ``valid_to`` and ``is_current``.

    Log rows that match the previous state (null-safe) are ignored. Any other row closes the current version at
    its ``at`` timestamp, and opens a new one unless the ``deleted`` column marks it as a delete.
    """
    is_active = ~col(deleted) if deleted else lit(True)
    state = struct(when(is_active, struct(*attributes)).alias("attributes"))
    change_log, row_count = snapshot_with_metric(change_log)
    window = SlicedWindow(change_log, [key], order, row_count)
    with_previous = window.scan(change_log, _previous=last_before(state))
    state_changes = with_previous.where(~state.eqNullSafe(col("_previous"))).drop(
        "_previous"
    )
    if window.is_sliced:
        state_changes = snapshot(state_changes)
    return (
        window.scan(
            state_changes,
            _earlier=sum_before(is_active.cast("int")),
            valid_to=next_value(col(at)),
        )
        .where(is_active)
        .select(
            key,
            (col("_earlier") + 1).cast("int").alias("version_no"),
            *attributes,
            col(at).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )
