"""Skew-safe window calculations over each key's ordered rows.

A window sends all rows of a key to one task, and adaptive query execution does not split window partitions.
This module range-partitions oversized keys into slices by sort order, evaluates the window per slice, and merges
in the aggregates of the key's other slices. Slice boundaries come from a sample, but they only affect load
balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from spokehouse.operators.joins import lookup
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot_with_metric, snapshot

MIN_SLICE_ROWS_SETTING = "spark.spokehouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
# Caps the size of the slice boundary and slice summary tables so that they are safe to broadcast.
MAX_SLICES = 100_000


@dataclass(frozen=True)
class RunningMeasure:
    """A window calculation that derives each row's value from other rows with the same key.

    ``across`` evaluates it over a window, ``summary`` aggregates a whole slice given each row's sort key, and
    ``merge`` combines a row's result within its own slice with the contribution of the other slices.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningMeasure:
    """Return a measure for the sum over all preceding rows, or 0 for the first row."""
    return RunningMeasure(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        lambda sort_key: F.sum(value),
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def max_before(value: Column) -> RunningMeasure:
    """Return a measure for the maximum over all preceding rows, or null for the first row."""
    return RunningMeasure(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        lambda sort_key: F.max(value),
        greatest,
    )


def last_before(value: Column) -> RunningMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return RunningMeasure(
        value,
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def next_value(value: Column) -> RunningMeasure:
    """Return a measure for the next row's value, or null for the last row. Only a key's first value may be null."""
    return RunningMeasure(
        value,
        lambda column, window: lead(column).over(window),
        lambda sort_key: min_by(value, sort_key),
        coalesce,
    )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ascending ``order`` that splits oversized keys into slices.

    ``order`` must be unique per key. ``rows`` is sampled eagerly, and counted first unless ``row_count`` is given.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys, self._order = keys, order
        self._cuts, self._most_cuts = _find_slice_boundaries(
            rows, keys, order, rows.count() if row_count is None else row_count
        )

    @property
    def is_sliced(self) -> bool:
        return bool(self._most_cuts)

    def scan(self, rows: DataFrame, **measures: RunningMeasure) -> DataFrame:
        """Add running measures to ``rows``, which may be a subset of the rows the window was built from.

        Without oversized keys this is a plain window. Otherwise the rows are read twice, but still shuffled only once.
        """
        if not self.is_sliced:
            return self._scan_groups(rows, self._keys, measures)

        sort_key = struct(*self._order)
        slice_keys = [*self._keys, "_slice"]
        sliced = _with_slice(
            lookup(rows, broadcast(self._cuts), self._keys), sort_key, self._most_cuts
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        cross_slice_columns = (
            measure.across(col(name), cross_slice_window).alias(f"_other_{name}")
            for name, measure in measures.items()
        )
        contributions = snapshot(
            sliced.where(col("_cuts").isNotNull())
            .groupBy(*slice_keys)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(*slice_keys, *cross_slice_columns)
        )
        local_results = self._scan_groups(sliced.drop("_cuts"), slice_keys, measures)
        merged_columns = (
            measure.merge(col(name), col(f"_other_{name}")).alias(name)
            for name, measure in measures.items()
        )
        return lookup(local_results, broadcast(contributions), slice_keys).select(
            *rows.columns, *merged_columns
        )

    def _scan_groups(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        measures: dict[str, RunningMeasure],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        return rows.withColumns(
            {
                name: measure.across(measure.value, window)
                for name, measure in measures.items()
            }
        )


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add running measures per key, in ascending ``order``. ``rows`` is read repeatedly, so pass a scan or snapshot."""
    return SlicedWindow(rows, keys, order).scan(rows, **measures)


def as_of_join(
    rows: DataFrame, timeline: DataFrame, key: str, at: str, since: str, row_id: str
) -> DataFrame:
    """Join each row to the latest timeline entry for its key with ``since`` at or before the row's ``at``.

    The timeline must have one entry per key and timestamp. Both sides are unioned and scanned once in order, which
    avoids the row explosion of a range join. Rows before the first entry get nulls.
    """
    value_columns = [column for column in timeline.columns if column != key]
    entries = timeline.select(
        key, col(since).alias(at), struct(*value_columns).alias("_entry")
    )
    # Timeline entries have a null row ID, so they sort before rows with the same timestamp.
    forward_filled = with_running_measures(
        union_all([rows, entries]),
        [key],
        [at, row_id],
        _found=last_before(col("_entry")),
    )
    return forward_filled.where(col("_entry").isNull()).select(
        *rows.columns, "_found.*"
    )


def count_smaller(
    rows: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """For each distinct value within each key, count that key's rows with a strictly smaller value."""
    value_counts, distinct_count = snapshot_with_metric(
        rows.groupBy(*keys, value_column).count()
    )
    window = SlicedWindow(value_counts, keys, [value_column], distinct_count)
    return window.scan(value_counts, **{output_column: sum_before(col("count"))}).drop(
        "count"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> tuple[DataFrame | None, int | None]:
    """Return the sorted slice boundaries of each key larger than a slice, and the maximum boundary count per key."""
    conf = rows.sparkSession.conf
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        row_count // num_slices,
    )
    if row_count <= rows_per_slice:
        return None, None

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = (
        rows.select(*keys, struct(*order).alias("_position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        )
        .where(col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    return snapshot_with_metric(boundaries, F.max(size("_cuts")))


def _with_slice(rows: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Add ``_slice``, the number of boundaries in ``_cuts`` below ``sort_key``, by binary search in generated code."""
    rows = rows.withColumn("_slice", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        is_past_boundary = get("_cuts", candidate_slice - 1) < sort_key
        rows = rows.withColumn(
            "_slice", when(is_past_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return rows
