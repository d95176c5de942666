"""Inserts and upserts on stored tables. Each function stages a load for the caller to publish."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from spokehouse.model.table import Table
from spokehouse.operators.dedupe import first_per_key
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_missing_keys, lookup
from spokehouse.operators.keys import fill_missing_keys
from spokehouse.operators.sieve import might_match
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import Batch, scratch_scope, snapshot
from spokehouse.sources.store import Load, Store, collect_file_paths


def stage_insert(
    store: Store,
    table: Table,
    rows: DataFrame,
    replaced_files: Collection[str] = (),
    partitions: Collection[int] | None = None,
) -> Load:
    """Stage an insert, assigning the next surrogate keys if the table uses them."""
    if not table.generated_key:
        return store.stage(table, rows, replaced_files, partitions=partitions)
    with scratch_scope(store.spark):
        keyed_df = fill_missing_keys(rows, table.key, store.highest_key(table))
        return store.stage(table, keyed_df, replaced_files, partitions=partitions)


def stage_insert_if_absent(
    store: Store, table: Table, source_df: DataFrame, order: Sequence[str] = ()
) -> Load:
    """Stage an insert of one row per key missing from the table, with a surrogate key if the table uses one.

    Existing rows are never updated. Source duplicates resolve to the first row by ``order`` (default: all columns).
    Deduplication and the anti join against existing keys share one shuffle.
    """
    key_columns = table.natural_key or (table.key,)
    new_rows = filter_missing_keys(
        first_per_key(source_df, key_columns, order or source_df.columns),
        store.read(table),
        *key_columns,
    )
    return stage_insert(store, table, new_rows.sortWithinPartitions(*key_columns))


def stage_upsert(
    store: Store,
    table: Table,
    touched: Batch,
    rows: DataFrame,
    on: Sequence[str],
    row_id: str | None = None,
    keeping: Sequence[str] = (),
) -> Load:
    """Stage an upsert that deletes the existing rows matching ``touched`` in the ``on`` columns and inserts ``rows``.

    ``touched`` must have one row per value of ``on``. If the table can have several, ``row_id`` distinguishes them.
    A row that replaces an existing one inherits its surrogate key and its values for the ``keeping`` columns.
    The ``on`` columns are scanned in the partitions affected by ``touched``, and only the files containing a match
    are rewritten. Their rows are prefiltered so that only candidate matches are joined.
    """
    if not touched.count:
        return Load(table)

    def join_candidates(existing_df: DataFrame, how: str) -> DataFrame:
        hot_keys = HotKeys(existing_df, row_id) if row_id else None
        return lookup(
            existing_df.where(is_candidate), touched.rows.select(*on), on, how, hot_keys
        )

    rows_with_files = store.read_with_files(table, touched.partitions)
    is_candidate = might_match(rows_with_files, touched.rows, *on)
    files = collect_file_paths(join_candidates(rows_with_files, "left_semi"))
    existing_df = store.read_files(table, files)
    if preserved_columns := [*keeping, *[table.key] * table.generated_key]:
        existing_values = (
            join_candidates(existing_df, "left_semi")
            .groupBy(*on)
            .agg(F.max(struct(*preserved_columns)).alias("_earlier"))
        )
        incoming_values = {
            name: col(name) if name in rows.columns else lit(None)
            for name in preserved_columns
        }
        merged_values = {
            name: coalesce(f"_earlier.{name}", value)
            for name, value in incoming_values.items()
        }
        rows = (
            rows.join(existing_values, list(on), "left")
            .withColumns(merged_values)
            .drop("_earlier")
        )
    if table.generated_key:
        rows = fill_missing_keys(
            snapshot(rows.sortWithinPartitions(*on)),
            table.key,
            store.highest_key(table),
        )
    merged_df = union_all(
        [
            existing_df.where(~is_candidate),
            join_candidates(existing_df, "left_anti"),
            rows,
        ]
    )
    return store.stage_rewrite(table, merged_df, files, touched.partitions)
