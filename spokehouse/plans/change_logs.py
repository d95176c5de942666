"""Merge change logs (CDC), such as opened, closed, corrected and cancelled rentals, into their target tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, struct

from spokehouse.model.operational import CHANGE_ID, CHANGED_AT, RENTALS
from spokehouse.model.table import Table
from spokehouse.operators.dedupe import CHANGE_ORDER, latest_changes
from spokehouse.operators.joins import semi_join_batch
from spokehouse.operators.merge import stage_upsert
from spokehouse.session import concurrently
from spokehouse.sources.scratch import Batch, capture, scratch_scope
from spokehouse.sources.store import Load, Store


@cache
def applied_changes(table: Table) -> Table:
    """Return the table that tracks the last change applied to each key.

    Entries for deleted rows remain as tombstones, so that an older change cannot reinsert them.
    """
    name = f"applied_{table.name.removesuffix('s')}_changes"
    return Table(
        name, (table[table.key], CHANGED_AT, CHANGE_ID), partition_by=table.partition_by
    )


@dataclass(frozen=True)
class StagedMerge:
    """The effective changes, one per key, and the staged loads for the target and applied-changes tables."""

    changes: Batch
    merged: Load
    applied: Load

    @property
    def surviving(self) -> DataFrame:
        """The current state of the changed rows, excluding deletes."""
        return self.changes.rows.where("NOT is_deleted")


def merge_rental_changes(store: Store, changes: DataFrame) -> int:
    """Apply a batch of changes atomically and return the number of rentals affected.

    The latest change per rental takes precedence, so batches may overlap, be replayed or arrive out of order.
    Each rental keeps its original ``recorded_at`` timestamp.
    """
    with scratch_scope(store.spark):
        merge = stage_merge(store, RENTALS, changes)
        store.publish(merge.merged, merge.applied)
    return merge.changes.count


def filter_newer_changes(store: Store, table: Table, changes: DataFrame) -> DataFrame:
    """Return each key's latest change if it is newer than the last applied. The ``is_deleted`` column is optional."""
    store.create(table, applied_changes(table))
    sort_key = struct(*CHANGE_ORDER)
    applied = semi_join_batch(store.read(applied_changes(table)), changes, table.key)
    flagged = (
        changes
        if "is_deleted" in changes.columns
        else changes.withColumn("is_deleted", lit(False))
    )
    return (
        latest_changes(flagged, table.key)
        .join(applied.select(table.key, sort_key.alias("_applied")), table.key, "left")
        .where(col("_applied").isNull() | (sort_key > col("_applied")))
        .drop("_applied")
    )


def stage_merge(store: Store, table: Table, changes: DataFrame) -> StagedMerge:
    """Stage the inserts, updates and deletes returned by ``filter_newer_changes``."""
    return stage_changes(
        store, table, capture(filter_newer_changes(store, table, changes), table)
    )


def stage_changes(store: Store, table: Table, changes: Batch) -> StagedMerge:
    """Stage one change per key.

    Changes with a null ``change_id`` are derived from another table's changes and are not recorded as applied.
    """
    upserts = changes.rows.where("NOT is_deleted").withColumn(
        "recorded_at", localtimestamp()
    )
    logged_changes = changes.rows.where("change_id IS NOT NULL")
    merge_keys = [table.key]
    preserved_columns = [column for column in table.columns if column == "recorded_at"]
    loads = concurrently(
        store.spark,
        [
            lambda: stage_upsert(
                store, table, changes, upserts, merge_keys, keeping=preserved_columns
            ),
            lambda: stage_upsert(
                store,
                applied_changes(table),
                replace(changes, rows=logged_changes),
                logged_changes,
                merge_keys,
            ),
        ],
    )
    return StagedMerge(changes, *loads)


def rentals_with_last_change(store: Store) -> DataFrame:
    """Return the stored rentals with ``last_change_id``, which is null if no change has been applied."""
    applied = store.read(applied_changes(RENTALS)).select(
        "rental_id", col("change_id").alias("last_change_id")
    )
    return store.read(RENTALS).join(applied, "rental_id", "left")
