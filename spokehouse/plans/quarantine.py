"""Load exports taken at different times while preserving referential integrity.

A row that references a parent not yet loaded is written in full to its table's quarantine. This cascades to the rows
that reference it. Once the parents arrive, quarantined rows can be released using only the store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import (
    TEXT,
    Field,
    Table,
    sort_topologically,
    group_independent_tables,
)
from spokehouse.operators.dedupe import latest_changes
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import filter_missing_keys, lookup
from spokehouse.session import map_concurrently
from spokehouse.sources.frames import union_all
from spokehouse.sources.store import Load, Store

MISSING_PARENT = "missing_parent"
QUARANTINED_PARENT = "held_parent"


@cache
def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for ``table``.

    A row's ``reason`` is ``MISSING_PARENT`` if any of its parents is neither loaded nor quarantined.
    """
    return Table(f"quarantined_{table.name}", (*table.fields, Field("reason", TEXT)))


def load_or_quarantine(store: Store, exports: dict[Table, DataFrame]) -> None:
    """Load or quarantine each exported row unchanged, skipping keys that are already loaded or quarantined."""

    def stage_table(table: Table) -> list[Load]:
        return _stage_valid_and_quarantined(
            store, table, _filter_new_keys(store, table, exports[table]), exports[table]
        )

    _load_in_dependency_order(store, exports, stage_table)


def add_late_parents(store: Store, table: Table, changes: DataFrame) -> int:
    """Insert late-arriving parents from the latest change per key and return the number inserted.

    A key is skipped if it is already loaded or quarantined, or if its latest change is a delete or references a
    parent that is not loaded.
    """
    late_parents = _filter_new_keys(store, table, latest_changes(changes, table.key))
    if "is_deleted" in changes.columns:
        late_parents = late_parents.where("NOT is_deleted")
    return store.append(
        table,
        _with_quarantine_reason(store, table, late_parents, changes).where(
            "reason IS NULL"
        ),
        checked=False,
    )


def release_quarantined(
    store: Store, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> None:
    """Load the quarantined rows whose parents are all either already loaded or released by this call."""

    def stage_table(table: Table) -> list[Load]:
        quarantined = store.read(quarantine_of(table)).drop("reason")
        folders = store.folders(quarantine_of(table))
        loads = (
            _stage_valid_and_quarantined(
                store, table, quarantined, quarantined, folders
            )
            if folders
            else []
        )
        return loads if loads and loads[0].rows else []

    _load_in_dependency_order(store, tables, stage_table)


def list_quarantined_rows(
    store: Store, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Return the ``table_name``, ``row_key`` and ``reason`` of every quarantined row as of this call."""
    quarantined = {
        table: store.read(quarantine_of(table)) for table in tables if table.parents
    }
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_key", "reason"
        )
        for table, df in quarantined.items()
    )


def _load_in_dependency_order(
    store: Store, tables: Iterable[Table], stage_table: Callable[[Table], list[Load]]
) -> None:
    """Stage and publish parent tables before their children.

    A table and its quarantine are published atomically, so a row is always in exactly one of them.
    """
    tables = sort_topologically(tables)
    required_tables = {
        *tables,
        *(parent for table in tables for parent in table.parents),
    }
    store.create(*required_tables, *map(quarantine_of, required_tables))
    for table_group in group_independent_tables(tables):
        store.publish(
            *chain(*map_concurrently(store.spark, table_group, stage_table).values())
        )


def _stage_valid_and_quarantined(
    store: Store,
    table: Table,
    df: DataFrame,
    scan_df: DataFrame,
    replaced_folders: Iterable[str] = (),
) -> list[Load]:
    """Stage the valid and quarantined rows.

    The quarantined rows are few, so they are staged first and the valid rows are derived with an anti join.
    """
    invalid_rows = _with_quarantine_reason(store, table, df, scan_df).where(
        "reason IS NOT NULL"
    )
    quarantine_load = store.stage(
        quarantine_of(table), invalid_rows, replaced_folders, checked=False
    )
    valid_rows = df.join(store.staged_rows(quarantine_load), table.key, "left_anti")
    return [store.stage(table, valid_rows, checked=False), quarantine_load]


def _keys(store: Store, table: Table) -> DataFrame:
    """Return all loaded and quarantined keys, with ``_is_held`` true for the quarantined ones."""
    flags_by_table = {table: False, quarantine_of(table): True}
    return union_all(
        store.read(source).select(table.key, lit(is_quarantined).alias("_is_held"))
        for source, is_quarantined in flags_by_table.items()
    )


def _filter_new_keys(store: Store, table: Table, df: DataFrame) -> DataFrame:
    return filter_missing_keys(df, _keys(store, table), table.key)


def _with_quarantine_reason(
    store: Store, table: Table, df: DataFrame, scan_df: DataFrame
) -> DataFrame:
    """Add the quarantine ``reason`` column, which is null for valid rows.

    ``scan_df`` is a cheap-to-read superset of ``df``, used to detect hot keys.
    """
    hot_keys = HotKeys(scan_df, table.key, [parent.key for parent in table.parents])
    has_missing_parent = has_quarantined_parent = lit(False)
    for parent in table.parents:
        flag_column = f"_{parent.name}_is_held"
        df = lookup(
            df,
            _keys(store, parent).withColumnRenamed("_is_held", flag_column),
            [parent.key],
            hot=hot_keys,
        )
        has_missing_parent |= col(parent.key).isNotNull() & col(flag_column).isNull()
        has_quarantined_parent |= col(flag_column)
    return df.withColumn(
        "reason",
        when(has_missing_parent, MISSING_PARENT).when(
            has_quarantined_parent, QUARANTINED_PARENT
        ),
    )
