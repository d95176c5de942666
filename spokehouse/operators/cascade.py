"""Cascading deletes along foreign key relationships."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from spokehouse.model.table import Table, sort_topologically, group_independent_tables
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import with_exists_flag
from spokehouse.session import map_concurrently
from spokehouse.sources.scratch import snapshot_with_metric
from spokehouse.sources.store import FILE_COLUMN, Load, Store, uris_to_paths


class DeletedRows(NamedTuple):
    """The keys of the ``rows`` deleted from a table, their count, and the files that contained them."""

    rows: DataFrame
    count: int
    files: list[str]


def cascade_delete(
    store: Store, tables: Iterable[Table], roots: Mapping[Table, Column | DataFrame]
) -> dict[Table, DeletedRows]:
    """Delete the rows selected by ``roots`` (predicates or DataFrames of keys) and their descendants in ``tables``.

    Returns the keys deleted from each table. Deletes cascade only from rows that are actually deleted, so existing
    orphans are kept. Only the affected files are rewritten, and all tables are published atomically: a job that
    fails midway has changed nothing and is safe to rerun.
    """
    deleted_by_table: dict[Table, DeletedRows] = {}

    def flag_deletes(table: Table, df: DataFrame) -> DataFrame:
        """Add a ``_goes`` column that is true for the rows to delete."""
        root = roots.get(table, lit(False))
        keys_to_delete = {
            parent.key: deleted.rows
            for parent, deleted in deleted_by_table.items()
            if deleted.count and parent in table.parents
        }
        if isinstance(root, DataFrame):
            keys_to_delete[table.key], root = root.select(table.key).distinct(), lit(
                False
            )
        should_delete = root.eqNullSafe(True)
        hot_keys = HotKeys(df, table.key, list(keys_to_delete))
        for column, keys in keys_to_delete.items():
            df = with_exists_flag(df, keys, column, f"_by_{column}", hot_keys)
            should_delete |= col(f"_by_{column}")
        return df.withColumn("_goes", should_delete)

    def find_rows_to_delete(table: Table) -> DeletedRows:
        to_delete = (
            flag_deletes(table, store.read_with_files(table))
            .where("_goes")
            .select(table.key, FILE_COLUMN)
        )
        keys, (count, files) = snapshot_with_metric(
            to_delete, struct(F.count("*"), collect_set(FILE_COLUMN))
        )
        return DeletedRows(keys.drop(FILE_COLUMN), count, uris_to_paths(files))

    def stage_remaining_rows(table: Table) -> Load:
        files = deleted_by_table[table].files
        return store.stage_rewrite(
            table,
            flag_deletes(table, store.read_files(table, files)).where("NOT _goes"),
            files,
        )

    for table_group in group_independent_tables(sort_topologically(tables)):
        deleted_by_table.update(
            map_concurrently(store.spark, table_group, find_rows_to_delete)
        )
    affected_tables = [
        table for table, deleted in deleted_by_table.items() if deleted.count
    ]
    store.publish(
        *map_concurrently(store.spark, affected_tables, stage_remaining_rows).values()
    )
    return deleted_by_table
