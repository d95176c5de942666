"""Import the operational tables into a snapshot, so that every load in a run reads the same rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import Table
from spokehouse.session import map_concurrently
from spokehouse.sources.files import File
from spokehouse.sources.frames import union_all
from spokehouse.sources.operational import ParquetSource, Source
from spokehouse.sources.store import Load, Store

# Allow-list of importable tables, each mapped to the staging table that holds its snapshot.
STAGING_TABLES = {
    table: replace(table, name=f"staged_{table.name}", partition_by=None)
    for table in OPERATIONAL_TABLES
}


@dataclass(frozen=True)
class SourceSnapshot:
    """A source that reads the tables last imported into a store, without accessing the original source."""

    staging: Store

    def read(self, table: Table) -> DataFrame:
        return self.staging.read(_get_staging_table(table))


def import_source(
    source: Source, staging: Store, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> SourceSnapshot:
    """Import tables unchanged, atomically replacing their previous snapshots.

    Stores and immutable exports are referenced rather than copied, because their files never change. For other
    exports, only files added since the last import are copied, unless an earlier file was modified or deleted.
    """
    targets = {table: _get_staging_table(table) for table in tables}
    staging.create(*targets.values())
    marks = {target.name: None for target in targets.values()}

    def stage_table(table: Table) -> Load:
        target = targets[table]
        previous_folders = staging.folders(targets[table])
        if isinstance(source, Store):
            return Load(target, dict.fromkeys(source.folders(table)), previous_folders)
        if not isinstance(source, ParquetSource):
            return staging.stage(
                target, source.read(table), previous_folders, checked=False
            )
        files = source.files(table)
        checkpoint = staging.mark(target.name)
        # Partitioned exports must be copied: their partition columns are in the directory names, not the files.
        if source.immutable and not any(
            "=" in file.path.split("/")[-2] for file in files
        ):
            return Load(
                target, dict.fromkeys(file.path for file in files), previous_folders
            )
        marks[target.name] = _fingerprint_files(files)
        if not checkpoint or checkpoint != _fingerprint_files(
            [file for file in files if file.changed <= checkpoint["until"]]
        ):
            return staging.stage(
                target, source.read(table, files), previous_folders, checked=False
            )
        new_files = [file for file in files if file.changed > checkpoint["until"]]
        return (
            staging.stage(target, source.read(table, new_files), checked=False)
            if new_files
            else Load(target)
        )

    loads = map_concurrently(staging.spark, targets, stage_table)
    staging.publish(*loads.values(), marks=marks)
    return SourceSnapshot(staging)


def control_totals(
    source: Source, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Return row and null counts per column, for reconciling the source and target of a transfer."""

    def compute_totals(table: Table) -> DataFrame:
        null_counts = (
            count_if(col(column).isNull()).alias(column) for column in table.columns
        )
        wide_df = source.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            *null_counts,
        )
        return wide_df.unpivot(
            ["table_name", "row_count"], table.columns, "column_name", "null_count"
        )

    return union_all(map(compute_totals, tables)).select(
        "table_name", "column_name", "row_count", "null_count"
    )


def _fingerprint_files(files: Sequence[File]) -> dict:
    """Return a fixed-size fingerprint of a file listing: its latest modification time and a hash."""
    last_modified = max((file.changed for file in files), default=0)
    return {
        "until": last_modified,
        "digest": hashlib.sha256(repr(files).encode()).hexdigest(),
    }


def _get_staging_table(table: Table) -> Table:
    if table not in STAGING_TABLES:
        raise PermissionError(
            f"{table.name} is not among the tables that may be imported"
        )
    return STAGING_TABLES[table]
