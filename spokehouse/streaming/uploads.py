"""Streaming ingestion of a table's CSV uploads."""

from __future__ import annotations

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.model.table import BIGINT, TEXT, Field, Table
from spokehouse.operators.joins import filter_missing_keys, semi_join_batch
from spokehouse.plans.ingest import (
    ACCEPTED,
    UPLOAD_LOG,
    validate_uploads,
    prevalidate_uploads,
    stage_judgement,
    stage_unread_file_log,
)
from spokehouse.session import concurrently
from spokehouse.sources.files import Folder
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.store import Load, Store
from spokehouse.sources.upload_files import list_uploads
from spokehouse.sources.uploads import Uploads, parse_uploads, read_upload_stream
from spokehouse.streaming.sink import start_job

HIDDEN = "hidden"


@cache
def origins_of(table: Table) -> Table:
    """Return the lineage table that records the source file and line of each row streamed into ``table``."""
    return Table(
        f"{table.name}_origins",
        (table[table.key], Field("file_name", TEXT), Field("line_no", BIGINT)),
        partition_by=table.partition_by if table.is_partitioned_by_key else None,
    )


def ingest_continuously(
    store: Store, folder: str, table: Table, every: str | None = None
) -> StreamingQuery:
    """Validate and load files as they arrive, complete and in name order, under ``folder/<table>/``.

    Applies the same rules as batch ingestion and records each file's outcome in the upload log. A record remains
    a candidate even if the stream has already inserted its key, so a file's outcome does not depend on which
    other files are in the same micro-batch.

    Senders prefix in-progress files with an underscore or a dot. These are logged as ``hidden`` and loaded once
    renamed. Hidden and empty files are detected at startup and on every batch.
    """
    if table.unique_columns:
        raise ValueError(
            f"{table.name} has unique columns, which compare files with one another: ingest it in batch"
        )
    lineage_table, key = origins_of(table), table.key

    def stage_batch(uploads: Uploads, _batch_no: int) -> list[Load]:
        def exclude_streamed_keys(df: DataFrame) -> DataFrame:
            return filter_missing_keys(
                df,
                store.read(lineage_table, uploads.key_partitions),
                key,
                within=uploads.keys,
            )

        preexisting_rows = exclude_streamed_keys(
            semi_join_batch(
                store.read(table, uploads.key_partitions), uploads.keys, key
            )
        )
        validation = validate_uploads(
            prevalidate_uploads(uploads, preexisting_rows), store
        )
        validation = replace(
            validation, accepted=exclude_streamed_keys(validation.accepted)
        )
        stage_lineage = partial(
            store.stage,
            lineage_table,
            validation.winners,
            partitions=uploads.key_partitions,
        )
        loads, lineage_load = concurrently(
            store.spark, [partial(stage_judgement, store, validation), stage_lineage]
        )
        return [*loads, lineage_load, _stage_skipped_files(store, folder, table)]

    store.create(table, lineage_table, UPLOAD_LOG, *table.parents)
    store.publish(_stage_skipped_files(store, folder, table))
    return start_job(
        store,
        table,
        read_upload_stream(store.spark, folder, table),
        stage_batch,
        every,
        take=parse_uploads,
    )


def _stage_skipped_files(store: Store, folder: str, table: Table) -> Load:
    """Stage log entries for the hidden and empty files that the stream skips, unless they are already logged."""
    files = list_uploads(store.spark, f"{folder}/{table.name}", f"{table.name}/")
    non_empty_paths = {
        file.path
        for file in Folder(store.spark, f"{folder}/{table.name}").files()
        if file.size
    }
    streamed_names = {
        file.name
        for file in files
        if file.path in non_empty_paths and not file.is_hidden
    }
    outcomes = {
        file.name: HIDDEN if file.is_hidden else ACCEPTED
        for file in files
        if file.name not in streamed_names
    }
    skipped_files = create_small_df(store.spark, zip(outcomes), "file_name string")
    unlogged_files = (
        filter_missing_keys(
            skipped_files, store.read(UPLOAD_LOG), "file_name"
        ).collect()
        if outcomes
        else []
    )
    return stage_unread_file_log(
        store, {name: (table.name, outcomes[name]) for (name,) in unlogged_files}
    )
