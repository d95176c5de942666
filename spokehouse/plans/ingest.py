"""Ingest uploaded CSV files into the operational tables.

Each file loads atomically, and a rejected file does not stop the others. A file's *candidates* are its first
records for each key that is not yet in the table. A file is rejected for the first of these that applies:

- ``bad_record``: any record is malformed, unreadable, out of bounds or missing a required value;
- ``not_unique``: a candidate duplicates a unique value in the table, or that of a candidate with a different key
  in this file or in a file that sorts earlier by name and has no bad records;
- ``orphan``: a candidate references a parent row that does not exist.

A file that maps to no table is logged as ``unassigned``, and a requested file that is not found as ``missing``.

Existing rows are never updated. If accepted files share a new key, the first file by name takes precedence.
All files for a table are validated together using joins and aggregates, regardless of file count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, localtimestamp, row_number

from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import (
    BIGINT,
    INT,
    TEXT,
    Field,
    Table,
    sort_topologically,
    group_independent_tables,
)
from spokehouse.operators.dedupe import first_per_key
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import (
    filter_missing_keys,
    filter_existing_keys,
    lookup,
    semi_join_batch,
    select_lookup_keys,
    with_exists_flag,
)
from spokehouse.session import concurrently, map_concurrently
from spokehouse.sources.files import Folder
from spokehouse.sources.frames import create_small_df, union_all
from spokehouse.sources.scratch import (
    Batch,
    capture,
    snapshot_with_metric,
    scratch_scope,
    snapshot,
)
from spokehouse.sources.store import Load, Store
from spokehouse.sources.upload_files import (
    list_uploads,
    upload_read_settings,
    scan_uploads,
)
from spokehouse.sources.uploads import Uploads, parse_uploads, read_uploads

ACCEPTED = "accepted"
BAD_RECORD = "bad_record"
NOT_UNIQUE = "not_unique"
ORPHAN = "orphan"
UNASSIGNED = "unassigned"
MISSING_FILE = "missing"
REJECTED_OUTCOMES = (BAD_RECORD, NOT_UNIQUE, ORPHAN)
# A file rejected for a unique or foreign key violation may pass on retry; one with a bad record never will.
IS_BLOCKED = f"fault.outcome != '{BAD_RECORD}'"

PROGRESS_KEY = "ingest"

UPLOAD_LOG = Table(
    "upload_log",
    (
        Field("file_name", TEXT),
        Field("table_name", TEXT, required=False),
        Field("records", BIGINT),
        Field("outcome", TEXT),
        Field("reason", TEXT, required=False),
        Field("rows_added", BIGINT),
        Field("run_no", INT, required=False),
        Field("pass_no", INT, required=False),
    ),
)


@dataclass(frozen=True)
class PendingUploads:
    """A table's files awaiting validation, and the candidates from files without bad records.

    ``files`` has one row per file with its ``records`` count, and one row per bad record with its ``fault``.
    """

    table: Table
    files: DataFrame
    candidates: Batch


@dataclass(frozen=True)
class ValidationResult:
    """Per-file validation outcomes (``fault`` is null if accepted), and the candidates from accepted files."""

    table: Table
    files: DataFrame
    accepted: DataFrame
    partitions: list[int] | None
    accepted_files: int
    blocked_files: int

    @cached_property
    def wins(self) -> DataFrame:
        """The ``count`` of keys loaded from each ``_winner`` file. A key found in multiple files gets its own row.

        Only keys and file names are shuffled, and the result is computed once.
        """
        key = self.table.key
        key_sources = self.accepted.groupBy(key).agg(
            count("*").alias("_offers"), F.min("file_name").alias("_winner")
        )
        return snapshot(
            key_sources.groupBy(
                "_winner", expr(f"if(_offers > 1, {key}, NULL) AS {key}")
            ).count()
        )

    @property
    def winners(self) -> DataFrame:
        """The accepted candidates deduplicated by key, keeping the record from the first file by name."""
        duplicate_keys = self.wins.dropna(subset=self.table.key).drop("count")
        return lookup(self.accepted, duplicate_keys, [self.table.key]).where(
            "_winner IS NULL OR _winner = file_name"
        )


def ingest_uploads(
    store: Store, folder: str, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Load the files under ``folder/<table>/``, parents before children, and return this run's ``UPLOAD_LOG`` rows.

    Raises ``FileNotFoundError`` if none of the tables has a subfolder.
    """
    tables = _prepare_tables(store, folder, tables)
    unknown_entries = set(Folder(store.spark, folder).names()) - {
        table.name for table in (*tables, *OPERATIONAL_TABLES)
    }
    file_names = (
        (file.name for file in list_uploads(store.spark, folder))
        if unknown_entries
        else ()
    )
    unread_files = {
        name: (None, UNASSIGNED)
        for name in file_names
        if name.partition("/")[0] in unknown_entries
    }
    return _ingest(
        store, folder, tables, partial(read_uploads, store.spark, folder), unread_files
    )


def ingest_files(
    store: Store, tables_by_name: Mapping[str, Table], folder: str | None = None
) -> DataFrame:
    """Load files into their mapped tables, parents first, and return this run's ``UPLOAD_LOG`` rows.

    With a ``folder``, the mapping keys are file names or glob patterns such as ``rentals-*.csv``, and every file in
    the folder is logged. Otherwise they are file paths. Raises ``FileNotFoundError`` if no file maps to a table.
    """
    spark = store.spark
    if folder:
        files = list_uploads(spark, folder)
    else:
        files = [
            file._replace(name=path)
            for path in tables_by_name
            for file in list_uploads(spark, path)
        ]
    patterns = {
        name: table for name, table in tables_by_name.items() if folder and "*" in name
    }

    def resolve_table(name: str) -> Table | None:
        matches = (
            table for pattern, table in patterns.items() if fnmatchcase(name, pattern)
        )
        return tables_by_name.get(name) or next(matches, None)

    def read_table_uploads(table: Table) -> Uploads:
        text, names = scan_uploads(
            spark, [file for file in files if target_tables[file.name] is table]
        )
        return parse_uploads(text, table, names=names)

    target_tables = {file.name: resolve_table(file.name) for file in files}
    if not (tables := set(filter(None, target_tables.values()))):
        raise FileNotFoundError(
            f"no file belongs to any table: looked for {', '.join(tables_by_name)} in {folder}"
        )
    _create_tables(store, tables)
    missing_files = tables_by_name.keys() - target_tables.keys() - patterns.keys()
    unread_files = {
        name: (None, UNASSIGNED) for name, table in target_tables.items() if not table
    }
    unread_files |= {
        name: (tables_by_name[name].name, MISSING_FILE) for name in missing_files
    }
    request_key = " ".join(
        [
            folder or "",
            *(f"{table.name}={name}" for name, table in tables_by_name.items()),
        ]
    )
    return _ingest(store, request_key, tables, read_table_uploads, unread_files)


def ingest_in_passes(
    store: Store, folder: str, load_order: Sequence[Table]
) -> DataFrame:
    """Load the table folders in a fixed order, retrying rejected files until a full pass adds no rows.

    This handles children ordered before their parents, and files that depend on other files. A table's blocked
    files are revalidated only after it or one of its parents gains rows, since nothing else can change an
    outcome. Returns the run's ``UPLOAD_LOG`` rows; the row from a file's last pass holds its final outcome.
    """
    load_order = _prepare_tables(store, folder, load_order)
    run_no = store.mark(PROGRESS_KEY, {"run_no": 0})["run_no"] + 1
    store.publish(marks={PROGRESS_KEY: {"run_no": run_no, "finished": True}})

    def validate_and_stage(pass_no: int, table: Table) -> list[Load]:
        uploads = pending.pop(table)
        validation = validate_uploads(uploads, store)
        should_stage = pass_no == 1 or validation.accepted_files
        loads = (
            stage_judgement(store, validation, run_no, pass_no) if should_stage else []
        )
        if validation.blocked_files:
            pending[table] = (
                _select_retryable_uploads(
                    uploads, validation, store.staged_rows(loads[0])
                )
                if should_stage
                else uploads
            )
        return loads

    with scratch_scope(store.spark), upload_read_settings(store.spark):
        pending = map_concurrently(
            store.spark,
            load_order,
            lambda table: _build_pending_uploads(
                store, read_uploads(store.spark, folder, table)
            ),
        )
        tables_to_validate, pass_no = set(load_order), 0
        while tables_to_validate:
            pass_no += 1
            for table_group in group_independent_tables(load_order):
                loads_by_table = map_concurrently(
                    store.spark,
                    tables_to_validate.intersection(table_group),
                    partial(validate_and_stage, pass_no),
                )
                loads = list(chain(*loads_by_table.values()))
                store.publish(*loads)
                changed_tables = {load.table for load in loads if load.rows}
                tables_to_validate = tables_to_validate.difference(table_group) | {
                    table
                    for table in pending
                    if changed_tables & {table, *table.parents}
                }
    return store.read(UPLOAD_LOG).where(col("run_no") == run_no)


def prevalidate_uploads(uploads: Uploads, existing: DataFrame) -> PendingUploads:
    """Find bad records, and select the first record for each new key from every file that has none."""
    table = uploads.table
    record_faults = _build_faults(
        uploads.records.where("problem IS NOT NULL"), BAD_RECORD, "problem"
    )
    valid_records = uploads.records.where("file_is_sound").drop(
        "problem", "file_is_sound"
    )
    deduplicated = first_per_key(valid_records, [table.key, "file_name"], ["line_no"])
    candidates = filter_missing_keys(
        deduplicated, existing, table.key, within=uploads.keys
    )
    return PendingUploads(
        table, union_all([uploads.files, record_faults]), capture(candidates, table)
    )


def validate_uploads(pending: PendingUploads, store: Store) -> ValidationResult:
    """Check unique and foreign key constraints against the stored tables and determine each file's outcome."""
    table = pending.table
    candidates = pending.candidates.rows
    partitions = pending.candidates.partitions
    check_results = [pending.files]
    hot_keys = HotKeys(
        candidates, table.key, [field.name for field in table.foreign_keys]
    )
    for column in table.unique_columns:
        conflicts = _find_unique_conflicts(
            candidates, store.read(table), table.key, column
        )
        check_results.append(
            _build_faults(conflicts, NOT_UNIQUE, f"'{column} is taken'")
        )
    flagged = candidates.withColumn("_lacking", lit(None).cast("string"))
    for parent in table.parents:
        parent_rows = store.read(
            parent, partitions if parent.partition_by == table.partition_by else None
        )
        flagged = with_exists_flag(
            flagged,
            select_lookup_keys(parent_rows, candidates, parent.key),
            parent.key,
            "_known",
            hot_keys,
        )
        orphan_reason = expr(
            f"least(_lacking, if(_known, NULL, '{parent.key} is not in {parent.name}'))"
        )
        flagged = flagged.withColumn("_lacking", orphan_reason).drop("_known")
    check_results.append(
        _build_faults(flagged.where("_lacking IS NOT NULL"), ORPHAN, "_lacking")
    )
    files, (accepted_count, blocked_count) = snapshot_with_metric(
        union_all(check_results)
        .groupBy("file_name")
        .agg(F.max("records").alias("records"), F.min("fault").alias("fault")),
        expr(f"struct(count_if(fault IS NULL), count_if({IS_BLOCKED}))"),
    )
    accepted = filter_existing_keys(
        candidates, files.where("fault IS NULL"), "file_name", hot_keys
    )
    return ValidationResult(
        table, files, accepted, partitions, accepted_count, blocked_count
    )


def stage_judgement(
    store: Store,
    judgement: ValidationResult,
    run_no: int | None = None,
    pass_no: int | None = None,
) -> list[Load]:
    """Stage the new rows with a load timestamp, and one log row per file. Returns the loads in that order."""
    table = judgement.table
    new_rows = judgement.winners.withColumn("recorded_at", localtimestamp())
    log_rows = (
        union_all(
            [
                judgement.files,
                judgement.wins.selectExpr("_winner AS file_name", "count"),
            ]
        )
        .groupBy("file_name")
        .agg(
            F.max("records").alias("records"),
            F.max("fault").alias("fault"),
            F.sum("count").alias("count"),
        )
        .selectExpr(
            "file_name",
            "records",
            f"coalesce(fault.outcome, '{ACCEPTED}') AS outcome",
            "'line ' || fault.line_no || ': ' || fault.reason AS reason",
            "coalesce(count, 0) AS rows_added",
        )
        .withColumns(
            {
                "table_name": lit(table.name),
                "run_no": lit(run_no),
                "pass_no": lit(pass_no),
            }
        )
    )
    writes = partial(
        store.stage, table, new_rows, partitions=judgement.partitions
    ), partial(store.stage, UPLOAD_LOG, log_rows)
    return concurrently(store.spark, writes)


def stage_unread_file_log(
    store: Store,
    unread_files: Mapping[str, tuple[str | None, str]],
    run_no: int | None = None,
) -> Load:
    """Stage log rows for files that were not read, given a mapping of file name to table name and outcome."""
    if not unread_files:
        return Load(UPLOAD_LOG)
    log_rows = (
        (name, table_name, 0, outcome, None, 0, run_no, None)
        for name, (table_name, outcome) in unread_files.items()
    )
    return store.stage(
        UPLOAD_LOG,
        create_small_df(store.spark, log_rows, UPLOAD_LOG.schema).coalesce(1),
    )


def _ingest(
    store: Store,
    request_key: str,
    tables: Iterable[Table],
    read_table_uploads: Callable[[Table], Uploads],
    unread_files: Mapping[str, tuple[str | None, str]],
) -> DataFrame:
    """Load the tables, and log ``unread_files`` with their table names and outcomes.

    Rows are published together with their log entries and a progress checkpoint. An interrupted run with the same
    ``request_key`` resumes from it, because revalidating a table's files against its new rows could change the outcome.
    """
    run_state = store.mark(PROGRESS_KEY, {"run_no": 0, "finished": True})
    if run_state["finished"] or run_state["folder"] != request_key:
        run_state = {
            "run_no": run_state["run_no"] + 1,
            "finished": False,
            "folder": request_key,
            "loaded": [],
        }
    remaining_tables = [
        table for table in tables if table.name not in run_state["loaded"]
    ]

    def validate_and_stage(uploads: PendingUploads) -> list[Load]:
        return stage_judgement(
            store, validate_uploads(uploads, store), run_state["run_no"], pass_no=1
        )

    with scratch_scope(store.spark), upload_read_settings(store.spark):
        pending = map_concurrently(
            store.spark,
            remaining_tables,
            lambda table: _build_pending_uploads(store, read_table_uploads(table)),
        )
        for table_group in group_independent_tables(
            sort_topologically(remaining_tables)
        ):
            staged_loads = concurrently(
                store.spark,
                (partial(validate_and_stage, pending[table]) for table in table_group),
            )
            run_state = run_state | {
                "loaded": run_state["loaded"] + [table.name for table in table_group]
            }
            store.publish(*chain(*staged_loads), marks={PROGRESS_KEY: run_state})
    store.publish(
        stage_unread_file_log(store, unread_files, run_state["run_no"]),
        marks={PROGRESS_KEY: run_state | {"finished": True}},
    )
    return store.read(UPLOAD_LOG).where(col("run_no") == run_state["run_no"])


def _prepare_tables(store: Store, folder: str, tables: Iterable[Table]) -> list[Table]:
    """Create the tables required by the load, and return the requested tables that have an upload folder."""
    tables, root = list(tables), Folder(store.spark, folder)
    if not (
        tables_with_uploads := [table for table in tables if root.exists(table.name)]
    ):
        raise FileNotFoundError(f"{folder} has no subfolder that is named for a table")
    _create_tables(store, tables)
    return tables_with_uploads


def _create_tables(store: Store, tables: Collection[Table]) -> None:
    store.create(
        UPLOAD_LOG, *tables, *(parent for table in tables for parent in table.parents)
    )


def _build_pending_uploads(store: Store, uploads: Uploads) -> PendingUploads:
    return prevalidate_uploads(
        uploads, store.read(uploads.table, uploads.key_partitions)
    )


def _select_retryable_uploads(
    pending: PendingUploads, judgement: ValidationResult, inserted_rows: DataFrame
) -> PendingUploads:
    """Return the files eligible for retry, excluding candidates whose key was just inserted."""
    table = pending.table
    previous_candidates = pending.candidates.rows
    retryable_files = judgement.files.where(IS_BLOCKED).drop("fault")
    candidates = filter_existing_keys(
        previous_candidates,
        retryable_files,
        "file_name",
        HotKeys(previous_candidates, table.key),
    )
    return PendingUploads(
        table,
        retryable_files,
        capture(filter_missing_keys(candidates, inserted_rows, table.key), table),
    )


def _find_unique_conflicts(
    candidates: DataFrame, existing: DataFrame, key: str, column: str
) -> DataFrame:
    """Return candidates whose ``column`` value is already stored, or used by another key in the same or an earlier file.

    For each value, keys are ranked by the first file in which they use it, with the stored table ranked first.
    Every candidate from the second-ranked key's file onward conflicts, which avoids a pairwise self-join. Spark
    keeps only two rows per value in each task before the final ranking.
    """
    non_null_candidates = candidates.where(col(column).isNotNull()).select(
        "file_name", "line_no", key, column
    )
    first_conflicts = (
        union_all(
            [
                non_null_candidates,
                semi_join_batch(existing.select(column), non_null_candidates, column),
            ]
        )
        .groupBy(column, key)
        .agg(F.min("file_name").alias("_since"))
        .withColumn(
            "_claim", row_number().over(Window.partitionBy(column).orderBy("_since"))
        )
        .where("_claim = 2")
        .select(column, "_since")
    )
    return lookup(
        non_null_candidates,
        first_conflicts,
        [column],
        "inner",
        HotKeys(non_null_candidates, key),
    ).where("file_name >= _since")


def _build_faults(records: DataFrame, outcome: str, reason_sql: str) -> DataFrame:
    """Build a ``fault`` struct with each record's rejection reason. Faults sort by outcome precedence, then line number."""
    fault_fields_sql = f"{REJECTED_OUTCOMES.index(outcome)} AS precedence, line_no, '{outcome}' AS outcome, {reason_sql} AS reason"
    return records.selectExpr("file_name", f"struct({fault_fields_sql}) AS fault")
