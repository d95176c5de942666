"""The scheduled warehouse refresh: snapshot the source, validate it, load all seven tables, log the rows added."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.table import BIGINT, INT, TEXT, Field, Table
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_USERS,
    WAREHOUSE_TABLES,
)
from spokehouse.plans.facts import MatchRule
from spokehouse.plans.inventory import row_counts
from spokehouse.plans.source_checks import (
    VIOLATIONS,
    validate_source,
    trim_excess_padding,
)
from spokehouse.plans.source_snapshot import (
    STAGING_TABLES,
    SourceSnapshot,
    import_source,
)
from spokehouse.plans.star import (
    SOURCES_BY_TARGET,
    LoadSettings,
    iter_staged_loads,
    start_run,
)
from spokehouse.sources.operational import Source
from spokehouse.sources.store import Store

SOURCE_TABLES = (USERS, BIKE_TYPES, BIKES, STATIONS, RENTALS, MAINTENANCE)
# Which rows these dimensions gain depends only on their source table, not on the load settings.
COPIED_DIMENSIONS = (DIM_USERS, DIM_BIKE_TYPES, DIM_BIKES, DIM_STATIONS)
PROGRESS_KEY = "refresh"

REFRESH_LOG = Table(
    "refresh_log",
    (
        Field("load_run", INT),
        Field("table_name", TEXT),
        Field("rows_added", BIGINT),
        Field("rows_after", BIGINT),
        Field("refusal", TEXT, required=False),
    ),
)


def refresh_warehouse(
    source: Source,
    warehouse: Store,
    settings: LoadSettings | None = None,
    on_stored: Callable[[Table], None] | None = None,
) -> DataFrame:
    """Incrementally load new source rows into the warehouse and return this run's ``REFRESH_LOG`` rows.

    Existing rows and keys never change. A validation failure is logged and raises ``LoadRefused``
    before any warehouse table is modified. If the previous run was interrupted, this call resumes it
    instead of starting another. ``on_stored`` is called with each table as soon as its new rows are visible to readers.

    Source files processed by an earlier run are not copied or validated again, and dimensions whose source is
    unchanged are skipped.
    """
    warehouse.create(*WAREHOUSE_TABLES, REFRESH_LOG, VIOLATIONS)
    if warehouse.mark(PROGRESS_KEY, {"finished": True})["finished"]:
        import_source(source, warehouse, SOURCE_TABLES)
        run_state = {
            "run_no": start_run(warehouse),
            "settings": _serialise_settings(settings or LoadSettings()),
            "added": {},
        }
        warehouse.publish(marks={PROGRESS_KEY: run_state | {"finished": False}})
    return resume_refresh(warehouse, on_stored)


def resume_refresh(
    warehouse: Store, on_stored: Callable[[Table], None] | None = None
) -> DataFrame:
    """Resume the latest run using only the snapshot, settings and progress saved in the warehouse.

    Each table is published atomically with its progress checkpoint, so no table is loaded twice.
    """
    run_state = warehouse.mark(PROGRESS_KEY)
    if run_state is None:
        raise LookupError(f"no refresh has been started in {warehouse.location}")
    if not run_state["finished"]:
        try:
            _load_remaining(warehouse, run_state, on_stored)
        except LoadRefused as error:
            _finish_run(warehouse, str(error))
            raise
        _finish_run(warehouse)
    return warehouse.read(REFRESH_LOG).where(col("load_run") == run_state["run_no"])


def _load_remaining(
    warehouse: Store, run_state: dict, on_stored: Callable[[Table], None] | None
) -> None:
    settings = _deserialise_settings(run_state["settings"])
    if not run_state["added"]:
        validate_source(
            warehouse,
            SOURCE_TABLES,
            run_state["run_no"],
            settings.strict,
            not settings.allow_unknown_types,
        )
    inputs = {table: SourceSnapshot(warehouse).read(table) for table in SOURCE_TABLES}
    if settings.strict:
        inputs = {table: trim_excess_padding(df, table) for table, df in inputs.items()}
    # Bike types were validated before anything was written, so the bike load can skip that check.
    settings = replace(settings, allow_unknown_types=True)
    unchanged = [
        table
        for table in COPIED_DIMENSIONS
        if warehouse.mark(_fingerprint_key(table))
        == _dimension_fingerprint(warehouse, table)
    ]
    remaining = [
        table
        for table in WAREHOUSE_TABLES
        if table.name not in run_state["added"] and table not in unchanged
    ]
    for load in iter_staged_loads(
        warehouse, inputs, settings, run_state["run_no"], remaining
    ):
        run_state = run_state | {
            "added": run_state["added"] | {load.table.name: load.rows}
        }
        fingerprint_mark = {
            _fingerprint_key(load.table): _dimension_fingerprint(
                warehouse.preview(load), load.table
            )
        }
        warehouse.publish(
            load,
            marks={PROGRESS_KEY: run_state}
            | (fingerprint_mark if load.table in COPIED_DIMENSIONS else {}),
        )
        if on_stored:
            on_stored(load.table)


def _fingerprint_key(dimension: Table) -> str:
    return f"settled {dimension.name}"


def _dimension_fingerprint(warehouse: Store, dimension: Table) -> str:
    """Hash the data paths of a dimension and its source. If the hash is unchanged, a load would add no rows."""
    tables = dimension, *(
        STAGING_TABLES[source] for source in SOURCES_BY_TARGET[dimension]
    )
    return hashlib.sha256(
        repr([sorted(warehouse.folders(table)) for table in tables]).encode()
    ).hexdigest()


def _finish_run(warehouse: Store, error_message: str | None = None) -> None:
    run_state = warehouse.mark(PROGRESS_KEY)
    rows_added = {
        table: run_state["added"].get(table.name, 0) for table in WAREHOUSE_TABLES
    }
    log = (
        row_counts(warehouse, WAREHOUSE_TABLES, rows_added=rows_added)
        .withColumnRenamed("row_count", "rows_after")
        .withColumns(
            {"load_run": lit(run_state["run_no"]), "refusal": lit(error_message)}
        )
    )
    warehouse.publish(
        warehouse.stage(REFRESH_LOG, log, checked=False),
        marks={PROGRESS_KEY: run_state | {"finished": True}},
    )


def _serialise_settings(settings: LoadSettings) -> dict:
    """Convert the settings to JSON-serialisable values that can be saved with the run state."""

    def serialise_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return (
            list(value)
            if isinstance(value, Collection) and not isinstance(value, str)
            else value
        )

    return {name: serialise_value(value) for name, value in asdict(settings).items()}


def _deserialise_settings(serialised: dict) -> LoadSettings:
    dates = {
        name: date.fromisoformat(serialised[name])
        for name in ("load_date", "recorded_before")
        if serialised[name]
    }
    return LoadSettings(
        **serialised | dates | {"match_rule": MatchRule(serialised["match_rule"])}
    )
