"""Slowly changing dimension (SCD) loads: Type 1 (overwrite) and Type 2 (full version history)."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, to_date, when

from spokehouse.model.table import BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP, Field, Table
from spokehouse.model.warehouse import DIM_USERS, VALIDITY_FIELDS
from spokehouse.operators.dedupe import CHANGE_ORDER, last_per_key, latest_changes
from spokehouse.operators.history import build_versions
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.integrity import raise_on_violations, find_unique_violations
from spokehouse.operators.joins import semi_join_batch, filter_new_rows
from spokehouse.operators.keys import with_dense_keys
from spokehouse.operators.merge import stage_upsert
from spokehouse.session import concurrently
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import (
    Batch,
    capture,
    snapshot_with_metric,
    scratch_scope,
)
from spokehouse.sources.store import Load, Store

SERIAL_COLUMN = "bike_serial_number"
BIKE_ATTRIBUTES = ("bike_type", "bike_model", "bike_status")
USER_ATTRIBUTES = ("user_name", "email", "birth_date", "registration_date")

_BIKE_FIELDS = (
    Field(SERIAL_COLUMN, BIGINT),
    *(Field(name, TEXT) for name in BIKE_ATTRIBUTES),
)
# Both fields are null for rows from the initial export, so those rows sort before any change.
_CHANGE_METADATA_FIELDS = (
    Field("changed_at", TIMESTAMP, required=False),
    Field("change_id", BIGINT, required=False),
)

CURRENT_BIKES = Table(
    "dim_bikes_current",
    (
        Field("bike_id", BIGINT),
        *_BIKE_FIELDS,
        *_CHANGE_METADATA_FIELDS,
        Field("merge_action", TEXT),
    ),
    generated_key=True,
    natural_key=(SERIAL_COLUMN,),
)

BIKE_STATES = Table("bike_state_log", (*_BIKE_FIELDS, *_CHANGE_METADATA_FIELDS))

BIKE_HISTORY = Table(
    "dim_bikes_history",
    (
        _BIKE_FIELDS[0],
        Field("version_no", INT),
        *_BIKE_FIELDS[1:],
        Field("valid_from", TIMESTAMP, required=False),
        Field("valid_to", TIMESTAMP, required=False),
        Field("is_current", BOOLEAN),
    ),
)

USER_HISTORY = Table(
    "dim_users_history",
    (
        DIM_USERS["user_id"],
        DIM_USERS["user_phone"],
        Field("version_no", INT),
        *(DIM_USERS[name] for name in USER_ATTRIBUTES),
        *VALIDITY_FIELDS[1:],
        VALIDITY_FIELDS[0],
    ),
    generated_key=True,
    natural_key=("user_phone", "version_no"),
)


def as_initial_changes(df: DataFrame) -> DataFrame:
    """Convert exported rows to change records that sort before all other changes."""
    return df.withColumns(
        {field.name: lit(None).cast(field.type) for field in _CHANGE_METADATA_FIELDS}
    )


def merge_current_bikes(warehouse: Store, changes: DataFrame) -> None:
    """Upsert each bike's latest state (SCD Type 1), preserving existing surrogate keys and generating new ones.

    Changes that are not newer than the stored state are ignored. ``merge_action`` records the result of the
    last merge applied to each bike; an initial load via ``as_initial_changes`` is marked ``unchanged``.
    """
    warehouse.create(CURRENT_BIKES)
    change_order = struct(*CHANGE_ORDER)
    attributes = struct(*BIKE_ATTRIBUTES)
    is_new = col("_was").isNull()
    existing = warehouse.read(CURRENT_BIKES).select(
        SERIAL_COLUMN, change_order.alias("_at"), attributes.alias("_was")
    )
    joined = latest_changes(changes, SERIAL_COLUMN).join(
        semi_join_batch(existing, changes, SERIAL_COLUMN), SERIAL_COLUMN, "left"
    )
    merge_action = (
        when(col("change_id").isNull() | (attributes == col("_was")), "unchanged")
        .when(is_new, "inserted")
        .otherwise("updated")
    )
    with scratch_scope(warehouse.spark):
        newer_changes = capture(
            joined.where(is_new | (change_order > col("_at"))), CURRENT_BIKES
        )
        upserts = newer_changes.rows.withColumn("merge_action", merge_action)
        warehouse.publish(
            stage_upsert(
                warehouse, CURRENT_BIKES, newer_changes, upserts, [SERIAL_COLUMN]
            )
        )


def merge_bike_history(warehouse: Store, changes: DataFrame) -> None:
    """Merge a batch of changes, including late-arriving ones, into the bike history (SCD Type 2).

    Every change is logged in ``BIKE_STATES``, even a no-op, because a late-arriving earlier change can make
    it the start of a new version. If a bike has several changes with the same timestamp, only the last is used.
    """
    warehouse.create(BIKE_STATES, BIKE_HISTORY)
    with scratch_scope(warehouse.spark):
        incoming_states = changes.select(*BIKE_STATES.columns).distinct()
        logged_states = _read_logged_states(warehouse, changes)
        new_states = capture(
            filter_new_rows(
                incoming_states,
                logged_states,
                [SERIAL_COLUMN, "change_id"],
                nulls_match=True,
            ),
            BIKE_STATES,
        )
        if new_states.count:
            writes = partial(_stage_bike_versions, warehouse, new_states), partial(
                warehouse.stage, BIKE_STATES, new_states.rows
            )
            warehouse.publish(*concurrently(warehouse.spark, writes))


def build_user_versions(users: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Build all user versions. Exported rows are valid from the registration date, changes from the change date."""
    initial_states = users.withColumns(
        {"is_deleted": lit(False), "_since": col("registration_date")}
    )
    changes = user_changes.distinct().withColumn("_since", to_date("changed_at"))
    versions = build_versions(
        union_all([initial_states, changes]),
        "user_phone",
        CHANGE_ORDER,
        USER_ATTRIBUTES,
        at="_since",
        deleted="is_deleted",
    )
    return versions.withColumnsRenamed(
        {"valid_from": "start_date", "valid_to": "end_date"}
    )


def rebuild_user_history(
    warehouse: Store, users: DataFrame, user_changes: DataFrame
) -> None:
    """Rebuild the user history from the full change log, preserving surrogate keys by phone and version number."""
    warehouse.create(USER_HISTORY)
    natural_key = list(USER_HISTORY.natural_key)
    is_new = col("user_id").isNull()
    with scratch_scope(warehouse.spark):
        existing_keys = warehouse.read(USER_HISTORY).select("user_id", *natural_key)
        versions, new_count = snapshot_with_metric(
            build_user_versions(users, user_changes).join(
                existing_keys, natural_key, "left"
            ),
            count_if(is_new),
        )
        duplicates = find_unique_violations(
            versions.where("is_current"), ["user_phone"]
        )
        raise_on_violations({"phones with two current versions": duplicates})
        highest_key = warehouse.highest_key(USER_HISTORY)
        new_versions = with_dense_keys(
            versions.where(is_new), new_count, "user_id", natural_key, highest_key
        )
        warehouse.replace(
            USER_HISTORY, union_all([versions.where(~is_new), new_versions])
        )


def _read_logged_states(warehouse: Store, bikes: DataFrame) -> DataFrame:
    """Read all states that previous batches logged for the given bikes."""
    state_log = warehouse.read(BIKE_STATES)
    return semi_join_batch(
        state_log, bikes, SERIAL_COLUMN, hot=HotKeys(state_log, "change_id")
    )


def _stage_bike_versions(warehouse: Store, new: Batch) -> Load:
    """Stage an upsert that replaces the version history of each bike with new states."""
    state_log = union_all([_read_logged_states(warehouse, new.rows), new.rows])
    states = last_per_key(state_log, [SERIAL_COLUMN, "changed_at"], ["change_id"])
    versions = build_versions(
        states, SERIAL_COLUMN, ["changed_at"], BIKE_ATTRIBUTES, at="changed_at"
    )
    affected_keys = replace(new, rows=new.rows.select(SERIAL_COLUMN).distinct())
    return stage_upsert(
        warehouse,
        BIKE_HISTORY,
        affected_keys,
        versions,
        [SERIAL_COLUMN],
        row_id="version_no",
    )
