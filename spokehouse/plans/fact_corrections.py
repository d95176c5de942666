"""Corrections to existing facts, which the scheduled refresh never updates. Each job rewrites only affected files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from spokehouse.errors import LoadRefused
from spokehouse.functions.dates import in_years
from spokehouse.model.operational import RENTALS
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_USERS,
    FACT_RENTALS,
    SOURCE_ID_COLUMNS,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.cascade import cascade_delete
from spokehouse.operators.dedupe import CHANGE_ORDER, first_per_key
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup, semi_join_batch
from spokehouse.operators.keys import fill_missing_keys
from spokehouse.operators.sieve import might_match
from spokehouse.plans import facts
from spokehouse.plans.change_logs import stage_merge
from spokehouse.plans.dimensions import stage_calendar, stage_users, event_start_dates
from spokehouse.plans.star import LoadSettings, start_run
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot_with_metric, scratch_scope, snapshot
from spokehouse.sources.store import (
    FILE_COLUMN,
    Load,
    Store,
    collect_file_paths,
    uris_to_paths,
)


def rebuild_years(warehouse: Store, rentals: DataFrame, settings: LoadSettings) -> int:
    """Atomically rebuild the rental fact partitions for ``settings.years`` and return the number of rows written.

    Other partitions are untouched. ``rentals`` must be the full history, because the facts include lifetime totals.
    """
    dates = event_start_dates(rentals.where(in_years("start_time", settings.years)))
    warehouse.publish(stage_calendar(warehouse, dates, settings.weekend))
    rebuilt_facts = facts.build_rental_facts(
        warehouse, rentals, settings.years, settings.statuses
    )
    old_folders = warehouse.folders(FACT_RENTALS, settings.years)
    load = facts.stage_facts(
        warehouse,
        FACT_RENTALS,
        rebuilt_facts,
        start_run(warehouse),
        settings.years,
        old_folders,
    )
    warehouse.publish(load)
    return load.rows


def apply_rental_changes(
    store: Store, changes: DataFrame, settings: LoadSettings
) -> int:
    """Merge changes into the rentals table and update the rental fact table in a single commit.

    Facts for changed rentals are inserted, updated under their existing ID, or deleted. Lifetime totals
    are recomputed on all facts of every affected rider, so the result matches a full rebuild.
    Returns the number of rentals affected.
    """
    store.create(RENTALS, *WAREHOUSE_TABLES)
    with scratch_scope(store.spark):
        merge = stage_merge(store, RENTALS, changes)
        if merge.changes.count:
            loads = (
                merge.merged,
                merge.applied,
                stage_calendar(
                    store, event_start_dates(merge.surviving), settings.weekend
                ),
            )
            rentals_before = semi_join_batch(
                store.read(RENTALS, merge.changes.partitions),
                merge.changes.rows,
                "rental_id",
            )
            fact_load = stage_corrected_facts(
                store, store.preview(*loads), rentals_before, merge.surviving, settings
            )
            store.publish(*loads, fact_load)
    return merge.changes.count


def stage_corrected_facts(
    store: Store,
    preview: Store,
    rentals_before: DataFrame,
    rentals_after: DataFrame,
    settings: LoadSettings,
) -> Load:
    """Stage rental fact corrections to match the ``preview`` store, given the rentals before and after the change.

    Facts for those rentals are rebuilt. Only affected riders are aggregated, and only files with their facts are rewritten.
    """
    if store.folders(FACT_RENTALS) and not store.folders(RENTALS):
        raise LoadRefused(
            "totals cannot be restated, because the store lacks the rentals that its facts came from"
        )
    affected_keys = snapshot(
        union_all(
            df.select("rental_id", "user_phone")
            for df in (rentals_before, rentals_after)
        ).distinct()
    )
    rentals = preview.read(RENTALS)
    facts_with_files = store.read_with_files(FACT_RENTALS)
    affected_riders = affected_keys.withColumnRenamed("user_phone", "source_phone")
    candidate_rentals = rentals.where(might_match(rentals, affected_keys, "user_phone"))
    rider_rentals = semi_join_batch(
        candidate_rentals,
        affected_keys,
        "user_phone",
        hot=HotKeys(rentals, "rental_id"),
    )
    rider_facts = semi_join_batch(
        facts_with_files,
        affected_riders,
        "source_phone",
        hot=HotKeys(facts_with_files, "fact_id"),
    )
    totals = snapshot(facts.rider_totals(rider_rentals))
    files = collect_file_paths(rider_facts)
    existing = store.read_files(FACT_RENTALS, files)

    target_years = (
        None
        if settings.years is None
        else {*settings.years, *store.folders(FACT_RENTALS).values()}
    )
    rides = facts.select_rides(rentals_after, target_years)
    hot_keys = facts.find_hot_foreign_keys(rides)
    rebuilt_facts = facts.with_riders(
        preview,
        facts.with_ride_dimension_keys(preview, rides, settings.statuses, hot_keys),
        totals,
        hot_keys,
    )
    is_candidate = might_match(existing, affected_keys, "rental_id")
    old_facts = semi_join_batch(
        existing.where(is_candidate), affected_keys, "rental_id"
    )
    old_ids = old_facts.groupBy("rental_id").agg(F.max("fact_id").alias("fact_id"))
    rebuilt_facts = snapshot(
        facts.select_fact_columns(rebuilt_facts, FACT_RENTALS, start_run(store)).join(
            old_ids, "rental_id", "left"
        )
    )

    new_totals = totals.select(
        col("user_phone").alias("source_phone"),
        struct(*facts.RIDER_TOTALS).alias("_new"),
    )
    update_exprs = {
        name: expr(f"if(_new IS NULL, {name}, _new.{name})")
        for name in facts.RIDER_TOTALS
    }
    retained_facts = union_all(
        [
            existing.where(~is_candidate),
            existing.where(is_candidate).join(affected_keys, "rental_id", "left_anti"),
        ]
    )
    retained_facts = lookup(
        retained_facts, new_totals, ["source_phone"], hot=HotKeys(existing, "rental_id")
    ).withColumns(update_exprs)
    corrected_facts = union_all(
        [
            retained_facts,
            fill_missing_keys(
                rebuilt_facts, "fact_id", store.highest_key(FACT_RENTALS)
            ),
        ]
    )
    return store.stage(FACT_RENTALS, corrected_facts, files, partitions=target_years)


def add_late_users(warehouse: Store, user_changes: DataFrame) -> int:
    """Insert users missing from the dimension using their earliest non-delete change. Returns the number inserted."""
    earliest_changes = first_per_key(
        user_changes.where(~col("is_deleted")), ["user_phone"], CHANGE_ORDER
    )
    load = stage_users(
        warehouse, earliest_changes.withColumnRenamed("change_id", "first_change_id")
    )
    warehouse.publish(load)
    return load.rows


def repair_user_keys(warehouse: Store) -> None:
    """Backfill the user key on facts that were loaded before their user was in the dimension."""
    unresolved = (
        warehouse.read_with_files(FACT_RENTALS)
        .where(col("user_id").isNull())
        .select("source_phone", FILE_COLUMN)
    )
    users = warehouse.read(DIM_USERS).select(
        col("user_phone").alias("source_phone"), "user_id"
    )
    with scratch_scope(warehouse.spark):
        matched_users, file_uris = snapshot_with_metric(
            unresolved.distinct().join(users, "source_phone"), collect_set(FILE_COLUMN)
        )
        if files := uris_to_paths(file_uris):
            existing = warehouse.read_files(FACT_RENTALS, files)
            null_key_facts = existing.where(col("user_id").isNull()).drop("user_id")
            backfilled = lookup(
                null_key_facts,
                matched_users.drop(FILE_COLUMN).distinct(),
                ["source_phone"],
                hot=HotKeys(null_key_facts, "fact_id"),
            )
            corrected_facts = union_all(
                [existing.where(col("user_id").isNotNull()), backfilled]
            )
            warehouse.publish(
                warehouse.stage_rewrite(FACT_RENTALS, corrected_facts, files)
            )


def deduplicate_facts(warehouse: Store, fact_table: Table) -> int:
    """Keep only the latest fact for each source event, and return the number removed.

    ``MatchRule.EXACT`` reinserts open, orphaned and fractional-duration events on every load, which inflates reports.
    """
    source_id_column = SOURCE_ID_COLUMNS[fact_table]
    existing = warehouse.read(fact_table)
    fact_counts = existing.groupBy(source_id_column).agg(
        count("*").alias("_facts"), F.max(fact_table.key).alias("_latest")
    )
    superseded = existing.join(fact_counts.where("_facts > 1"), source_id_column).where(
        col(fact_table.key) < col("_latest")
    )
    with scratch_scope(warehouse.spark):
        return cascade_delete(
            warehouse,
            [fact_table],
            {fact_table: snapshot(superseded.select(fact_table.key))},
        )[fact_table].count
