"""Apply the user, bike and rental change logs (CDC) atomically to the operational and warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spokehouse.model.operational import BIKES, MAINTENANCE, RENTALS, USERS
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_USERS,
    FACT_MAINTENANCE,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.integrity import find_orphans, raise_on_violations
from spokehouse.operators.joins import (
    filter_missing_keys,
    filter_existing_keys,
    lookup,
    semi_join_batch,
    with_exists_flag,
)
from spokehouse.operators.merge import stage_upsert
from spokehouse.operators.sieve import might_match
from spokehouse.plans import dimensions
from spokehouse.plans.change_logs import (
    StagedMerge,
    applied_changes,
    filter_newer_changes,
    stage_changes,
    stage_merge,
)
from spokehouse.plans.fact_corrections import stage_corrected_facts
from spokehouse.plans.facts import BIKE_TOTALS, SERIAL_COLUMN, with_job_keys_and_totals
from spokehouse.plans.star import LoadSettings
from spokehouse.session import concurrently
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import capture, scratch_scope, snapshot
from spokehouse.sources.store import Load, Store

PHONE_COLUMN = "user_phone"


def apply_change_logs(
    store: Store,
    user_changes: DataFrame,
    bike_changes: DataFrame,
    rental_changes: DataFrame,
    settings: LoadSettings,
) -> None:
    """Apply the change logs to a refreshed store that contains both the operational and warehouse tables.

    The latest change per key upserts or deletes its row, and user deletes cascade to rentals. Dimension rows are
    overwritten and keep their surrogate keys (SCD Type 1), and both fact tables end up matching a full rebuild.
    Everything is published atomically, so the job is safe to interrupt or rerun. A bike with an unknown type fails
    the whole job.
    """
    store.create(RENTALS, MAINTENANCE, *WAREHOUSE_TABLES)
    run_concurrently = partial(concurrently, store.spark)
    with scratch_scope(store.spark):
        user_merge, bike_merge = run_concurrently(
            partial(stage_merge, store, *log)
            for log in ((USERS, user_changes), (BIKES, bike_changes))
        )
        orphan_bikes = find_orphans(
            bike_merge.surviving, store.read(DIM_BIKE_TYPES), "bike_type"
        )
        raise_on_violations({"bikes of an unknown type": orphan_bikes})

        dim_user_rows = dimensions.with_validity(
            user_merge.surviving, col("registration_date")
        )
        keyed_bikes = dimensions.with_surrogate_keys(
            bike_merge.surviving, store, DIM_BIKE_TYPES
        )
        dim_bike_rows = dimensions.with_validity(keyed_bikes, lit(settings.load_date))
        rental_merge, *loads = run_concurrently(
            [
                lambda: _stage_rentals(store, user_merge, rental_changes),
                lambda: _stage_overwrite(
                    store, DIM_USERS, user_merge, dim_user_rows, ["first_change_id"]
                ),
                lambda: _stage_overwrite(
                    store, DIM_BIKES, bike_merge, dim_bike_rows, ["start_date"]
                ),
            ]
        )
        loads.append(
            dimensions.stage_calendar(
                store,
                dimensions.event_start_dates(rental_merge.surviving),
                settings.weekend,
            )
        )
        loads += [
            load
            for merge in (user_merge, bike_merge, rental_merge)
            for load in (merge.merged, merge.applied)
        ]

        preview = store.preview(*loads)
        fact_loads = run_concurrently(
            [
                lambda: _stage_rental_facts(
                    store, preview, user_merge, bike_merge, rental_merge, settings
                ),
                lambda: _stage_maintenance_facts(store, preview, bike_merge),
            ]
        )
        store.publish(*loads, *fact_loads)


def _stage_overwrite(
    store: Store,
    dimension: Table,
    merge: StagedMerge,
    df: DataFrame,
    preserved_columns: list[str],
) -> Load:
    return stage_upsert(
        store,
        dimension,
        merge.changes,
        df,
        dimension.natural_key,
        keeping=preserved_columns,
    )


def _stage_rentals(
    store: Store, user_merge: StagedMerge, changes: DataFrame
) -> StagedMerge:
    """Merge the rental change log and cascade deletes from users whose latest change, in any run, is a delete."""
    preview = store.preview(user_merge.merged, user_merge.applied)
    existing_rentals = store.read(RENTALS)
    deleted_users = snapshot(
        filter_missing_keys(
            preview.read(applied_changes(USERS)).select(PHONE_COLUMN),
            preview.read(USERS),
            PHONE_COLUMN,
        )
    )
    newer_changes = filter_newer_changes(store, RENTALS, changes)
    flagged_changes = with_exists_flag(
        newer_changes,
        deleted_users,
        PHONE_COLUMN,
        "_closed",
        HotKeys(changes, "rental_id"),
    )
    logged_changes = snapshot(
        flagged_changes.withColumn("is_deleted", expr("is_deleted OR _closed")).drop(
            "_closed"
        )
    )
    candidates = existing_rentals.where(
        might_match(existing_rentals, deleted_users, PHONE_COLUMN)
    )
    cascade_deletes = filter_existing_keys(
        candidates, deleted_users, PHONE_COLUMN, HotKeys(existing_rentals, "rental_id")
    ).join(logged_changes, "rental_id", "left_anti")
    all_changes = union_all(
        [logged_changes, cascade_deletes.selectExpr("rental_id", "true AS is_deleted")]
    )
    return stage_changes(store, RENTALS, capture(all_changes, RENTALS))


def _stage_rental_facts(
    store: Store,
    preview: Store,
    user_merge: StagedMerge,
    bike_merge: StagedMerge,
    rental_merge: StagedMerge,
    settings: LoadSettings,
) -> Load:
    """Stage fact corrections for changed rentals, new users, and bikes that became or stopped being rentable."""

    def get_rentable_serials(store_version: Store) -> DataFrame:
        changed_bikes = semi_join_batch(
            store_version.read(DIM_BIKES), bike_merge.changes.rows, SERIAL_COLUMN
        )
        return changed_bikes.where(col("bike_status").isin(*settings.statuses)).select(
            SERIAL_COLUMN
        )

    reclassified_bikes = snapshot(
        get_rentable_serials(store)
        .union(get_rentable_serials(preview))
        .groupBy(SERIAL_COLUMN)
        .count()
        .where("count = 1")
    )
    new_users = snapshot(
        filter_missing_keys(
            user_merge.surviving.select(PHONE_COLUMN),
            store.read(DIM_USERS),
            PHONE_COLUMN,
        )
    )
    all_rentals = preview.read(RENTALS)
    rental_changes = rental_merge.changes.rows
    hot_keys = HotKeys(all_rentals, "rental_id", [SERIAL_COLUMN, PHONE_COLUMN])
    reclassified_bike_rentals = filter_existing_keys(
        all_rentals.where(might_match(all_rentals, reclassified_bikes, SERIAL_COLUMN)),
        reclassified_bikes,
        SERIAL_COLUMN,
        hot_keys,
    )
    new_user_rentals = filter_existing_keys(
        all_rentals.where(might_match(all_rentals, new_users, PHONE_COLUMN)),
        new_users,
        PHONE_COLUMN,
        hot_keys,
    )
    indirectly_affected = union_all(
        [
            reclassified_bike_rentals,
            lookup(
                new_user_rentals,
                reclassified_bikes.select(SERIAL_COLUMN),
                [SERIAL_COLUMN],
                "left_anti",
                hot_keys,
            ),
        ]
    )
    indirectly_affected = indirectly_affected.join(
        rental_changes, "rental_id", "left_anti"
    )
    rentals_after = snapshot(
        union_all(
            df.select(*RENTALS.upload_columns)
            for df in (rental_merge.surviving, indirectly_affected)
        )
    )
    existing_rentals = store.read(RENTALS, rental_merge.changes.partitions)
    rentals_before = semi_join_batch(
        existing_rentals.where(
            might_match(existing_rentals, rental_changes, "rental_id")
        ),
        rental_changes,
        "rental_id",
    )
    return stage_corrected_facts(
        store, preview, rentals_before, rentals_after, settings
    )


def _stage_maintenance_facts(
    store: Store, preview: Store, bike_merge: StagedMerge
) -> Load:
    """Stage corrections to the maintenance facts.

    Only new bikes affect these facts: their jobs no longer count towards the totals shared by all unknown bikes.
    """
    known_bikes = store.read(DIM_BIKES)
    jobs = store.read(MAINTENANCE)
    if filter_missing_keys(bike_merge.surviving, known_bikes, SERIAL_COLUMN).isEmpty():
        return Load(FACT_MAINTENANCE)
    orphan_jobs = snapshot(
        find_orphans(
            jobs, known_bikes, SERIAL_COLUMN, HotKeys(jobs, "maintenance_id")
        ).drop("job_description")
    )
    recomputed_jobs = with_job_keys_and_totals(preview, orphan_jobs, years=None).select(
        "maintenance_id", "bike_id", *BIKE_TOTALS
    )
    unmatched_facts = (
        store.read(FACT_MAINTENANCE)
        .where("bike_id IS NULL")
        .drop("bike_id", *BIKE_TOTALS)
    )
    corrected_facts = capture(
        unmatched_facts.join(recomputed_jobs, "maintenance_id"), FACT_MAINTENANCE
    )
    return stage_upsert(
        store, FACT_MAINTENANCE, corrected_facts, corrected_facts.rows, ["fact_id"]
    )
