"""Fact load and full refresh queries. Facts are returned with surrogate keys resolved to natural keys."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, year

from spokehouse.analytics.reports import rental_report, restated_report
from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    MAINTENANCE,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_TIME,
    DIM_USERS,
    DIMENSIONS,
    FACT_MAINTENANCE,
    FACT_PAYMENTS,
    FACT_RENTALS,
    FACTS,
    REPORT_YEAR,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.plans import fact_corrections
from spokehouse.plans.dimensions import read_with_natural_keys, with_attributes
from spokehouse.plans.end_to_end import load_and_report
from spokehouse.plans.facts import BIKE_TOTALS, RIDER_TOTALS, MatchRule
from spokehouse.plans.inventory import key_integrity_stats
from spokehouse.plans.refresh import (
    REFRESH_LOG,
    SOURCE_TABLES,
    refresh_warehouse,
    resume_refresh,
)
from spokehouse.plans.star import LoadSettings, load_star_schema
from spokehouse.plans.warehouse_changes import apply_change_logs
from spokehouse.queries.common import (
    ALLOW_UNKNOWN_TYPES_SETTINGS,
    PREVIOUS_LOAD_DATE,
    LOAD_DATE,
    read_warehouse_inputs,
    build_payments_warehouse,
    build_star_schema,
    create_empty_store,
    read,
    create_store_from_exports,
    create_upload_folder,
)
from spokehouse.sources.frames import union_all
from spokehouse.sources.operational import ParquetSource
from spokehouse.sources.store import Store

RENTAL_INPUTS = (RENTALS, USERS, BIKES, STATIONS)
MAINTENANCE_INPUTS = (MAINTENANCE, BIKES, STATIONS)
NATURAL_KEYS = ("user_phone", "bike_serial_number", "station_name", "date")
RENTAL_COLUMNS = (*NATURAL_KEYS, "duration_minutes", *RIDER_TOTALS)
MAINTENANCE_COLUMNS = (
    "bike_serial_number",
    "station_name",
    "date",
    "duration_days",
    *BIKE_TOTALS,
)

# Date of the initial load that precedes the backfill.
PRE_BACKFILL_LOAD_DATE = date(2024, 1, 15)


def fact_rentals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental facts after a single load.

    Covers the report year's rentals of available bikes, with duration in minutes and the rider's lifetime totals.
    """
    warehouse = build_star_schema(spark, data_dir, *RENTAL_INPUTS)
    return read_with_natural_keys(warehouse, FACT_RENTALS).select(
        "fact_id", *RENTAL_COLUMNS
    )


def fact_maintenance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance facts after a single load.

    Covers the report year's maintenance jobs, with duration in days and the bike's lifetime totals.
    """
    warehouse = build_star_schema(spark, data_dir, *MAINTENANCE_INPUTS)
    return read_with_natural_keys(warehouse, FACT_MAINTENANCE).select(
        "fact_id", *MAINTENANCE_COLUMNS
    )


def fact_rentals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental facts after an initial and an incremental load using ``MatchRule.EXACT``.

    This rule fails to match open, orphaned or fractional-duration rentals, so the incremental load duplicates them.
    """
    warehouse = _run_incremental_loads(
        spark, data_dir, RENTAL_INPUTS, [PREVIOUS_LOAD_DATE, None], MatchRule.EXACT
    )
    return read_with_natural_keys(warehouse, FACT_RENTALS).select(
        "fact_id", *RENTAL_COLUMNS, "load_run"
    )


def fact_maintenance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance facts after an initial and an incremental load using ``MatchRule.EXACT``.

    This rule duplicates open and orphaned jobs, and drops a new job with the same match key as an existing one.
    """
    warehouse = _run_incremental_loads(
        spark, data_dir, MAINTENANCE_INPUTS, [PREVIOUS_LOAD_DATE, None], MatchRule.EXACT
    )
    return read_with_natural_keys(warehouse, FACT_MAINTENANCE).select(
        "fact_id", *MAINTENANCE_COLUMNS, "load_run"
    )


def facts_rerun_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental and maintenance facts after an initial and two incremental loads using ``MatchRule.STORED``.

    The second incremental load inserts nothing: the load is idempotent, so a scheduler can safely rerun it.
    """
    days = [PREVIOUS_LOAD_DATE, None, None]
    warehouse = _run_incremental_loads(
        spark, data_dir, (*RENTAL_INPUTS, MAINTENANCE), days, MatchRule.STORED
    )
    return _union_facts(warehouse).select(
        "fact_table", *NATURAL_KEYS, "duration", "load_run"
    )


def facts_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental and maintenance facts loaded against a date dimension last updated at the previous load.

    A missing date does not fail the load: maintenance jobs on that date are dropped, and rentals get a null date key.
    """
    warehouse = create_empty_store(spark)
    inputs = read_warehouse_inputs(spark, data_dir, *RENTAL_INPUTS, MAINTENANCE)
    load_star_schema(
        warehouse,
        inputs,
        replace(ALLOW_UNKNOWN_TYPES_SETTINGS, recorded_before=PREVIOUS_LOAD_DATE),
        DIMENSIONS,
    )
    load_star_schema(warehouse, inputs, ALLOW_UNKNOWN_TYPES_SETTINGS, FACTS)
    return _union_facts(warehouse).select(
        "fact_table", *NATURAL_KEYS, "duration", "lifetime_count"
    )


def fact_rentals_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load matched on source ID, so no rental fact is duplicated or dropped."""
    warehouse = _run_incremental_loads(
        spark, data_dir, RENTAL_INPUTS, [PREVIOUS_LOAD_DATE, None], MatchRule.SOURCE_ID
    )
    return read_with_natural_keys(warehouse, FACT_RENTALS).select(
        "rental_id", *RENTAL_COLUMNS, "load_run"
    )


def fact_rentals_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads using ``MatchRule.EXACT``, then deduplicate and return the rental facts."""
    warehouse = _run_incremental_loads(
        spark, data_dir, RENTAL_INPUTS, [PREVIOUS_LOAD_DATE, None], MatchRule.EXACT
    )
    fact_corrections.deduplicate_facts(warehouse, FACT_RENTALS)
    return read_with_natural_keys(warehouse, FACT_RENTALS).select(
        "rental_id", *RENTAL_COLUMNS, "load_run"
    )


def fact_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment facts after a single load, each with the user, bike and station of its rental."""
    return read_with_natural_keys(
        build_payments_warehouse(spark, data_dir), FACT_PAYMENTS
    ).select("payment_id", "rental_id", *NATURAL_KEYS, "amount", "payment_method")


def fact_rentals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rental change log and return the rental facts, keyed by source ID.

    Closed, corrected and cancelled rentals update the facts and rider totals without a full rebuild.
    """
    store = create_store_from_exports(spark, data_dir, RENTALS)
    load_star_schema(
        store,
        read_warehouse_inputs(spark, data_dir, *RENTAL_INPUTS),
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    fact_corrections.apply_rental_changes(
        store, *read(spark, data_dir, RENTAL_CHANGES), ALLOW_UNKNOWN_TYPES_SETTINGS
    )
    return read_with_natural_keys(store, FACT_RENTALS).select(
        "rental_id", *RENTAL_COLUMNS
    )


def fact_rentals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all years, backfill from the report year on, and return monthly fact counts and minutes.

    Backfilled years pick up late-arriving rentals, while closed years stay unchanged.
    """
    warehouse = create_empty_store(spark)
    initial_settings = replace(
        ALLOW_UNKNOWN_TYPES_SETTINGS, years=None, recorded_before=PRE_BACKFILL_LOAD_DATE
    )
    load_star_schema(
        warehouse,
        read_warehouse_inputs(spark, data_dir, RENTALS, BIKES),
        initial_settings,
    )

    [rentals] = read(spark, data_dir, RENTALS)
    max_year = rentals.agg(year(F.max("start_time"))).first()[0] or REPORT_YEAR
    fact_corrections.rebuild_years(
        warehouse,
        rentals,
        replace(ALLOW_UNKNOWN_TYPES_SETTINGS, years=range(REPORT_YEAR, max_year + 1)),
    )

    minutes = col("duration_minutes")
    return (
        with_attributes(
            warehouse.read(FACT_RENTALS), warehouse, DIM_TIME, "year", "month"
        )
        .groupBy("year", "month")
        .agg(
            count("*").alias("facts"),
            count_if(minutes.isNull()).alias("open_facts"),
            F.sum(minutes).alias("minutes"),
        )
    )


def fact_late_user_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts loaded with a null user key, flagging those repaired by late-arriving users from the change log.

    A rental can arrive before its user; it is excluded from rider counts until its key is repaired.
    """
    warehouse = build_star_schema(spark, data_dir, RENTALS, USERS, BIKES)
    orphan_ids = (
        warehouse.read(FACT_RENTALS).where(col("user_id").isNull()).select("fact_id")
    )
    fact_corrections.add_late_users(warehouse, *read(spark, data_dir, USER_CHANGES))
    fact_corrections.repair_user_keys(warehouse)

    all_facts = warehouse.read(FACT_RENTALS)
    affected_facts = all_facts.join(orphan_ids, "fact_id", "left_semi")
    repaired = affected_facts.where("user_id IS NOT NULL")
    unmatched = affected_facts.where("user_id IS NULL")
    enriched = with_attributes(
        repaired, warehouse, DIM_USERS, "user_name", hot=HotKeys(all_facts, "fact_id")
    )
    return union_all([enriched, unmatched]).select(
        "rental_id",
        col("source_phone").alias("user_phone"),
        col("user_id").isNotNull().alias("repaired"),
        "user_name",
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full refreshes for the previous and current load dates and return the refresh log.

    A run that fails validation logs zero counts. This is the scheduled job that feeds every report.
    """
    source = ParquetSource(spark, data_dir, immutable=True)
    warehouse = create_empty_store(spark)
    for cutoff in (PREVIOUS_LOAD_DATE, None):
        with suppress(LoadRefused):
            refresh_warehouse(
                source,
                warehouse,
                LoadSettings(load_date=cutoff or LOAD_DATE, recorded_before=cutoff),
            )
    return warehouse.read(REFRESH_LOG).drop("refusal")


def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh failure after the rental fact load, resume from the store, and check key integrity."""

    def fail_after_rental_fact(table: Table) -> None:
        if table is FACT_RENTALS:
            raise InterruptedError

    source = ParquetSource(spark, data_dir)
    warehouse = create_empty_store(spark)
    with suppress(InterruptedError, LoadRefused):
        refresh_warehouse(
            source,
            warehouse,
            LoadSettings(load_date=LOAD_DATE),
            on_stored=fail_after_rental_fact,
        )
    reopened_store = Store(spark, warehouse.location)
    resume_refresh(reopened_store)
    return key_integrity_stats(reopened_store, WAREHOUSE_TABLES)


def uploads_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest the CSV uploads, refresh the warehouse and return the rental report.

    The report is empty if the refresh fails validation.
    """
    tables = (*SOURCE_TABLES, PAYMENTS)
    location = create_store_from_exports(spark, data_dir, *tables).location
    try:
        return load_and_report(
            spark, create_upload_folder(spark, data_dir, *tables), location
        )
    except LoadRefused:
        return rental_report(Store(spark, location), REPORT_YEAR)


def changes_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three change logs and return the restated rental report alongside the original counts.

    Shows how corrections, closed accounts and bike status changes affect previously reported metrics.
    The result is empty if the refresh or the changes fail validation.
    """
    store = create_store_from_exports(spark, data_dir, *SOURCE_TABLES)
    settings = LoadSettings(load_date=LOAD_DATE)
    try:
        refresh_warehouse(store, store, settings)
        original_report = rental_report(store, REPORT_YEAR)
        apply_change_logs(
            store,
            *read(spark, data_dir, USER_CHANGES, BIKE_CHANGES, RENTAL_CHANGES),
            settings,
        )
    except LoadRefused:
        return restated_report(*[rental_report(store, REPORT_YEAR).limit(0)] * 2)
    return restated_report(original_report, rental_report(store, REPORT_YEAR))


def _union_facts(warehouse: Store) -> DataFrame:
    """Union the rental and maintenance facts, adding common ``duration`` and ``lifetime_count`` columns."""
    fact_dfs = (
        read_with_natural_keys(warehouse, fact).withColumn("fact_table", lit(fact.name))
        for fact in FACTS
    )
    return union_all(fact_dfs).withColumns(
        {
            "duration": coalesce("duration_minutes", "duration_days"),
            "lifetime_count": coalesce(RIDER_TOTALS[0], BIKE_TOTALS[0]),
        }
    )


def _run_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    days: Sequence[date | None],
    rule: MatchRule,
) -> Store:
    """Create a warehouse and run one load per cutoff date in ``days``, where None means no cutoff."""
    warehouse = create_empty_store(spark)
    inputs = read_warehouse_inputs(spark, data_dir, *tables)
    for cutoff in days:
        load_star_schema(
            warehouse,
            inputs,
            replace(
                ALLOW_UNKNOWN_TYPES_SETTINGS, match_rule=rule, recorded_before=cutoff
            ),
        )
    return warehouse
