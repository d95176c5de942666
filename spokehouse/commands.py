"""CLI command handlers. Each takes the parsed arguments and returns its result as a DataFrame."""

from __future__ import annotations

import json
from argparse import Namespace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokehouse.analytics.reports import (
    maintenance_report,
    rental_report,
    takings_report,
)
from spokehouse.errors import MissingTable
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    OPERATIONAL_TABLES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    FACT_RENTALS,
    FACTS,
    OPTIONAL_FACTS,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.cascade import cascade_delete
from spokehouse.plans import dimension_changes, fact_corrections
from spokehouse.plans.end_to_end import load_and_report
from spokehouse.plans.ingest import UPLOAD_LOG, ingest_files, ingest_uploads
from spokehouse.plans.inventory import ALL_TABLES, create_schemas, row_counts
from spokehouse.plans.payment_facts import load_payment_facts
from spokehouse.plans.quarantine import (
    list_quarantined_rows,
    load_or_quarantine,
    release_quarantined,
)
from spokehouse.plans.refresh import refresh_warehouse
from spokehouse.plans.source_snapshot import control_totals, import_source
from spokehouse.plans.star import LoadSettings
from spokehouse.plans.warehouse_changes import apply_change_logs
from spokehouse.queries.catalog import all_queries
from spokehouse.sources.csv_files import write_csv
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.operational import JdbcDatabase, ParquetSource, Source
from spokehouse.sources.store import Store
from spokehouse.streaming.feeds import read_parquet_stream
from spokehouse.streaming.live_state import track_fleet_status, track_open_rentals
from spokehouse.streaming.payments import track_underpaid_rides
from spokehouse.streaming.totals import track_rider_totals, track_station_hours
from spokehouse.streaming.uploads import ingest_continuously
from spokehouse.streaming.warehouse import feed_ride_facts, feed_user_dimension

TABLES = {table.name: table for table in (*ALL_TABLES, *OPTIONAL_FACTS)}
WATCHABLE = [table.name for table in OPERATIONAL_TABLES if not table.unique_columns]
REPORTS = {
    "rentals": rental_report,
    "maintenance": maintenance_report,
    "takings": takings_report,
}
MERGES = ("rentals", "bikes", "users", "all")

# Streaming job name -> (start function, stored tables that provide the initial state, streaming source tables).
STREAMS = {
    "users": (feed_user_dimension, (), (USER_CHANGES,)),
    "rides": (feed_ride_facts, (), (RENTALS,)),
    "rider-totals": (track_rider_totals, (), (RENTALS,)),
    "station-hours": (track_station_hours, (), (RENTALS,)),
    "underpaid-rides": (track_underpaid_rides, (), (RENTALS, PAYMENTS)),
    "open-rentals": (track_open_rentals, (RENTALS,), (RENTAL_CHANGES,)),
    "fleet-status": (track_fleet_status, (BIKES,), (BIKE_CHANGES,)),
}


def create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing operational and warehouse tables."""
    create_schemas(spark, args.store)
    return row_counts(Store(spark, args.store), ALL_TABLES)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load uploaded CSV files into the operational tables and report each file's status."""
    if args.files:
        return ingest_files(Store(spark, args.store), dict(args.files), args.uploads)
    tables = (
        [TABLES[name] for name in args.tables] if args.tables else OPERATIONAL_TABLES
    )
    return ingest_uploads(Store(spark, args.store), args.uploads, tables)


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load exports, quarantine orphan rows, release those whose parent rows now exist, and count the rest."""
    store = Store(spark, args.store)
    if args.exports:
        load_or_quarantine(
            store,
            {
                table: ParquetSource(spark, args.exports).read(table)
                for table in OPERATIONAL_TABLES
            },
        )
    release_quarantined(store)
    return list_quarantined_rows(store).groupBy("table_name", "reason").count()


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the operational tables into the store's source snapshot and report its control totals."""
    store = Store(spark, args.store)
    return control_totals(import_source(_resolve_source(args, store), store))


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the dimension and fact tables, or resume an interrupted refresh."""
    store = Store(spark, args.store)
    return refresh_warehouse(
        _resolve_source(args, store), store, _build_load_settings(args)
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline: create, ingest, refresh and report."""
    return load_and_report(spark, args.uploads, args.store, args.year).orderBy(
        "quarter", "station_name"
    )


def payments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new payments into the payment fact table used by the takings report."""
    store = Store(spark, args.store)
    load_payment_facts(
        store,
        *map(_resolve_source(args, store).read, (PAYMENTS, RENTALS)),
        args.weekend,
    )
    return _store_row_counts(store)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the selected years of the rental fact table, leaving other years unchanged."""
    store = Store(spark, args.store)
    fact_corrections.rebuild_years(
        store, _resolve_source(args, store).read(RENTALS), _build_load_settings(args)
    )
    return store.read(FACT_RENTALS).groupBy("start_year").count()


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply an exported change log to its downstream tables, or all three logs to the whole warehouse."""
    store = Store(spark, args.store)
    change_logs = ParquetSource(spark, args.exports)
    if args.target == "all":
        apply_change_logs(
            store,
            *map(change_logs.read, (USER_CHANGES, BIKE_CHANGES, RENTAL_CHANGES)),
            _build_load_settings(args),
        )
    elif args.target == "rentals":
        fact_corrections.apply_rental_changes(
            store, change_logs.read(RENTAL_CHANGES), _build_load_settings(args)
        )
    elif args.target == "bikes":
        for changes in (
            dimension_changes.as_initial_changes(store.read(BIKES)),
            change_logs.read(BIKE_CHANGES),
        ):
            dimension_changes.merge_current_bikes(store, changes)
            dimension_changes.merge_bike_history(store, changes)
    else:
        dimension_changes.rebuild_user_history(
            store, store.read(USERS), change_logs.read(USER_CHANGES)
        )
        fact_corrections.add_late_users(store, change_logs.read(USER_CHANGES))
        fact_corrections.repair_user_keys(store)
    return _store_row_counts(store)


def dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove duplicate fact rows created by repeated refreshes under the exact match rule."""
    store = Store(spark, args.store)
    removed_counts = {
        fact: fact_corrections.deduplicate_facts(store, fact) for fact in FACTS
    }
    return _removal_log(spark, removed_counts)


def delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete rows matching a condition and cascade to all rows that reference them."""
    store = Store(spark, args.store)
    tables = dict.fromkeys([TABLES[args.table], *filter(store.exists, TABLES.values())])
    deleted_keys = cascade_delete(store, tables, {TABLES[args.table]: expr(args.where)})
    return _removal_log(
        spark, {table: keys.count for table, keys in deleted_keys.items()}
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files and list its folders that the store no longer references."""
    store = Store(spark, args.store)
    table = _get_stored_table(store, args.table)
    store.compact(table)
    return create_small_df(
        spark, zip(store.retired_folders(table)), "retired_folder string"
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over incoming Parquet files, resuming from its last checkpoint."""
    store = Store(spark, args.store)
    start_query, seed_tables, source_tables = STREAMS[args.job]
    if start_query is feed_ride_facts:
        start_query = partial(start_query, settings=_build_load_settings(args))
    input_streams = (
        read_parquet_stream(spark, f"{args.feeds}/{table.name}", table)
        for table in source_tables
    )
    start_query(
        store, *map(store.read, seed_tables), *input_streams, every=args.every
    ).awaitTermination()
    return _store_row_counts(store)


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a table's CSV files exactly once as they arrive and report each file's status."""
    store = Store(spark, args.store)
    ingest_continuously(
        store, args.uploads, TABLES[args.table], args.every
    ).awaitTermination()
    return store.read(UPLOAD_LOG).where(col("table_name") == args.table)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a loaded warehouse by quarter and station."""
    report_df = REPORTS[args.subject](
        Store(spark, args.store), args.year, args.quarters, args.stations
    )
    return report_df.orderBy("quarter", "station_name")


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the store's tables."""
    Store(spark, args.store).create_views()
    return spark.sql(args.statement)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export tables to a new folder or a database, for reporting tools that cannot read the store."""
    store = Store(spark, args.store)
    tables = (
        [_get_stored_table(store, name) for name in args.tables]
        if args.tables
        else WAREHOUSE_TABLES
    )
    for table in tables:
        if args.csv:
            write_csv(store.read(table), table, f"{args.csv}/{table.name}")
        else:
            target = (
                _database_from_config(spark, args.jdbc)
                if args.jdbc
                else ParquetSource(spark, args.parquet)
            )
            target.write(table, store.read(table))
    return row_counts(store, tables)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of Parquet exports."""
    return all_queries()[args.name](spark, args.exports)


def _resolve_source(args: Namespace, store: Store) -> Source:
    if args.jdbc:
        return _database_from_config(store.spark, args.jdbc)
    return (
        ParquetSource(store.spark, args.exports, args.immutable)
        if args.exports
        else store
    )


def _database_from_config(spark: SparkSession, config_path: Path) -> JdbcDatabase:
    return JdbcDatabase(spark, **json.loads(config_path.read_text(encoding="utf-8")))


def _get_stored_table(store: Store, name: str) -> Table:
    for table in store.tables():
        if table.name == name:
            return table
    raise MissingTable(name, store.location)


def _build_load_settings(args: Namespace) -> LoadSettings:
    return LoadSettings(
        args.years,
        args.statuses,
        args.load_date,
        args.weekend,
        args.match_rule,
        strict=args.strict,
    )


def _store_row_counts(store: Store) -> DataFrame:
    return row_counts(store, store.tables())


def _removal_log(spark: SparkSession, removed_counts: dict[Table, int]) -> DataFrame:
    rows = ((table.name, count) for table, count in removed_counts.items())
    return create_small_df(spark, rows, "table_name string, rows_removed bigint")
