"""Queries for table creation and operational data ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    FEEDBACKS,
    MAINTENANCE,
    OPERATIONAL_TABLES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.plans import quarantine
from spokehouse.plans.change_logs import merge_rental_changes, rentals_with_last_change
from spokehouse.plans.ingest import ACCEPTED, ingest_in_passes, ingest_uploads
from spokehouse.plans.inventory import ALL_TABLES, create_schemas, row_counts
from spokehouse.plans.source_snapshot import control_totals, import_source
from spokehouse.queries.common import (
    read_warehouse_inputs,
    create_empty_store,
    read,
    create_store_from_exports,
    create_upload_folder,
)
from spokehouse.session import map_concurrently
from spokehouse.sources.csv_files import read_csv, write_csv
from spokehouse.sources.operational import ParquetSource
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.store import Store

# Child tables come before their parents in this order, so ingestion needs multiple passes.
CHILD_FIRST_TABLES = (
    BIKES,
    MAINTENANCE,
    PAYMENTS,
    RENTALS,
    BIKE_TYPES,
    STATIONS,
    USERS,
)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, populate the operational ones and rerun setup; return created flags and row counts per run.

    Setup runs on every deployment, so it must be idempotent and preserve existing tables and rows.
    """
    location = new_scratch_path(spark, "store")

    def run_setup(run_no: int) -> DataFrame:
        was_created = col("table_name").isin(
            [table.name for table in create_schemas(spark, location)]
        )
        counts = row_counts(Store(spark, location), ALL_TABLES)
        return counts.select(
            lit(run_no).alias("run_no"),
            "table_name",
            was_created.alias("created"),
            "row_count",
        )

    first_run = run_setup(1)
    store = Store(spark, location)
    source = ParquetSource(spark, data_dir)
    map_concurrently(
        spark,
        OPERATIONAL_TABLES,
        lambda table: store.append(table, source.read(table), checked=False),
    )
    return first_run.unionByName(run_setup(2))


def ingest_bike_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bike type uploads and return the table. Rate changes for existing types are ignored."""
    return _ingest_and_read(spark, data_dir, BIKE_TYPES)


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station uploads and return the table. Files with a duplicate location are rejected."""
    return _ingest_and_read(spark, data_dir, STATIONS)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest user uploads and return the table. Files with a duplicate email are rejected."""
    return _ingest_and_read(spark, data_dir, USERS)


def ingest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bike uploads and return the table. Files with a new bike of an unknown type are rejected."""
    return _ingest_and_read(spark, data_dir, BIKES)


def ingest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rental uploads and return the table. New rows must reference an existing user, bike and station."""
    return _ingest_and_read(spark, data_dir, RENTALS)


def ingest_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest maintenance uploads and return the table. New rows must reference an existing bike and station."""
    return _ingest_and_read(spark, data_dir, MAINTENANCE)


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment uploads and return the table. New rows must reference an existing rental."""
    return _ingest_and_read(spark, data_dir, PAYMENTS)


def ingest_feedbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feedback uploads and return the table. New rows need an existing rental and user, and a valid rating."""
    return _ingest_and_read(spark, data_dir, FEEDBACKS)


def ingest_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads in a single pass, parent tables first, and return each file's outcome.

    The log tells data producers which files to fix and resubmit.
    """
    store = create_store_from_exports(spark, data_dir, *OPERATIONAL_TABLES)
    log = ingest_uploads(
        store, create_upload_folder(spark, data_dir, *OPERATIONAL_TABLES)
    )
    return log.select("file_name", "table_name", "records", "outcome", "rows_added")


def upload_retry_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads with retries, child tables first, and return the pass that accepted each file, if any.

    Shows how many retries are needed when folders are not loaded in foreign key dependency order.
    """
    store = create_store_from_exports(spark, data_dir, *CHILD_FIRST_TABLES)
    log = ingest_in_passes(
        store,
        create_upload_folder(spark, data_dir, *CHILD_FIRST_TABLES),
        CHILD_FIRST_TABLES,
    )
    accepted_pass = F.min(when(col("outcome") == ACCEPTED, col("pass_no")))
    return log.groupBy("file_name").agg(
        accepted_pass.alias("accepted_pass"), F.sum("rows_added").alias("rows_added")
    )


def source_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts per column of the source snapshot after a second import overwrites the first.

    Reconcile these control totals against the source to verify that no rows were dropped or duplicated.
    """
    source = ParquetSource(spark, data_dir)
    staging = create_empty_store(spark)
    import_source(source, staging)
    return control_totals(import_source(source, staging))


def csv_multiline_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feedback to CSV and read it back.

    The round trip must preserve line breaks, quotes, nulls and empty strings in comments.
    """
    folder = new_scratch_path(spark, "csv")
    write_csv(*read(spark, data_dir, FEEDBACKS), FEEDBACKS, folder)
    return read_csv(spark, FEEDBACKS, folder)


def rentals_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rental change log and return each rental with its last applied change.

    This brings an export up to date without re-exporting.
    """
    store = create_store_from_exports(spark, data_dir, RENTALS)
    merge_rental_changes(store, *read(spark, data_dir, RENTAL_CHANGES))
    return rentals_with_last_change(store).drop("recorded_at")


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return initially quarantined orphan rows, with the reason and whether late-arriving users or bikes released them.

    Tables are exported at different times, so a row can arrive before its parent and must not be dropped.
    """
    store = create_empty_store(spark)
    join_keys = ["table_name", "row_key"]
    quarantine.load_or_quarantine(
        store, read_warehouse_inputs(spark, data_dir, *OPERATIONAL_TABLES)
    )
    initially_quarantined = quarantine.list_quarantined_rows(store)
    for table, change_log in ((USERS, USER_CHANGES), (BIKES, BIKE_CHANGES)):
        quarantine.add_late_parents(store, table, *read(spark, data_dir, change_log))
    quarantine.release_quarantined(store)
    still_quarantined = quarantine.list_quarantined_rows(store).select(
        *join_keys, lit(False).alias("released")
    )
    return initially_quarantined.join(still_quarantined, join_keys, "left").fillna(
        {"released": True}
    )


def _ingest_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = create_store_from_exports(spark, data_dir, table, *table.parents)
    ingest_uploads(store, create_upload_folder(spark, data_dir, table), [table])
    return store.read(table).drop("recorded_at")
