"""Intermediate load stages, for inspecting a load's input before it runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokehouse.functions.durations import ride_seconds
from spokehouse.model.operational import (
    BIKES,
    MAINTENANCE,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.model.warehouse import FACT_MAINTENANCE
from spokehouse.operators.keys import with_dense_keys
from spokehouse.operators.merge import stage_insert_if_absent
from spokehouse.plans.facts import (
    BIKE_TOTALS,
    RIDER_TOTALS,
    with_job_keys_and_totals,
    build_rental_facts,
)
from spokehouse.queries.common import (
    build_star_schema,
    read,
    create_store_from_exports,
    create_upload_folder,
)
from spokehouse.sources.uploads import read_uploads


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the uploaded rental files, parsed by position into their declared types."""
    return _read_valid_records(spark, data_dir, RENTALS)


def csv_scan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the uploaded user files, parsing dates in month-first or ISO format."""
    return _read_valid_records(spark, data_dir, USERS)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals after an insert-only load of their change log.

    Existing rows are left unchanged, and the earliest non-delete change is inserted for each new ID.
    """
    store = create_store_from_exports(spark, data_dir, RENTALS)
    [changes_df] = read(spark, data_dir, RENTAL_CHANGES)
    incoming_df = changes_df.where(~col("is_deleted")).withColumnRenamed(
        "changed_at", "recorded_at"
    )
    store.publish(
        stage_insert_if_absent(store, RENTALS, incoming_df, order=["change_id"])
    )
    return store.read(RENTALS)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rental ID a consecutive surrogate key, starting at 1.

    Keys are deterministic across clusters and are generated without sending all rows to a single task.
    """
    [rentals_df] = read(spark, data_dir, RENTALS)
    return with_dense_keys(
        rentals_df.select("rental_id"),
        rentals_df.count(),
        "fact_id",
        ["rental_id"],
        after=0,
    )


def staged_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals before the year and status filters, with durations and lifetime totals per phone number."""
    warehouse = build_star_schema(spark, data_dir, BIKES, STATIONS)
    return build_rental_facts(
        warehouse, *read(spark, data_dir, RENTALS), years=None, statuses=None
    ).select(
        "rental_id",
        col("source_phone").alias("user_phone"),
        *_matched_dimension_columns(),
        "date",
        ride_seconds().alias("duration_seconds"),
        "duration_minutes",
        *RIDER_TOTALS,
    )


def staged_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all maintenance jobs before the year filter, with durations and lifetime totals per bike."""
    jobs_df = with_job_keys_and_totals(
        build_star_schema(spark, data_dir, BIKES, STATIONS),
        *read(spark, data_dir, MAINTENANCE),
        years=None,
    )
    total_columns = (
        col(name).cast(FACT_MAINTENANCE[name].type) for name in BIKE_TOTALS
    )
    return jobs_df.select(
        "maintenance_id",
        *_matched_dimension_columns(),
        "date",
        "duration_days",
        *total_columns,
    )


def _read_valid_records(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    uploads = read_uploads(spark, create_upload_folder(spark, data_dir, table), table)
    return uploads.records.where(col("problem").isNull()).drop(
        "problem", "file_is_sound"
    )


def _matched_dimension_columns() -> list[Column]:
    """Return the bike and station natural key columns, each null where the surrogate key lookup found no match."""
    key_columns = {"bike_serial_number": "bike_id", "station_name": "station_id"}
    return [
        when(col(key).isNotNull(), col(name)).alias(name)
        for name, key in key_columns.items()
    ]
