"""Shared dates, input readers and temporary store helpers for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.model.operational import (
    BIKES,
    PAYMENTS,
    RENTALS,
    STATIONS,
    UPLOAD_LINES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.plans.payment_facts import load_payment_facts
from spokehouse.plans.star import LoadSettings, load_star_schema
from spokehouse.sources.operational import ParquetSource
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.store import Store
from spokehouse.sources.uploads import unpack_uploads

# Date of the previous load, which included only events recorded before it.
PREVIOUS_LOAD_DATE = date(2024, 7, 1)
# Last date covered by the exports, and the date they are loaded.
REPORT_DATE = date(2025, 3, 31)
LOAD_DATE = date(2025, 4, 1)

# Individual fact loads accept unknown bike types. Only the full refresh rejects them.
ALLOW_UNKNOWN_TYPES_SETTINGS = LoadSettings(
    load_date=LOAD_DATE, allow_unknown_types=True
)


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the exported tables in the given order."""
    return [ParquetSource(spark, data_dir).read(table) for table in tables]


def read_warehouse_inputs(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the exports into the table-to-DataFrame mapping that ``load_star_schema`` expects."""
    return dict(zip(tables, read(spark, data_dir, *tables), strict=True))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_from_exports(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a store seeded with the exports, which are referenced in place and never modified."""
    store = create_empty_store(spark)
    store.adopt({table: ParquetSource(spark, data_dir).path(table) for table in tables})
    return store


def build_star_schema(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a warehouse and load the dimensions and facts derived from the given source tables."""
    warehouse = create_empty_store(spark)
    load_star_schema(
        warehouse,
        read_warehouse_inputs(spark, data_dir, *tables),
        ALLOW_UNKNOWN_TYPES_SETTINGS,
    )
    return warehouse


def build_payments_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """Create a warehouse and load the dimensions and the payment fact table."""
    warehouse = build_star_schema(spark, data_dir, USERS, BIKES, STATIONS)
    load_payment_facts(warehouse, *read(spark, data_dir, PAYMENTS, RENTALS))
    return warehouse


def create_upload_folder(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Unpack the tables' archived uploads as CSV files into a new folder and return its path."""
    folder = new_scratch_path(spark, "uploads")
    unpack_uploads(ParquetSource(spark, data_dir).read(UPLOAD_LINES), folder, tables)
    return folder
