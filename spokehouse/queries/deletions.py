"""Cascading deletes on the operational tables and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.errors import LoadRefused
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    FEEDBACKS,
    MAINTENANCE,
    PAYMENTS,
    RENTALS,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_STATIONS,
    DIM_TIME,
    WAREHOUSE_TABLES,
)
from spokehouse.operators.cascade import cascade_delete
from spokehouse.operators.dedupe import latest_changes
from spokehouse.plans.inventory import row_counts
from spokehouse.plans.refresh import SOURCE_TABLES, refresh_warehouse
from spokehouse.plans.star import LoadSettings
from spokehouse.queries.common import LOAD_DATE, read, create_store_from_exports
from spokehouse.sources.frames import union_all
from spokehouse.sources.store import Store

RETIRED_TYPE = "Trail Hardtail"
CLOSED_STATION = "Velmorra Central Quay"
RETENTION_START_DATE = date(2024, 4, 1)


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete users whose latest change is a delete, and return the table and key of each deleted row.

    The result is an audit trail showing that their rentals, payments and feedback were also deleted.
    """
    tables = (USERS, RENTALS, PAYMENTS, FEEDBACKS)
    users_to_delete = latest_changes(
        *read(spark, data_dir, USER_CHANGES), USERS.key
    ).where("is_deleted")
    deleted_keys = cascade_delete(
        create_store_from_exports(spark, data_dir, *tables),
        tables,
        {USERS: users_to_delete},
    )
    return union_all(
        keys.rows.select(
            lit(table.name).alias("table_name"),
            col(table.key).cast("string").alias("row_key"),
        )
        for table, keys in deleted_keys.items()
    )


def cascade_delete_bike_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a bike type, cascading to its bikes and their maintenance jobs, rentals, payments and feedback.

    Returns each table's row counts before and after, and the number of rows deleted.
    """
    tables = (BIKE_TYPES, BIKES, RENTALS, MAINTENANCE, PAYMENTS, FEEDBACKS)
    predicates = {BIKE_TYPES: col("bike_type") == RETIRED_TYPE}
    return _delete_and_count(
        create_store_from_exports(spark, data_dir, *tables), tables, predicates
    )


def cascade_delete_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then delete a bike type, a station and expired dates, cascading to dependent facts.

    Returns each table's row counts before and after, and the number of rows deleted. Remaining rows keep their keys.
    """
    store = create_store_from_exports(spark, data_dir, *SOURCE_TABLES)
    with suppress(LoadRefused):
        refresh_warehouse(store, store, LoadSettings(load_date=LOAD_DATE))
    predicates = {
        DIM_BIKE_TYPES: col("bike_type") == RETIRED_TYPE,
        DIM_STATIONS: col("station_name") == CLOSED_STATION,
        DIM_TIME: col("date") < lit(RETENTION_START_DATE),
    }
    return _delete_and_count(store, WAREHOUSE_TABLES, predicates)


def _delete_and_count(
    store: Store, tables: Sequence[Table], predicates: Mapping[Table, Column]
) -> DataFrame:
    before = row_counts(store, tables).withColumnRenamed("row_count", "rows_before")
    deleted_counts = {
        table: keys.count
        for table, keys in cascade_delete(store, tables, predicates).items()
    }
    after = row_counts(store, tables, rows_removed=deleted_counts).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before.join(after, "table_name")
