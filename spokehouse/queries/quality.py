"""Data quality checks for uploads and stored rows, and warehouse load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.analytics import audits
from spokehouse.analytics.data_quality import (
    find_foreign_key_violations,
    find_record_errors,
    find_duplicate_keys,
    rule_scorecard,
)
from spokehouse.functions.rules import (
    MISSING,
    NOT_ALLOWED,
    OUT_OF_RANGE,
    TOO_LONG,
    UNREADABLE,
)
from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKES,
    FEEDBACKS,
    MAINTENANCE,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    UPLOAD_LINES,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.warehouse import DIM_BIKES, DIM_USERS, REPORT_YEAR
from spokehouse.plans.dimension_changes import BIKE_ATTRIBUTES, USER_ATTRIBUTES
from spokehouse.plans.change_logs import merge_rental_changes
from spokehouse.queries.common import (
    PREVIOUS_LOAD_DATE,
    read,
    create_store_from_exports,
)
from spokehouse.sources.frames import union_all
from spokehouse.sources.operational import ParquetSource
from spokehouse.sources.uploads import MALFORMED


def check_csv_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed upload lines and fields that cannot be parsed as their column type.

    Ingestion reports only the first error per file; this lists all errors so they can be fixed together.
    """
    errors = find_record_errors(
        *read(spark, data_dir, UPLOAD_LINES), [MALFORMED, UNREADABLE]
    )
    return errors.select("file_name", "line_no", "field_no", "problem", "raw_value")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required fields of uploaded records.

    A single violation causes ingestion to reject the whole file.
    """
    errors = find_record_errors(*read(spark, data_dir, UPLOAD_LINES), [MISSING])
    return errors.select("file_name", "line_no", "column_name", "table_name")


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded values that exceed their column's length or numeric range.

    Ingestion rejects these values rather than truncating them or letting them overflow.
    """
    errors = find_record_errors(
        *read(spark, data_dir, UPLOAD_LINES), [TOO_LONG, OUT_OF_RANGE]
    )
    return errors.select("file_name", "line_no", "column_name", "problem", "raw_value")


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded feedback whose rating parses as an integer but is outside the range 1 to 5.

    These values would distort average ratings.
    """
    errors = find_record_errors(
        *read(spark, data_dir, UPLOAD_LINES), [NOT_ALLOWED], [FEEDBACKS]
    )
    return errors.select(
        "file_name", "line_no", col("raw_value").cast("int").alias("rate")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in primary key and unique columns across stored rows and pending uploads.

    Shows in advance which records ingestion would skip or reject.
    """
    return find_duplicate_keys(
        *read(spark, data_dir, UPLOAD_LINES), ParquetSource(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operational rows whose foreign key references a missing parent.

    Tables exported at different times can be inconsistent; these orphan rows lead to null keys or dropped facts.
    """
    return find_foreign_key_violations(ParquetSource(spark, data_dir))


def check_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values in each column that are missing, too long or out of range.

    Exports are loaded without validation, so this serves as their data quality report.
    """
    return rule_scorecard(ParquetSource(spark, data_dir))


def audit_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays for rentals and maintenance jobs.

    Shows how long to wait for late-arriving data before treating a period as complete.
    """
    return audits.arrival_delays(*read(spark, data_dir, RENTALS, MAINTENANCE))


def audit_source_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rentals, maintenance jobs and their amounts by load outcome and exclusion reason.

    Explains any discrepancy between source and warehouse totals.
    """
    return audits.load_reconciliation(
        *read(spark, data_dir, RENTALS, MAINTENANCE, USERS, BIKES, STATIONS),
        REPORT_YEAR,
    )


def audit_lookalike_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that share the same match key in the fact load.

    Unless the load matches on source ID, each group risks a duplicated or dropped fact.
    """
    return audits.find_duplicate_rentals(*read(spark, data_dir, RENTALS))


def audit_stale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find riders whose lifetime totals have changed since the previous load.

    Loads never update existing facts, so this measures the need for a backfill.
    """
    return audits.find_stale_rider_totals(
        *read(spark, data_dir, RENTALS, BIKES), PREVIOUS_LOAD_DATE, REPORT_YEAR
    )


def audit_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the insert-only user and bike dimensions, as loaded from the exports, with the latest changes.

    Shows which attributes are stale in reports because dimension rows are never updated.
    """
    drifts = {
        DIM_USERS: audits.dimension_drift(
            *read(spark, data_dir, USERS, USER_CHANGES), USERS.key, USER_ATTRIBUTES
        ),
        DIM_BIKES: audits.dimension_drift(
            *read(spark, data_dir, BIKES, BIKE_CHANGES), BIKES.key, BIKE_ATTRIBUTES
        ),
    }
    return union_all(
        drift.select(lit(table.name).alias("table_name"), "*")
        for table, drift in drifts.items()
    )


def audit_rental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff snapshots from before and after the change log merge to show its effect on each rental and on revenue."""
    store = create_store_from_exports(spark, data_dir, RENTALS)
    before = store.read(RENTALS)
    merge_rental_changes(store, *read(spark, data_dir, RENTAL_CHANGES))
    return audits.diff_rental_snapshots(before, store.read(RENTALS))
