"""End-to-end pipeline, from an upload folder to the rental report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.analytics.reports import rental_report
from spokehouse.model.warehouse import REPORT_YEAR
from spokehouse.plans.ingest import ACCEPTED, UPLOAD_LOG, ingest_uploads
from spokehouse.plans.inventory import create_schemas
from spokehouse.plans.refresh import refresh_warehouse
from spokehouse.plans.star import LoadSettings
from spokehouse.sources.store import Store

logger = logging.getLogger(__name__)


def load_and_report(
    spark: SparkSession, upload_folder: str, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Create missing tables, ingest the uploads, refresh the warehouse and return the year's rental report.

    Rejected files do not stop the run. Each is recorded in the store's upload log with its rejection reason.
    """
    create_schemas(spark, location)
    store = Store(spark, location)
    if (
        rejected_count := ingest_uploads(store, upload_folder)
        .where(col("outcome") != ACCEPTED)
        .count()
    ):
        logger.warning(
            "%d uploaded files were refused; see table %s in %s",
            rejected_count,
            UPLOAD_LOG.name,
            store.location,
        )
    refresh_warehouse(store, store, LoadSettings(years=(year,)))
    return rental_report(store, year)
