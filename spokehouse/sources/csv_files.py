"""Lossless CSV export and import of whole tables, with support for multiline text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spokehouse.errors import LoadRefused
from spokehouse.model.table import TEXT, Table
from spokehouse.sources.scratch import snapshot_with_metric

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, table: Table, folder: str) -> None:
    """Write CSV files to a new folder. Nulls are written as empty fields and empty strings as quoted empty fields."""
    df.select(*table.columns).write.options(
        **CSV_OPTIONS, nullValue="", emptyValue='""'
    ).csv(folder)


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read CSV files, applying the table's schema by position. Raise ``LoadRefused`` on any corrupt record.

    Spark parses only the columns that a query uses, so the files are fully parsed once into a snapshot.
    Multiline CSV files are not splittable, so parallelism depends on the number of files.
    """
    reader = spark.read.schema(table.schema.add("_unreadable", TEXT)).options(
        **CSV_OPTIONS,
        multiLine="true",
        columnNameOfCorruptRecord="_unreadable",
        # This defaults to the NUL character, which would then be dropped from quoted text.
        charToEscapeQuoteEscaping='"',
        # Unquoted empty fields are always read as null. The default nullValue would also convert "" to null.
        nullValue=uuid.uuid4().hex,
    )
    df, corrupt_count = snapshot_with_metric(reader.csv(folder), count("_unreadable"))
    if corrupt_count:
        raise LoadRefused(
            f"{table.name}: {corrupt_count} records in {folder} cannot be read under the declared types"
        )
    return df.drop("_unreadable")
