"""Parse uploaded CSV files into records with line numbers and validation errors."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

from spokehouse.functions.csv_text import (
    validation_error_sql,
    split_fields_sql,
    unquoted_sql,
    typed_value_sql,
    well_formed_sql,
)
from spokehouse.model.table import Table
from spokehouse.session import map_concurrently
from spokehouse.sources.scratch import capture, snapshot
from spokehouse.sources.upload_files import (
    TEXT_OPTIONS,
    list_uploads,
    scan_uploads,
    with_source_metadata,
)

MALFORMED = "malformed"
HEADER_LINE = 1


@dataclass(frozen=True)
class Uploads:
    """The parsed uploads for one table.

    ``files`` holds each ``file_name`` and its ``records`` count, which may be 0. ``records`` holds every non-header
    line: ``file_name``, ``line_no``, the typed columns, ``problem`` (the line's first validation error, or null) and
    ``file_is_sound`` (whether the whole file is free of such errors). ``keys`` holds every line's key and is built
    without a join so that Spark can estimate its size. ``key_partitions`` lists the partitions that can contain
    stored rows with those keys, or is None for all partitions.
    """

    table: Table
    files: DataFrame
    records: DataFrame
    keys: DataFrame
    key_partitions: list[int] | None


def filter_table_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Return the lines, including headers, of the files in the table's folder."""
    return lines.where(col("file_name").startswith(f"{table.name}/"))


def with_parsed_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Split ``line_text`` into the table's upload fields.

    Adds ``well_formed`` and three columns per field: ``<name>`` (the typed value), ``<name>_text`` (the unquoted
    text) and ``<name>_problem`` (the validation error, if any).
    """
    fields = {f"{field.name}_text": field for field in table.upload_fields}
    well_formed = well_formed_sql("line_text", "_fields", len(fields))
    text_exprs = (
        f"{unquoted_sql(f'get(_fields, {index})')} AS {text_col}"
        for index, text_col in enumerate(fields)
    )
    value_exprs = (
        f"{typed_value_sql(text_col, field)} AS {field.name}"
        for text_col, field in fields.items()
    )
    error_exprs = (
        f"{validation_error_sql(text_col, field.name, field)} AS {field.name}_problem"
        for text_col, field in fields.items()
    )
    return (
        lines.selectExpr("*", f"{split_fields_sql('line_text')} AS _fields")
        .selectExpr(*lines.columns, f"{well_formed} AS well_formed", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *error_exprs)
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Replace ``line_text`` with typed columns and ``problem``, the line's first validation error or null."""
    field_names = [field.name for field in table.upload_fields]
    field_errors = ", ".join(f"'{name}: ' || {name}_problem" for name in field_names)
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    error_expr = f"if(well_formed, coalesce({field_errors}), '{MALFORMED}') AS problem"
    return with_parsed_fields(lines, table).selectExpr(
        *passthrough_columns, *field_names, error_expr
    )


def read_uploads(spark: SparkSession, folder: str, table: Table) -> Uploads:
    """Read the files under ``folder/<table>/``, mapping fields to the table's schema by position."""
    table_folder = f"{folder}/{table.name}"
    text, names = scan_uploads(
        spark, list_uploads(spark, table_folder, f"{table.name}/"), table_folder
    )
    return parse_uploads(text, table, names=names)


def read_upload_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table's uploads as a stream of lines. Use ``parse_uploads`` to parse each micro-batch into records."""
    return with_source_metadata(
        spark.readStream.options(**TEXT_OPTIONS).text(f"{folder}/{table.name}")
    )


def parse_uploads(
    text: DataFrame,
    table: Table,
    spark: SparkSession | None = None,
    names: DataFrame | None = None,
) -> Uploads:
    """Parse and number lines that come directly from a text scan, without shuffling them.

    Large files are read in splits by multiple tasks. A line's number is its position within its split plus the line
    counts of the preceding splits. Positions are materialized before use so that they stay stable.
    If ``names`` from ``scan_uploads`` is omitted, each file is named by its path starting at the table's folder.
    """
    parsed = capture(
        parse_lines(text.withColumn("_position", monotonically_increasing_id()), table),
        table,
        spark,
    )
    splits = snapshot(_compute_split_metadata(parsed.rows, table, names))
    records = parsed.rows.join(splits, ["_path", "_split"]).selectExpr(
        "file_name",
        "_position + _shift AS line_no",
        *(field.name for field in table.upload_fields),
        "problem",
        "file_is_sound",
    )
    return Uploads(
        table,
        files=splits.where(f"_first IS NULL OR _first + _shift = {HEADER_LINE}").select(
            "file_name", "records"
        ),
        records=records.where(f"line_no > {HEADER_LINE}"),
        keys=parsed.rows.select(table.key),
        key_partitions=parsed.partitions if table.is_partitioned_by_key else None,
    )


def unpack_uploads(lines: DataFrame, folder: str, tables: Iterable[Table]) -> None:
    """Restore CSV uploads from an archive with one row per line. Large files are written in parallel as part files."""
    spark = lines.sparkSession

    def unpack_table(table: Table) -> None:
        upload_name = substring("file_name", len(table.name) + 2, length("file_name"))
        (
            filter_table_lines(lines, table)
            .select(upload_name.alias("upload"), "line_no", "line_text")
            .repartitionByRange(
                spark.sparkContext.defaultParallelism, "upload", "line_no"
            )
            .sortWithinPartitions("upload", "line_no")
            .drop("line_no")
            .write.mode("append")
            .partitionBy("upload")
            .text(f"{folder}/{table.name}", lineSep="\r\n")
        )

    map_concurrently(spark, tables, unpack_table)


def _compute_split_metadata(
    parsed: DataFrame, table: Table, names: DataFrame | None
) -> DataFrame:
    """Return one row per split with its file-level metadata and ``_shift``, the offset from position to line number.

    An empty file listed in ``names`` gets one row with a null split.
    """
    splits = parsed.groupBy("_path", "_split").agg(
        count("*").alias("_lines"),
        F.min("_position").alias("_first"),
        expr("max(_position) FILTER (WHERE problem IS NOT NULL) AS _last_bad"),
    )
    if names is None:
        splits = splits.withColumn(
            "file_name",
            concat(lit(f"{table.name}/"), _upload_name(col("_path"), table)),
        )
    else:
        splits = names.join(
            splits, _percent_decode(col("_path")) == col("_plain_path"), "left"
        )
    file_window = Window.partitionBy("file_name")
    preceding_lines = F.sum("_lines").over(
        file_window.orderBy(length("_path"), "_path", "_split")
    ) - col("_lines")
    has_invalid_record = expr(f"coalesce(_last_bad + _shift > {HEADER_LINE}, false)")
    return splits.withColumn("_shift", preceding_lines + 1 - col("_first")).withColumns(
        {
            "records": coalesce(F.sum("_lines").over(file_window) - 1, lit(0)),
            "file_is_sound": ~bool_or(has_invalid_record).over(file_window),
        }
    )


def _upload_name(uri: Column, table: Table) -> Column:
    """Extract the upload name, relative to the table's folder, from the URI of a file or part file."""
    partition_value = regexp_extract(uri, r"/upload=([^/]+)/[^/]+\z", 1)
    return _percent_decode(
        when(partition_value != "", _percent_decode(partition_value)).otherwise(
            substring_index(uri, f"/{table.name}/", -1)
        )
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
