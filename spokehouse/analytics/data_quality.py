"""Data quality reports that list errors in uploaded lines and stored rows for manual correction."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit

from spokehouse.functions.rules import (
    MISSING,
    NOT_ALLOWED,
    TOO_LONG,
    rule_violation_sql,
)
from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import Field, Table
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import with_exists_flag
from spokehouse.sources.frames import union_all
from spokehouse.sources.operational import Source
from spokehouse.sources.uploads import (
    HEADER_LINE,
    MALFORMED,
    filter_table_lines,
    parse_lines,
    with_parsed_fields,
)


def find_record_errors(
    lines: DataFrame,
    error_types: Collection[str],
    tables: Iterable[Table] = OPERATIONAL_TABLES,
) -> DataFrame:
    """Find all validation errors of the given types in uploaded lines, without a shuffle.

    Columns: ``file_name``, ``line_no``, ``table_name``, ``field_no``, ``column_name``, ``problem`` and
    ``raw_value``. A malformed line is reported once, in full, as field 0; its fields are not validated.
    """
    error_types_sql = ", ".join(f"'{error_type}'" for error_type in error_types)

    def build_error_sql(
        field_no: int, column: str, error_type: str, raw_value: str
    ) -> str:
        struct_fields = f"{field_no} AS field_no, {column} AS column_name, {error_type} AS problem, {raw_value} AS raw_value"
        return f"if({error_type} IN ({error_types_sql}), struct({struct_fields}), NULL)"

    def find_table_errors(table: Table) -> DataFrame:
        field_errors_sql = ", ".join(
            build_error_sql(
                field_no,
                f"'{field.name}'",
                f"{field.name}_problem",
                f"{field.name}_text",
            )
            for field_no, field in enumerate(table.upload_fields, start=1)
        )
        line_error_sql = build_error_sql(
            0, "CAST(NULL AS STRING)", f"'{MALFORMED}'", "line_text"
        )
        errors_sql = f"inline(if(well_formed, array({field_errors_sql}), array({line_error_sql})))"
        parsed_lines = with_parsed_fields(_data_lines(lines, table), table)
        return parsed_lines.selectExpr(
            "file_name", "line_no", f"'{table.name}' AS table_name", errors_sql
        )

    return union_all(map(find_table_errors, tables)).where(col("problem").isNotNull())


def find_duplicate_keys(
    lines: DataFrame, source: Source, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Find duplicate primary key and unique column values in the union of stored rows and valid uploaded records."""

    def unpivot_keys(df: DataFrame, table: Table, stored: bool) -> DataFrame:
        is_valid_sql = "true" if stored else "problem IS NULL"
        key_cols = (table.key, *table.unique_columns)
        stack_args = ", ".join(
            f"'{column}', if({is_valid_sql}, string({column}), NULL)"
            for column in key_cols
        )
        stack_sql = f"stack({len(key_cols)}, {stack_args}) AS (column_name, key_value)"
        return df.selectExpr(
            f"'{table.name}' AS table_name", stack_sql, f"{stored} AS _stored"
        )

    key_dfs = []
    for table in tables:
        key_dfs.append(
            unpivot_keys(
                parse_lines(_data_lines(lines, table), table), table, stored=False
            )
        )
        key_dfs.append(unpivot_keys(source.read(table), table, stored=True))
    return (
        union_all(key_dfs)
        .where(col("key_value").isNotNull())
        .groupBy("table_name", "column_name", "key_value")
        .agg(
            count_if("_stored").alias("stored_rows"),
            count_if(~col("_stored")).alias("uploaded_rows"),
        )
        .where(col("stored_rows") + col("uploaded_rows") > 1)
    )


def rule_scorecard(
    source: Source, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """For each stored column, count the rows checked and the values that are missing, too long or out of range."""

    def score_table(table: Table) -> DataFrame:
        def build_score_sql(field: Field) -> str:
            violation_sql = rule_violation_sql(field.name, field.name, field)
            counts_sql = ", ".join(
                f"count_if({violation_sql} = '{rule}') AS {rule}"
                for rule in (MISSING, TOO_LONG, NOT_ALLOWED)
            )
            return f"struct('{field.name}' AS column_name, count(*) AS rows_checked, {counts_sql})"

        column_scores = array(
            *(expr(build_score_sql(field)) for field in table.fields)
        ).alias("columns")
        return (
            source.read(table)
            .agg(column_scores)
            .select(lit(table.name).alias("table_name"), inline("columns"))
        )

    return union_all(map(score_table, tables))


def find_foreign_key_violations(
    source: Source, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Return one row per record and declared foreign key with no match in the parent table.

    All of a table's foreign keys are checked in a single read of that table.
    """

    def find_table_violations(table: Table) -> DataFrame:
        df = source.read(table)
        foreign_keys = [parent.key for parent in table.parents]
        hot_keys = HotKeys(df, table.key, foreign_keys)
        for parent in table.parents:
            df = with_exists_flag(
                df, source.read(parent), parent.key, f"_has_{parent.key}", hot_keys
            )
        stack_args = ", ".join(
            f"'{key}', if(_has_{key}, NULL, string({key}))" for key in foreign_keys
        )
        stack_sql = (
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, missing_value)"
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_key", stack_sql
        )

    return union_all(
        find_table_violations(table) for table in tables if table.parents
    ).where("missing_value IS NOT NULL")


def _data_lines(lines: DataFrame, table: Table) -> DataFrame:
    return filter_table_lines(lines, table).where(col("line_no") != HEADER_LINE)
