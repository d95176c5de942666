"""Write a DataFrame to Parquet using a table's declared schema, validating rows in the same pass."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from spokehouse.errors import LoadRefused
from spokehouse.functions.rules import cast_to_field_sql, rule_violation_sql
from spokehouse.model.table import Table

PARTITION_COLUMN = "part"
# Each task writes one file per table partition it has rows for. Above this limit, rebalance before writing.
MAX_FILES_PER_TASK = 8


class WriteStats(NamedTuple):
    """The number of rows written and their maximum generated key (0 if there is none)."""

    rows: int
    highest_key: int


def write_table(
    df: DataFrame,
    table: Table,
    path: str,
    validate: bool,
    partitions: Collection[int] | None,
) -> WriteStats:
    """Write the table's columns, matched by name, to a new folder with one subfolder per partition.

    If ``validate`` is set, a value that is missing, too long, too large or not allowed raises ``LoadRefused``.
    ``partitions`` lists the expected partitions. It is only a file layout hint: rows are partitioned by their values.
    """
    if len(partitions or ()) > MAX_FILES_PER_TASK:
        df = rebalance(df, table)
    observation = Observation()
    output_df = (
        _conform_to_schema(df, table, validate)
        .observe(
            observation,
            expr("count(*) AS rows"),
            expr("count(_broken) AS broken_rows"),
            expr("min(_broken) AS example"),
            expr(
                f"coalesce(max({table.key if table.generated_key else 0}), 0) AS highest_key"
            ),
        )
        .drop("_broken")
    )
    if not table.partition_by:
        output_df.write.parquet(path)
    else:
        output_df.withColumn(
            PARTITION_COLUMN, expr(table.partition_by)
        ).write.partitionBy(PARTITION_COLUMN).parquet(path)

    metrics = observation.get
    if metrics["broken_rows"]:
        raise LoadRefused(
            f"{table.name}: {metrics['broken_rows']} rows break a rule, such as {metrics['example']}"
        )
    return WriteStats(metrics["rows"], metrics["highest_key"])


def rebalance(df: DataFrame, table: Table) -> DataFrame:
    """Shuffle rows into evenly sized tasks, spreading each table partition over as few tasks as possible."""
    if not table.partition_by:
        return df.hint("rebalance")
    return df.withColumn(PARTITION_COLUMN, expr(table.partition_by)).hint(
        "rebalance", PARTITION_COLUMN
    )


def _conform_to_schema(df: DataFrame, table: Table, validate: bool) -> DataFrame:
    """Cast to the table's schema and add ``_broken``, which holds each row's first rule violation when validating."""
    source_types = {field.name: field.dataType for field in df.schema}
    select_exprs = []
    violation_exprs = ["CAST(NULL AS STRING)"]
    for field in table.fields:
        type_name = field.type.simpleString()
        source_expr = (
            f"`{field.name}`"
            if field.name in source_types
            else f"CAST(NULL AS {type_name})"
        )
        if validate:
            cast_expr = cast_to_field_sql(
                source_expr, source_types.get(field.name, field.type), field
            )
            violation_exprs.append(
                f"'{field.name}: ' || {rule_violation_sql(source_expr, cast_expr, field)}"
            )
        else:
            cast_expr = f"CAST({source_expr} AS {type_name})"
        select_exprs.append(f"{cast_expr} AS `{field.name}`")
    return df.selectExpr(
        *select_exprs, f"coalesce({', '.join(violation_exprs)}) AS _broken"
    )
