"""Schema creation, row counts and key integrity statistics for a store."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
)

from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import Table
from spokehouse.model.warehouse import WAREHOUSE_TABLES
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import with_exists_flag
from spokehouse.sources.frames import union_all
from spokehouse.sources.operational import Source
from spokehouse.sources.store import Store

ALL_TABLES = OPERATIONAL_TABLES + WAREHOUSE_TABLES


def create_schemas(spark: SparkSession, location: str) -> list[Table]:
    """Create and return any missing operational and warehouse tables. Existing data is not modified."""
    return Store(spark, location).create(*ALL_TABLES)


def row_counts(
    source: Source, tables: Iterable[Table], **metrics: Mapping[Table, int]
) -> DataFrame:
    """Return each table's ``table_name``, any extra ``metrics``, and its ``row_count`` as of this call."""
    indexed_tables = list(enumerate(tables))

    def build_struct_sql(index: int, table: Table) -> str:
        metric_exprs = (
            f"bigint({by_table[table]}) AS {name}, "
            for name, by_table in metrics.items()
        )
        return f"struct('{table.name}' AS table_name, {''.join(metric_exprs)}count_if(_table = {index}) AS row_count)"

    all_rows = union_all(
        source.read(table).selectExpr(f"{index} AS _table")
        for index, table in indexed_tables
    )
    return all_rows.agg(
        array(*(expr(build_struct_sql(*entry)) for entry in indexed_tables)).alias(
            "rows"
        )
    ).select(inline("rows"))


def key_integrity_stats(source: Source, tables: Iterable[Table]) -> DataFrame:
    """Count each table's rows, distinct keys and orphans (rows with a non-null foreign key that has no parent)."""

    def compute_stats(table: Table) -> DataFrame:
        df, is_orphan = source.read(table), lit(False)
        hot_keys = HotKeys(df, table.key, [parent.key for parent in table.parents])
        for parent in table.parents:
            df = with_exists_flag(
                df, source.read(parent), parent.key, f"_in_{parent.name}", hot_keys
            )
            is_orphan |= col(parent.key).isNotNull() & ~col(f"_in_{parent.name}")
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_ids"),
            count_if(is_orphan).alias("dangling_rows"),
        )

    return union_all(map(compute_stats, tables))
