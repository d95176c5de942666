"""Validate the source snapshot before a refresh loads it. Files that have already passed are skipped."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokehouse.errors import LoadRefused
from spokehouse.functions.rules import MISSING, TOO_LONG
from spokehouse.model.operational import BIKE_TYPES, BIKES, STATIONS, USERS
from spokehouse.model.table import INT, TEXT, Field, Table
from spokehouse.model.warehouse import DIM_BIKE_TYPES
from spokehouse.operators.hot_keys import HotKeys, fits_broadcast
from spokehouse.operators.integrity import (
    find_null_violations,
    find_orphans,
    find_unique_violations,
)
from spokehouse.operators.joins import filter_existing_keys, semi_join_batch
from spokehouse.plans.source_snapshot import STAGING_TABLES
from spokehouse.sources.frames import union_all
from spokehouse.sources.store import Store

DUPLICATE_KEY = "repeated_key"
NOT_UNIQUE = "not_unique"
UNKNOWN_TYPE = "unknown_type"
VIOLATION_MESSAGES = {
    MISSING: "{} without a required value",
    DUPLICATE_KEY: "repeated keys in {}",
    UNKNOWN_TYPE: "{} of an unknown type",
    TOO_LONG: "{} with too long a text",
    NOT_UNIQUE: "{} that share a unique value",
}

# Tables whose string columns feed the dimensions. Strict validation enforces their length and unique constraints.
MASTER_TABLES = (USERS, BIKE_TYPES, BIKES, STATIONS)

VIOLATIONS = Table(
    "refresh_violations",
    (
        Field("load_run", INT),
        Field("table_name", TEXT),
        Field("row_key", TEXT, required=False),
        Field("column_name", TEXT),
        Field("rule", TEXT),
    ),
    partition_by="load_run",
)


def validate_source(
    warehouse: Store,
    tables: Sequence[Table],
    run_no: int,
    strict: bool,
    require_known_types: bool,
) -> None:
    """Validate the imported tables. On failure, write to ``VIOLATIONS`` and raise ``LoadRefused``.

    Not-null and primary key constraints always apply. ``require_known_types`` also checks that bike types exist, and
    ``strict`` adds length and unique constraints. Events may have unknown parents: their facts get null keys.
    """
    checkpoint_key = f"checked source{' strictly' * strict}"
    violations = []
    paths_by_table = {
        table: set(warehouse.folders(STAGING_TABLES[table])) for table in tables
    }
    validated_paths = set(warehouse.mark(checkpoint_key, ()))
    for table, paths in paths_by_table.items():
        if new_paths := {
            path
            for path in paths - validated_paths
            if path.rpartition("/")[0] not in validated_paths
        }:
            new_df, validated_df = (
                warehouse.read_files(STAGING_TABLES[table], subset)
                for subset in (new_paths, paths - new_paths)
            )
            violations += _find_rule_violations(table, new_df, validated_df)
            if strict and table in MASTER_TABLES:
                violations += _find_strict_violations(
                    table,
                    trim_excess_padding(new_df, table),
                    trim_excess_padding(validated_df, table),
                )
    if require_known_types:
        bike_types = union_all(
            [warehouse.read(STAGING_TABLES[BIKE_TYPES]), warehouse.read(DIM_BIKE_TYPES)]
        )
        orphan_bikes = find_orphans(
            warehouse.read(STAGING_TABLES[BIKES]), bike_types, "bike_type"
        )
        violations.append(
            _to_violation_rows(orphan_bikes, BIKES, "'bike_type'", UNKNOWN_TYPE)
        )

    if violations:
        report = union_all(violations).withColumn("load_run", lit(run_no))
        load = warehouse.stage(
            VIOLATIONS, report, warehouse.folders(VIOLATIONS, [run_no]), checked=False
        )
        if load.rows:
            warehouse.publish(load)
            counts = sorted(
                warehouse.staged_rows(load)
                .groupBy("table_name", "rule")
                .count()
                .collect()
            )
            raise LoadRefused(
                "; ".join(
                    f"{VIOLATION_MESSAGES[rule].format(name)} ({n} found)"
                    for name, rule, n in counts
                )
            )
    warehouse.publish(
        marks={checkpoint_key: sorted(set().union(*paths_by_table.values()))}
    )


def trim_excess_padding(df: DataFrame, table: Table) -> DataFrame:
    """Truncate each string to its maximum length if the excess consists only of trailing spaces."""
    limits = {
        field.name: field.max_length for field in table.fields if field.max_length
    }
    trim_exprs = {
        name: f"if(length(rtrim({name})) > {limit}, {name}, left({name}, {limit}))"
        for name, limit in limits.items()
    }
    return df.selectExpr(
        *(f"{trim_exprs.get(name, name)} AS {name}" for name in table.columns)
    )


def _find_rule_violations(
    table: Table, new_df: DataFrame, validated_df: DataFrame
) -> Iterator[DataFrame]:
    null_checks = {
        field.name: f"{field.name} IS NULL" for field in table.fields if field.required
    }
    yield _to_violation_rows(
        find_null_violations(new_df, table),
        table,
        _explode_matching_columns_sql(null_checks),
        MISSING,
    )
    yield _to_violation_rows(
        _find_duplicate_values(new_df, validated_df, table.key),
        table,
        f"'{table.key}'",
        DUPLICATE_KEY,
    )


def _find_strict_violations(
    table: Table, new_df: DataFrame, validated_df: DataFrame
) -> Iterator[DataFrame]:
    length_checks = {
        field.name: f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    }
    yield _to_violation_rows(
        new_df, table, _explode_matching_columns_sql(length_checks), TOO_LONG
    )
    all_rows = new_df.union(validated_df)
    for column in table.unique_columns:
        duplicate_rows = filter_existing_keys(
            all_rows,
            _find_duplicate_values(new_df, validated_df, column),
            column,
            HotKeys(all_rows, table.key),
        )
        yield _to_violation_rows(duplicate_rows, table, f"'{column}'", NOT_UNIQUE)


def _find_duplicate_values(
    new_df: DataFrame, validated_df: DataFrame, column: str
) -> DataFrame:
    """Return the duplicate values of ``column`` across both inputs, assuming ``validated_df`` has none of its own.

    If the new batch is small enough to broadcast, ``validated_df`` is only scanned, not shuffled in full.
    """
    new_df = new_df.select(column)
    validated_df = validated_df.select(column)
    return find_unique_violations(
        new_df.union(
            semi_join_batch(validated_df, new_df, column)
            if fits_broadcast(new_df)
            else validated_df
        ),
        [column],
    )


def _explode_matching_columns_sql(conditions: dict[str, str]) -> str:
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({name_exprs})))"


def _to_violation_rows(
    df: DataFrame, table: Table, column_sql: str, rule: str
) -> DataFrame:
    select_exprs = f"'{table.name}'", f"string({table.key})", column_sql, f"'{rule}'"
    return df.selectExpr(*select_exprs).toDF(*VIOLATIONS.columns[1:])
