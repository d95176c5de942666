"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from spokehouse.queries.expected import load_expected_sql

SURROGATE_KEYS = {
    "user_id",
    "bike_type_id",
    "bike_id",
    "station_id",
    "time_id",
    "fact_id",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert values_match(
                *pair
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(actual: pa.Table, query_name: str, data_dir: str) -> None:
    """Assert a match with the reference SQL. Surrogate keys, which SQL cannot predict, must be unique and positive."""
    for key in SURROGATE_KEYS & set(actual.column_names):
        key_values = actual[key].to_pylist()
        assert len(set(key_values)) == len(key_values) and all(
            value > 0 for value in key_values
        )
        actual = actual.drop_columns(key)
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            actual, connection.sql(load_expected_sql(query_name)).to_arrow_table()
        )
