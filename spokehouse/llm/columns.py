"""Helpers for handling arbitrary column names without collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add temporary columns that cannot collide with them."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unwrap_rows(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Undo ``wrap_rows``. Each result replaces the column with the same name, or is appended if there is none."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def utf8_bytes(text: Column) -> Column:
    """Return the UTF-8 bytes of a string, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")
