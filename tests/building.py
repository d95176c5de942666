"""Builders for small test inputs. All names, phone numbers and addresses in the tests are fictitious."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.model.table import Table
from spokehouse.sources.frames import create_small_df

NOON = datetime(2024, 4, 5, 12)


def make_df(spark: SparkSession, table: Table, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, table.schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def user(phone: str, name: str = "Ann", email: str | None = None) -> tuple:
    return phone, name, email, date(1990, 5, 1), date(2023, 1, 10)


def make_bike(serial: int, status: str = "available", bike_type: str = "City") -> tuple:
    return serial, bike_type, "Mk1", status


def make_rental(
    rental_id,
    seconds=600,
    start=NOON,
    phone="1",
    serial=1,
    station="Quay",
    price="5.00",
) -> tuple:
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return (
        rental_id,
        phone,
        serial,
        station,
        start,
        end,
        price and Decimal(price),
        start,
    )


def job(
    job_id,
    days=1,
    start=NOON.date(),
    serial=1,
    station="Quay",
    cost="10.00",
    description="brakes",
) -> tuple:
    end = None if days is None else start + timedelta(days=days)
    return job_id, serial, station, description, start, end, Decimal(cost), NOON


def make_change(
    change_id: int, offset_hours: int, row: tuple, deleted: bool | None = None
) -> tuple:
    """Build a change log row timestamped ``offset_hours`` after ``NOON``. Bike changes have no delete flag."""
    return (
        change_id,
        NOON + timedelta(hours=offset_hours),
        *(() if deleted is None else (deleted,)),
        *row,
    )


def make_rental_change(
    change_id: int, offset_hours: int, row: tuple, deleted: bool = False
) -> tuple:
    return make_change(change_id, offset_hours, row[:-1], deleted)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write a folder of Parquet exports."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_uploads(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write plain CSV files, each with a header line followed by its records."""
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in ("header", *records)), encoding="utf-8"
        )
    return str(folder)
