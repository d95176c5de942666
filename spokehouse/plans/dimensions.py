"""Insert-only dimension loads.

Each load inserts new members with generated surrogate keys and never updates existing rows.
For slowly changing dimensions, see ``dimension_changes``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_date, lit, to_date

from spokehouse.functions.dates import FRIDAY_SATURDAY, date_parts, day_name, is_weekend
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.integrity import find_orphans, raise_on_violations
from spokehouse.operators.joins import lookup
from spokehouse.operators.merge import stage_insert_if_absent
from spokehouse.sources.frames import union_all
from spokehouse.sources.store import Load, Store


def stage_users(warehouse: Store, users: DataFrame) -> Load:
    """Stage users with new phone numbers, valid from their registration date."""
    return _stage_members(
        warehouse, DIM_USERS, with_validity(users, col("registration_date"))
    )


def stage_bike_types(warehouse: Store, bike_types: DataFrame) -> Load:
    """Stage new bike types with their hourly rate."""
    return _stage_members(warehouse, DIM_BIKE_TYPES, bike_types)


def stage_stations(warehouse: Store, stations: DataFrame) -> Load:
    """Stage new stations with their location and capacity."""
    return _stage_members(warehouse, DIM_STATIONS, stations)


def stage_bikes(
    warehouse: Store,
    bikes: DataFrame,
    load_date: date | None = None,
    allow_unknown_types: bool = False,
) -> Load:
    """Stage new bikes with their bike type key, valid from ``load_date`` (today by default).

    An unknown bike type fails the whole load, unless ``allow_unknown_types`` is set, which leaves its key null.
    """
    warehouse.create(DIM_BIKE_TYPES, DIM_BIKES)
    if not allow_unknown_types:
        raise_on_violations(
            {
                "bikes of an unknown type": find_orphans(
                    bikes, warehouse.read(DIM_BIKE_TYPES), "bike_type"
                )
            }
        )
    bikes_with_type_key = with_surrogate_keys(bikes, warehouse, DIM_BIKE_TYPES)
    return _stage_members(
        warehouse,
        DIM_BIKES,
        with_validity(bikes_with_type_key, resolve_load_date(load_date)),
    )


def stage_calendar(
    warehouse: Store, dates: DataFrame, weekend_days: Collection[str] = FRIDAY_SATURDAY
) -> Load:
    """Stage new ``date`` values. Gaps are not filled, and day names are padded to a fixed width."""
    return _stage_members(
        warehouse,
        DIM_TIME,
        with_calendar_attributes(dates.select("date").distinct(), weekend_days),
    )


def event_start_dates(
    rentals: DataFrame | None = None, maintenance: DataFrame | None = None
) -> DataFrame:
    """Return the start ``date`` of each rental and maintenance job."""
    sources = ((rentals, to_date("start_time")), (maintenance, col("date_start")))
    return union_all(
        events.select(start_date.alias("date"))
        for events, start_date in sources
        if events is not None
    )


def with_calendar_attributes(
    dates: DataFrame, weekend_days: Collection[str] = FRIDAY_SATURDAY
) -> DataFrame:
    """Add the calendar dimension attributes derived from ``date``."""
    day_attributes = {
        "day_of_week": day_name("date", padded=True),
        "is_weekend": is_weekend("date", weekend_days),
    }
    return dates.withColumns(date_parts("date") | day_attributes)


def with_validity(members: DataFrame, start_date: Column) -> DataFrame:
    """Mark members as current from ``start_date``, with a null end date."""
    return members.withColumns(
        {
            "is_current": lit(True),
            "start_date": start_date,
            "end_date": lit(None).cast("date"),
        }
    )


def resolve_load_date(load_date: date | None = None) -> Column:
    """Return the load date as a column, defaulting to today. Pass a date for a reproducible run."""
    return lit(load_date) if load_date else current_date()


def with_surrogate_keys(
    df: DataFrame, warehouse: Store, *dimensions: Table, hot: HotKeys | None = None
) -> DataFrame:
    """Add each dimension's surrogate key by joining on its natural key. Unmatched rows get a null key."""
    for dimension in dimensions:
        members = warehouse.read(dimension).select(
            dimension.key, *dimension.natural_key
        )
        df = lookup(df, members, dimension.natural_key, hot=hot)
    return df


def with_attributes(
    facts: DataFrame,
    warehouse: Store,
    dimension: Table,
    *attributes: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join dimension attributes onto the facts. Attributes are null where the foreign key is null."""
    return lookup(
        facts,
        warehouse.read(dimension).select(dimension.key, *attributes),
        [dimension.key],
        hot=hot,
    )


def read_with_natural_keys(warehouse: Store, table: Table) -> DataFrame:
    """Read a table and add the natural key of every dimension it references."""
    df = warehouse.read(table)
    hot_keys = HotKeys(df, table.key, [dimension.key for dimension in table.parents])
    for dimension in table.parents:
        df = with_attributes(
            df, warehouse, dimension, *dimension.natural_key, hot=hot_keys
        )
    return df


def _stage_members(warehouse: Store, dimension: Table, incoming: DataFrame) -> Load:
    warehouse.create(dimension)
    columns = [column for column in incoming.columns if column in dimension.columns]
    return stage_insert_if_absent(warehouse, dimension, incoming.select(*columns))
