"""Fact table loads: one row per rental or maintenance job, with the rider's or bike's lifetime totals.

Totals are computed over all events, before the year and status filters. They are aggregated and joined back
instead of computed in a window because of data skew: a single walk-up account or unreadable frame number
can make up a large share of all events.
"""

from __future__ import annotations

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when, year

from spokehouse.functions.dates import in_years
from spokehouse.functions.durations import (
    job_days,
    ride_minutes,
    ride_seconds,
    rounded_minutes,
)
from spokehouse.functions.totals import money_sum
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    FACT_MAINTENANCE,
    FACT_RENTALS,
    SOURCE_ID_COLUMNS,
)
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup, semi_join_batch, filter_new_rows
from spokehouse.operators.merge import stage_insert
from spokehouse.plans.dimensions import with_surrogate_keys
from spokehouse.sources.scratch import snapshot
from spokehouse.sources.store import Load, Store

SERIAL_COLUMN = "bike_serial_number"
RIDER_TOTALS = ("total_rentals_count", "total_rentals_duration", "total_rentals_price")
BIKE_TOTALS = (
    "total_bikes_in_maintenance",
    "total_maintenance_cost",
    "total_maintenance_duration",
)


class MatchRule(StrEnum):
    """Strategy for detecting events that have already been loaded."""

    EXACT = "exact"
    """Match on dimension keys and compare the stored duration with the event's unrounded one. Nulls never match,
    so open, orphaned and fractional-duration events are duplicated on every load."""

    STORED = "stored"
    """Match on dimension keys and rounded duration with null-safe equality. Reloads are idempotent, but a
    distinct event with the same keys and duration as an existing fact is dropped."""

    SOURCE_ID = "source_id"
    """Match on the source ID. Every event is stored exactly once."""


def rider_total_columns() -> dict[str, Column]:
    """Return aggregate expressions for rider lifetime totals. Exact seconds are summed before rounding to minutes."""
    agg_exprs = (
        count("*"),
        rounded_minutes(F.sum(ride_seconds())),
        money_sum("total_price"),
    )
    return dict(zip(RIDER_TOTALS, agg_exprs, strict=True))


def bike_total_columns() -> dict[str, Column]:
    """Return aggregate expressions for bike lifetime totals. ``total_bikes_in_maintenance`` counts jobs, not bikes."""
    return dict(
        zip(
            BIKE_TOTALS,
            (count("*"), money_sum("job_cost"), F.sum(job_days())),
            strict=True,
        )
    )


def rider_totals(rentals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute lifetime totals and any ``extra_aggs`` per phone number, including those not in the user dimension."""
    agg_exprs = rider_total_columns() | extra_aggs
    return rentals.groupBy("user_phone").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def select_rides(rentals: DataFrame, years: Collection[int] | None) -> DataFrame:
    """Filter to rentals that start in ``years`` and add ``date``, ``start_year`` and ``duration_minutes``."""
    return rentals.where(in_years("start_time", years)).withColumns(
        {
            "date": to_date("start_time"),
            "start_year": year("start_time"),
            "duration_minutes": ride_minutes(),
        }
    )


def find_hot_foreign_keys(rides: DataFrame) -> HotKeys:
    """Find skewed join keys: the riders, bikes, stations and dates that account for a large share of rides."""
    return HotKeys(
        rides, "rental_id", ["user_phone", SERIAL_COLUMN, "station_name", "date"]
    )


def with_ride_dimension_keys(
    warehouse: Store,
    rides: DataFrame,
    statuses: Collection[str] | None,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add bike, station and date keys. If ``statuses`` is given, filter rides by the bike's *stored* status."""
    if statuses is None:
        return with_surrogate_keys(
            rides, warehouse, DIM_BIKES, DIM_STATIONS, DIM_TIME, hot=hot_keys
        )
    bikes = (
        warehouse.read(DIM_BIKES)
        .where(col("bike_status").isin(*statuses))
        .select(SERIAL_COLUMN, "bike_id")
    )
    return with_surrogate_keys(
        lookup(rides, bikes, [SERIAL_COLUMN], "inner", hot_keys),
        warehouse,
        DIM_STATIONS,
        DIM_TIME,
        hot=hot_keys,
    )


def with_riders(
    warehouse: Store, rides: DataFrame, totals: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the user key and rider totals to each ride. Keys and totals are joined first, at one row per phone number."""
    riders = totals.join(
        warehouse.read(DIM_USERS).select("user_phone", "user_id"), "user_phone", "left"
    )
    return lookup(rides, riders, ["user_phone"], hot=hot_keys).withColumnRenamed(
        "user_phone", "source_phone"
    )


def build_rental_facts(
    warehouse: Store,
    rentals: DataFrame,
    years: Collection[int] | None,
    statuses: Collection[str] | None,
) -> DataFrame:
    """Build fact rows from rentals. An unknown user, station or date gets a null key.

    Unknown bikes have no status, so their rides are included only when ``statuses`` is None.
    """
    rides = select_rides(rentals, years)
    hot_keys = find_hot_foreign_keys(rides)
    return with_riders(
        warehouse,
        with_ride_dimension_keys(warehouse, rides, statuses, hot_keys),
        rider_totals(rentals),
        hot_keys,
    )


def with_job_keys_and_totals(
    warehouse: Store,
    maintenance: DataFrame,
    years: Collection[int] | None,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Add dimension keys and bike lifetime totals to the jobs in ``years``, excluding IDs in ``skipping``.

    Bikes of any status are included. All unknown bikes share a null key and one set of totals.
    """
    agg_exprs = bike_total_columns()
    known_serial = when(col("bike_id").isNotNull(), col(SERIAL_COLUMN))
    totals_by_serial = maintenance.groupBy(SERIAL_COLUMN).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    totals_by_bike = (
        with_surrogate_keys(totals_by_serial, warehouse, DIM_BIKES)
        .groupBy(known_serial.alias(SERIAL_COLUMN))
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    jobs = maintenance.where(in_years("date_start", years)).withColumns(
        {
            "date": col("date_start"),
            "start_year": year("date_start"),
            "duration_days": job_days(),
        }
    )
    hot_keys = HotKeys(jobs, "maintenance_id", [SERIAL_COLUMN, "station_name", "date"])
    if skipping is not None:
        jobs = jobs.join(
            skipping.select("maintenance_id"), "maintenance_id", "left_anti"
        )
    jobs_with_keys = with_surrogate_keys(
        jobs, warehouse, DIM_BIKES, DIM_STATIONS, DIM_TIME, hot=hot_keys
    )
    return lookup(
        jobs_with_keys.withColumn(SERIAL_COLUMN, known_serial),
        totals_by_bike,
        [SERIAL_COLUMN],
        hot=hot_keys,
    )


def build_maintenance_facts(
    warehouse: Store,
    maintenance: DataFrame,
    years: Collection[int] | None,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows using ``with_job_keys_and_totals``, dropping jobs whose date is not in the calendar dimension."""
    return with_job_keys_and_totals(warehouse, maintenance, years, skipping).where(
        col("time_id").isNotNull()
    )


def build_new_rental_facts(
    warehouse: Store,
    rentals: DataFrame,
    years: Collection[int] | None,
    statuses: Collection[str],
    rule: MatchRule,
) -> DataFrame:
    """Build the rental facts that do not match an existing fact under ``rule``.

    Matching on source ID drops loaded rentals before any dimension join and aggregates only riders with new facts.
    """
    if not warehouse.folders(FACT_RENTALS, years):
        return build_rental_facts(warehouse, rentals, years, statuses)
    existing = warehouse.read(FACT_RENTALS, years)
    if rule is MatchRule.SOURCE_ID:
        rides = select_rides(rentals, years)
        hot_keys = find_hot_foreign_keys(rides)
        unmatched_rides = rides.join(
            existing.select("rental_id"), "rental_id", "left_anti"
        )
        new_rides = snapshot(
            with_ride_dimension_keys(warehouse, unmatched_rides, statuses, hot_keys)
        )
        return with_riders(
            warehouse,
            new_rides,
            rider_totals(
                semi_join_batch(rentals, new_rides, "user_phone", hot=hot_keys)
            ),
            hot_keys,
        )
    minutes = col("duration_minutes")
    match_duration = (
        when(ride_seconds() == minutes * 60, minutes)
        if rule is MatchRule.EXACT
        else minutes
    )
    incoming = build_rental_facts(warehouse, rentals, years, statuses).withColumn(
        "_duration", match_duration
    )
    return _filter_unmatched_facts(
        incoming, existing.withColumn("_duration", minutes), FACT_RENTALS, rule
    )


def build_new_maintenance_facts(
    warehouse: Store,
    maintenance: DataFrame,
    years: Collection[int] | None,
    rule: MatchRule,
) -> DataFrame:
    """Build the maintenance facts that do not match an existing fact under ``rule``."""
    existing = warehouse.read(FACT_MAINTENANCE, years)
    if rule is MatchRule.SOURCE_ID:
        return build_maintenance_facts(warehouse, maintenance, years, skipping=existing)
    join_inputs = build_maintenance_facts(warehouse, maintenance, years), existing
    return _filter_unmatched_facts(
        *(df.withColumn("_duration", col("duration_days")) for df in join_inputs),
        FACT_MAINTENANCE,
        rule,
    )


def stage_facts(
    warehouse: Store,
    fact_table: Table,
    df: DataFrame,
    run_no: int,
    years: Collection[int] | None,
    replaced_paths: Collection[str] = (),
) -> Load:
    """Stage new facts for the given years, tagged with the run number."""
    return stage_insert(
        warehouse,
        fact_table,
        select_fact_columns(df, fact_table, run_no),
        replaced_paths,
        years,
    )


def select_fact_columns(df: DataFrame, fact_table: Table, run_no: int) -> DataFrame:
    """Add ``load_run`` and select the fact table's columns, excluding its surrogate key."""
    return df.withColumn("load_run", lit(run_no)).select(*fact_table.columns[1:])


def _filter_unmatched_facts(
    incoming: DataFrame, existing: DataFrame, fact_table: Table, rule: MatchRule
) -> DataFrame:
    join_keys = [*(dimension.key for dimension in fact_table.parents), "_duration"]
    nulls_match = rule is MatchRule.STORED
    return filter_new_rows(
        incoming,
        existing,
        join_keys,
        nulls_match,
        HotKeys(existing, SOURCE_ID_COLUMNS[fact_table]),
    ).drop("_duration")
