"""Reports on the star schema.

Facts are aggregated by surrogate key, and dimension names are then joined to the much smaller result.
Lifetime totals are repeated on every fact row, so they are non-additive and never summed across facts.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    max_by,
    struct,
    when,
)

from spokehouse.functions.totals import money_sum, zero_if_null, ratio
from spokehouse.model.table import Table
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    FACT_MAINTENANCE,
    FACT_PAYMENTS,
    FACT_RENTALS,
)
from spokehouse.plans.dimensions import with_attributes
from spokehouse.sources.frames import union_all
from spokehouse.sources.store import Store

GRAINS = ("quarter_station", "quarter", "station", "year")


@dataclass(frozen=True)
class ReportSpec:
    """The measures reported for a fact table: a row count, a distinct count of dimension members, and a sum.

    ``headings`` holds the output column names of these three measures.
    """

    fact: Table
    members: Table
    summed: str
    headings: tuple[str, str, str]


RENTALS = ReportSpec(
    FACT_RENTALS, DIM_USERS, "duration_minutes", ("rentals", "riders", "minutes")
)
MAINTENANCE = ReportSpec(
    FACT_MAINTENANCE, DIM_BIKES, "duration_days", ("jobs", "bikes", "repair_days")
)
PAYMENT_REVENUE = ReportSpec(
    FACT_PAYMENTS, DIM_USERS, "amount", ("payments", "payers", "takings")
)


def rental_report(
    warehouse: Store,
    year: int,
    quarters: Collection[int] | None = None,
    stations: Collection[str] | None = None,
) -> DataFrame:
    """Report rentals, distinct known riders and minutes by quarter and station.

    Unknown stations are grouped under a null name.
    """
    rides = _read_filtered_facts(warehouse, FACT_RENTALS, year, quarters, stations)
    return _aggregate_by_quarter_and_station(warehouse, RENTALS, rides)


def maintenance_report(
    warehouse: Store,
    year: int,
    quarters: Collection[int] | None = None,
    stations: Collection[str] | None = None,
) -> DataFrame:
    """Report maintenance jobs, distinct known bikes and repair days by start quarter and station."""
    jobs = _read_filtered_facts(warehouse, FACT_MAINTENANCE, year, quarters, stations)
    return _aggregate_by_quarter_and_station(warehouse, MAINTENANCE, jobs)


def takings_report(
    warehouse: Store,
    year: int,
    quarters: Collection[int] | None = None,
    stations: Collection[str] | None = None,
) -> DataFrame:
    """Report payments, distinct known payers and revenue net of refunds by payment quarter and rental station."""
    payments = _read_filtered_facts(warehouse, FACT_PAYMENTS, year, quarters, stations)
    return _aggregate_by_quarter_and_station(warehouse, PAYMENT_REVENUE, payments)


def restated_report(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Combine the current ``rental_report`` with a previous one's rental counts, keeping rows found in either."""
    combined = union_all(
        [
            previous.selectExpr("quarter", "station_name", "rentals AS rentals_before"),
            current,
        ]
    )
    return combined.groupBy("quarter", "station_name").agg(
        zero_if_null(F.sum("rentals_before")).alias("rentals_before"),
        zero_if_null(F.sum("rentals")).alias("rentals_after"),
        zero_if_null(F.sum("riders")).alias("riders"),
        F.sum("minutes").alias("minutes"),
    )


def subtotals(warehouse: Store, spec: ReportSpec, year: int) -> DataFrame:
    """Compute a report's measures at every ``grain`` of quarter and station, with distinct counts recomputed at each.

    Facts are pre-aggregated to one row per dimension member, quarter and station, so the cube expands fewer rows.
    The year total row is returned even when there are no facts.
    """
    count_col, distinct_count_col, sum_col = spec.headings
    cubed = (
        _read_filtered_facts(warehouse, spec.fact, year)
        .groupBy("quarter", "station_id", spec.members.key)
        .agg(count("*").alias(count_col), F.sum(spec.summed).alias(sum_col))
        .cube("quarter", "station_id")
        .agg(
            grain_label().alias("grain"),
            F.sum(count_col).alias(count_col),
            count_distinct(spec.members.key).alias(distinct_count_col),
            F.sum(sum_col).alias(sum_col),
        )
    )
    default_year_row = warehouse.spark.sql(
        f"SELECT 'year' AS grain, 0 AS {count_col}, 0 AS {distinct_count_col}"
    )
    metrics = (
        union_all([cubed, default_year_row])
        .groupBy("grain", "quarter", "station_id")
        .agg(*(F.sum(column).alias(column) for column in spec.headings))
    )
    return _with_station_name(metrics, warehouse).select(
        "grain", "quarter", "station_name", *spec.headings
    )


def grain_label() -> Column:
    """Return the name of each row's grouping level in a cube over quarter and station, in that order."""
    return lit(list(GRAINS))[grouping_id().cast("int")]


def drill_across(warehouse: Store, year: int) -> DataFrame:
    """Compare rentals and repairs by station and month. The fact tables are unioned to avoid join fan-out."""
    rides = _read_filtered_facts(warehouse, FACT_RENTALS, year).selectExpr(
        "station_id", "month", "duration_minutes", "1 AS _ride"
    )
    jobs = _read_filtered_facts(warehouse, FACT_MAINTENANCE, year).selectExpr(
        "station_id", "month", "duration_days", "1 AS _job"
    )
    metrics = (
        union_all([rides, jobs])
        .groupBy("station_id", "month")
        .agg(
            count("_ride").alias("rentals"),
            zero_if_null(F.sum("duration_minutes")).alias("minutes"),
            count("_job").alias("jobs"),
            zero_if_null(F.sum("duration_days")).alias("repair_days"),
        )
        .withColumn("jobs_per_100_rentals", ratio(col("jobs") * 100, col("rentals")))
    )
    return _with_station_name(metrics, warehouse).select(
        "station_name", *metrics.drop("station_id").columns
    )


def weekend_use_by_bike_type(warehouse: Store, year: int) -> DataFrame:
    """Report usage of each known bike type by quarter and the time dimension's ``is_weekend`` flag."""
    bikes = warehouse.read(DIM_BIKES).select("bike_id", "bike_type_id")
    return (
        _read_filtered_facts(warehouse, FACT_RENTALS, year)
        .groupBy("bike_id", "quarter", "is_weekend")
        .agg(
            count("*").alias("rentals"),
            count("duration_minutes").alias("closed"),
            F.sum("duration_minutes").alias("minutes"),
        )
        .join(bikes, "bike_id")
        .groupBy("bike_type_id", "quarter", "is_weekend")
        .agg(
            F.sum("rentals").alias("rentals"),
            count("*").alias("bikes"),
            ratio(F.sum("minutes"), F.sum("closed")).alias("mean_minutes"),
        )
        .join(warehouse.read(DIM_BIKE_TYPES), "bike_type_id")
        .select(
            "bike_type",
            "quarter",
            "is_weekend",
            "hourly_rate",
            "rentals",
            "bikes",
            "mean_minutes",
        )
    )


def riders_by_age(warehouse: Store, year: int) -> DataFrame:
    """Group the year's known riders by age decade, counting each rider's most recently loaded lifetime totals once."""
    latest_totals = max_by(
        struct("total_rentals_count", "total_rentals_price"), "load_run"
    )
    riders = (
        warehouse.read(FACT_RENTALS, [year])
        .groupBy("user_id", "load_run", "total_rentals_count", "total_rentals_price")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("rentals"), latest_totals.alias("lifetime"))
    )
    age = year - F.year("birth_date")
    return (
        riders.join(warehouse.read(DIM_USERS), "user_id")
        .groupBy(when(age >= 0, age - age % 10).alias("age_decade"))
        .agg(
            count("*").alias("riders"),
            F.sum("rentals").alias("rentals"),
            F.sum("lifetime.total_rentals_count").alias("lifetime_rentals"),
            money_sum("lifetime.total_rentals_price").alias("lifetime_spend"),
        )
    )


def _read_filtered_facts(
    warehouse: Store,
    fact_table: Table,
    year: int,
    quarters: Collection[int] | None = None,
    stations: Collection[str] | None = None,
) -> DataFrame:
    """Return the facts matching the filters, joined to the time dimension. Only the year's partition is read."""
    dates = warehouse.read(DIM_TIME).where(col("year") == year)
    if quarters is not None:
        dates = dates.where(col("quarter").isin(*quarters))
    facts = warehouse.read(fact_table, [year]).join(dates, "time_id")
    if stations is None:
        return facts
    selected_stations = warehouse.read(DIM_STATIONS).where(
        col("station_name").isin(*stations)
    )
    return facts.join(selected_stations, "station_id", "left_semi")


def _aggregate_by_quarter_and_station(
    warehouse: Store, spec: ReportSpec, facts: DataFrame
) -> DataFrame:
    agg_exprs = count("*"), count_distinct(spec.members.key), F.sum(spec.summed)
    metrics = (
        facts.groupBy("quarter", "station_id")
        .agg(*agg_exprs)
        .toDF("quarter", "station_id", *spec.headings)
    )
    return _with_station_name(metrics, warehouse).select(
        "quarter", "station_name", *spec.headings
    )


def _with_station_name(df: DataFrame, warehouse: Store) -> DataFrame:
    return with_attributes(df, warehouse, DIM_STATIONS, "station_name")
