"""Load the star schema: bike types before bikes, dimensions before facts, and independent tables concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.functions.dates import FRIDAY_SATURDAY
from spokehouse.model.operational import (
    BIKE_TYPES,
    BIKES,
    MAINTENANCE,
    RENTALS,
    STATIONS,
    USERS,
)
from spokehouse.model.table import Table, sort_topologically, group_independent_tables
from spokehouse.model.warehouse import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    FACT_MAINTENANCE,
    FACT_RENTALS,
    RENTABLE_STATUSES,
    REPORT_YEAR,
    WAREHOUSE_TABLES,
)
from spokehouse.plans import dimensions, facts
from spokehouse.plans.facts import MatchRule
from spokehouse.session import concurrently
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.store import Load, Store

LAST_RUN_KEY = "last run"

SOURCES_BY_TARGET = {
    DIM_USERS: {USERS},
    DIM_BIKE_TYPES: {BIKE_TYPES},
    DIM_BIKES: {BIKES},
    DIM_STATIONS: {STATIONS},
    DIM_TIME: {RENTALS, MAINTENANCE},
    FACT_RENTALS: {RENTALS},
    FACT_MAINTENANCE: {MAINTENANCE},
}


@dataclass(frozen=True)
class LoadSettings:
    """Filters and options for a warehouse load.

    ``years=None`` loads events from all years. ``recorded_before`` excludes events recorded in the database
    on or after that date, reproducing what a load on that date would have read.
    A ``strict`` refresh also rejects a source with an over-length string or a duplicate email or location.
    """

    years: Collection[int] | None = (REPORT_YEAR,)
    statuses: Collection[str] = RENTABLE_STATUSES
    load_date: date = field(default_factory=date.today)
    weekend: Collection[str] = FRIDAY_SATURDAY
    match_rule: MatchRule = MatchRule.EXACT
    allow_unknown_types: bool = False
    recorded_before: date | None = None
    strict: bool = False


def start_run(warehouse: Store) -> int:
    """Allocate the next run number. Every job that adds facts writes its run number to their ``load_run`` column."""
    run_no = warehouse.mark(LAST_RUN_KEY, 0) + 1
    warehouse.publish(marks={LAST_RUN_KEY: run_no})
    return run_no


def load_star_schema(
    warehouse: Store,
    inputs: Mapping[Table, DataFrame],
    settings: LoadSettings,
    targets: Collection[Table] = WAREHOUSE_TABLES,
) -> None:
    """Load each target that has a source table in ``inputs``. Other tables are left unchanged."""
    for load in iter_staged_loads(
        warehouse, inputs, settings, start_run(warehouse), targets
    ):
        warehouse.publish(load)


def iter_staged_loads(
    warehouse: Store,
    inputs: Mapping[Table, DataFrame],
    settings: LoadSettings,
    run_no: int,
    targets: Collection[Table] = WAREHOUSE_TABLES,
) -> Iterator[Load]:
    """Yield a staged load for each target that has a source table in ``inputs``.

    Publish each load as it is yielded, because later loads read the output of earlier ones.
    """
    inputs = {
        table: _filter_recorded_before(df, settings.recorded_before)
        for table, df in inputs.items()
    }
    years = settings.years

    def stage_rentals() -> Load:
        with scratch_scope(warehouse.spark):
            new_facts = facts.build_new_rental_facts(
                warehouse,
                inputs[RENTALS],
                years,
                settings.statuses,
                settings.match_rule,
            )
            return facts.stage_facts(warehouse, FACT_RENTALS, new_facts, run_no, years)

    def stage_maintenance() -> Load:
        new_facts = facts.build_new_maintenance_facts(
            warehouse, inputs[MAINTENANCE], years, settings.match_rule
        )
        return facts.stage_facts(warehouse, FACT_MAINTENANCE, new_facts, run_no, years)

    def stage_bikes() -> Load:
        return dimensions.stage_bikes(
            warehouse, inputs[BIKES], settings.load_date, settings.allow_unknown_types
        )

    def stage_calendar() -> Load:
        dates = dimensions.event_start_dates(
            inputs.get(RENTALS), inputs.get(MAINTENANCE)
        )
        return dimensions.stage_calendar(warehouse, dates, settings.weekend)

    steps: dict[Table, Callable[[], Load]] = {
        DIM_USERS: lambda: dimensions.stage_users(warehouse, inputs[USERS]),
        DIM_BIKE_TYPES: lambda: dimensions.stage_bike_types(
            warehouse, inputs[BIKE_TYPES]
        ),
        DIM_BIKES: stage_bikes,
        DIM_STATIONS: lambda: dimensions.stage_stations(warehouse, inputs[STATIONS]),
        DIM_TIME: stage_calendar,
        FACT_RENTALS: stage_rentals,
        FACT_MAINTENANCE: stage_maintenance,
    }
    warehouse.create(*WAREHOUSE_TABLES)
    for table_group in group_independent_tables(
        sort_topologically(
            target for target in targets if SOURCES_BY_TARGET[target] & inputs.keys()
        )
    ):
        yield from concurrently(
            warehouse.spark, (steps[target] for target in table_group)
        )


def _filter_recorded_before(df: DataFrame, cutoff: date | None) -> DataFrame:
    return (
        df.where(col("recorded_at") < lit(cutoff))
        if cutoff and "recorded_at" in df.columns
        else df
    )
