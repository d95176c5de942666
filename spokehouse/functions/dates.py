"""Calendar expressions over dates and wall-clock timestamps."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    to_date,
    trunc,
    weekday,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_NAME_WIDTH = 9

FRIDAY_SATURDAY = ("Friday", "Saturday")
SATURDAY_SUNDAY = ("Saturday", "Sunday")


def day_name(date_col: Column | str, padded: bool = False) -> Column:
    """Return the English weekday name, optionally right-padded with spaces to the length of the longest name."""
    names = ", ".join(
        f"'{name.ljust(DAY_NAME_WIDTH if padded else 0)}'" for name in DAY_NAMES
    )
    return get(expr(f"array({names})"), weekday(date_col))


def is_weekend(date_col: Column | str, weekend_days: Collection[str]) -> Column:
    """Check whether a date falls on one of ``weekend_days``, given as English weekday names."""
    if invalid_names := set(weekend_days) - set(DAY_NAMES):
        raise ValueError(f"not names of weekdays: {sorted(invalid_names)}")
    return weekday(date_col).isin([DAY_NAMES.index(name) for name in weekend_days])


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return day-of-month, month, year and quarter expressions, keyed by column name."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": F.year(date_col),
        "quarter": quarter(date_col),
    }


def in_period(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a date or timestamp is between ``start_date`` (inclusive) and ``end_date`` (exclusive)."""
    return (col(column) >= lit(start_date)) & (col(column) < lit(end_date))


def in_year(column: str, year: int) -> Column:
    """Check whether a date or timestamp is in ``year``, using a range filter to allow predicate pushdown."""
    return in_period(column, date(year, 1, 1), date(year + 1, 1, 1))


def in_years(column: str, years: Iterable[int] | None) -> Column:
    """Check whether a date or timestamp is in any of ``years``. ``None`` disables the filter."""
    if years is None:
        return lit(True)
    consecutive_years = groupby(
        enumerate(sorted(set(years))), key=lambda pair: pair[1] - pair[0]
    )
    spans = ([year for _, year in span] for _, span in consecutive_years)
    predicates = (
        in_period(column, date(span[0], 1, 1), date(span[-1] + 1, 1, 1))
        for span in spans
    )
    return reduce(or_, predicates, lit(False))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the wall-clock hour. ``date_trunc`` would shift hours in a DST gap of the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))
