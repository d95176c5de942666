"""Ride and repair job durations, computed with exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, datediff, lit, when
from pyspark.sql.types import DecimalType

SECONDS = DecimalType(18, 6)
SECONDS_TOTAL = DecimalType(26, 6)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast(SECONDS)


def rounded_minutes(seconds: Column) -> Column:
    """Convert seconds or an interval to whole minutes, rounding half away from zero.

    The rounding boundary is a whole second, so truncating fractional seconds first does not affect the result
    and allows integer arithmetic.
    """
    whole_seconds = seconds.cast("bigint")
    return call_function(
        "div", whole_seconds + when(whole_seconds < 0, -30).otherwise(30), lit(60)
    )


def ride_seconds() -> Column:
    """Return the exact rental duration in seconds, or null for an open rental."""
    return seconds_between(col("start_time"), col("end_time"))


def ride_minutes() -> Column:
    """Return the rental duration rounded to whole minutes, or null for an open rental."""
    return rounded_minutes(col("end_time") - col("start_time"))


def is_completed_ride() -> Column:
    """Check whether a rental is closed and has a positive duration."""
    return col("end_time") > col("start_time")


def job_days() -> Column:
    """Return the repair job duration in days: 0 for a same-day job, null for an open job."""
    return datediff("date_end", "date_start")
