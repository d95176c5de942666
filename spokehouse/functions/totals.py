"""Sum and ratio helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from spokehouse.model.table import MONEY_TOTAL


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, ignoring nulls. The result is null if all amounts are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
