"""Not-null, unique and foreign key constraint checks over whole tables. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.errors import LoadRefused
from spokehouse.model.table import Table
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.sources.frames import union_all


def find_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a null in a required column. Parquet null counts let the scan skip files without nulls."""
    return df.where(
        " OR ".join(
            f"`{field.name}` IS NULL" for field in table.fields if field.required
        )
    )


def find_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``columns`` with their ``count``. Nulls never count as duplicates."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .count()
        .where(col("count") > 1)
    )


def find_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return child rows with no matching parent row. Null foreign keys are allowed."""
    return lookup(
        child_df.where(col(foreign_key).isNotNull()),
        parent_df.select(foreign_key),
        [foreign_key],
        "left_anti",
        hot,
    )


def raise_on_violations(checks: dict[str, DataFrame]) -> None:
    """Count the violations of all checks in one query and raise ``LoadRefused`` if there are any."""
    all_violations = union_all(
        violations.select(lit(rule).alias("rule"))
        for rule, violations in checks.items()
    )
    if violation_counts := all_violations.groupBy("rule").count().collect():
        raise LoadRefused(
            "; ".join(
                f"{rule} ({count} found)" for rule, count in sorted(violation_counts)
            )
        )
