"""Heavy hitter detection that avoids shuffling the long tail of infrequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot

NUM_COUNTERS = 4096


def find_heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Return the values that occur in at least ``1 / one_in`` of the rows.

    The result has ``column_name``, ``key_value``, ``count`` and ``total``. The first pass counts rows in a fixed
    number of hash buckets per column, as in a count-min sketch. A bucket never undercounts, so the second pass
    only needs exact counts for the values in heavy buckets. Each column has at most ``one_in`` such buckets.
    """

    def hash_to_bucket(column: str) -> Column:
        return pmod(xxhash64(column), lit(NUM_COUNTERS)).alias("_counter")

    is_heavy = col("count") * one_in >= col("total")
    hashed = df.select(
        inline(
            array(
                *(
                    struct(lit(c).alias("column_name"), hash_to_bucket(c))
                    for c in columns
                )
            )
        )
    )
    heavy_buckets = snapshot(
        hashed.groupBy("column_name", "_counter")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("column_name")))
        .where(is_heavy)
        .drop("count")
    )
    candidates = union_all(
        df.select(hash_to_bucket(column), column)
        .join(broadcast(heavy_buckets.where(col("column_name") == column)), "_counter")
        .select("column_name", col(column).cast("string").alias("key_value"), "total")
        for column in columns
    )
    return (
        candidates.groupBy("column_name", "key_value", "total").count().where(is_heavy)
    )
