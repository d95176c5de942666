"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_RANGE = 2**40


def bounded_sample(
    df: DataFrame, row_count: int, sample_size: int, key: Column
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``key`` hashes, in hash order, regardless of partitioning.

    Rows that are very unlikely to be selected are filtered out first, so that each task need not emit a full sample.
    """
    key_hash = pmod(xxhash64(key, lit("sample")), lit(HASH_RANGE))
    prefilter_fraction = (2 * sample_size + 100) / max(row_count, 1)
    return (
        df.where(key_hash < prefilter_fraction * HASH_RANGE)
        .orderBy(key_hash)
        .limit(sample_size)
    )
