"""Hot key detection and salting for skewed joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from spokehouse.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4
# A key sampled fewer times than this may just be sampling noise.
MIN_SAMPLE_COUNT = 3

Key = tuple[str, ...]


class HotKeys:
    """Detects and salts the join keys of an event table that would each fill over half of a shuffle partition.

    ``df`` must be cheap to re-read. ``row_id`` is the column hashed to distribute a key's rows across salts.
    Pass ``join_columns`` up front to sample them all in a single pass.
    Hot keys are estimated from a sample, but they only affect load balancing, never the join result.
    """

    def __init__(self, df: DataFrame, row_id: str, join_columns: Sequence[str] = ()):
        self._scan, self._row_id = df, row_id
        self._expected = [(column,) for column in join_columns]
        self._hashes_by_salts: dict[Key, dict[int, list[int]]] = {}
        self._most_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)

    def could_skew(self, lookup_df: DataFrame) -> bool:
        """Return whether joining the events to ``lookup_df`` needs a shuffle large enough for skew to matter."""
        return self._is_large and not fits_broadcast(lookup_df)

    def salted(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``_salt`` to both sides, distributing a hot key's rows across salts and replicating its lookup row.

        A key gets salts in proportion to its frequency, so replication adds only a few rows per partition in total.
        The null key always gets the maximum, because it represents all unknown members.
        """
        if tuple(on) not in self._hashes_by_salts:
            self._sample(
                [
                    key
                    for key in {tuple(on), *self._expected}
                    if key not in self._hashes_by_salts
                ]
            )
        # Cast to a common type so that both sides hash the join key identically.
        key_sql = ", ".join(
            f"try_cast(`{name}` AS {df.schema[name].dataType.simpleString()})"
            for name in on
        )
        tiers = [
            (self._most_salts, ["xxhash64(NULL)"]),
            *self._hashes_by_salts[tuple(on)].items(),
        ]
        cases = (
            f"WHEN xxhash64({key_sql}) IN ({', '.join(map(str, hashes))}) THEN {num_salts}"
            for num_salts, hashes in tiers
        )
        num_salts = expr(f"CASE {' '.join(cases)} ELSE 1 END")
        return (
            df.withColumn("_salt", pmod(F.hash(self._row_id), num_salts)),
            lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        )

    @cached_property
    def _is_large(self) -> bool:
        return not fits_broadcast(self._scan.select(self._row_id))

    def _sample(self, keys: Sequence[Key]) -> None:
        """Sample each join key for hot values. Their frequencies sum to at most 1, which bounds their number."""
        hashes = array(*(xxhash64(*key) for key in keys))
        sample = self._scan.sample(SAMPLE_FRACTION, seed=0).select(posexplode(hashes))
        counts_df = sample.select(struct("*").alias("value")).rollup("value").count()
        counts = dict(
            counts_df.orderBy(desc("count"), "value").take(
                len(keys) * self._most_salts // 2 + 1
            )
        )
        sample_size = counts.pop(None, 0) / len(keys)
        hot_hashes = {key: defaultdict(list) for key in keys}
        for (key_index, key_hash), count in counts.items():
            required_salts = self._most_salts * count / sample_size
            if required_salts > 2 and count >= MIN_SAMPLE_COUNT:
                hot_hashes[keys[key_index]][
                    2 ** math.ceil(math.log2(required_salts))
                ].append(key_hash)
        self._hashes_by_salts |= hot_hashes


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(df)
    )


def sources_fit_broadcast(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is small enough to broadcast, ignoring later transformations."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    threshold = _broadcast_threshold(df)
    return all(
        sources.apply(index).stats().sizeInBytes() <= threshold
        for index in range(sources.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return max(
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        0,
    )
