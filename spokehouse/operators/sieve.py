"""A single-hash Bloom filter that prunes non-matching rows of a large table before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from spokehouse.operators.hot_keys import fits_broadcast
from spokehouse.sources.scratch import snapshot

WORD_BITS = 64
KEYS_PER_WORD = 4
# The bitmap is sent to every task, so cap it at 8 MB. Hitting the cap only raises the false positive rate.
MAX_WORDS = 2**20


def might_match(target_df: DataFrame, batch_df: DataFrame, *keys: str) -> Column:
    """Return a predicate that is true for all target rows whose ``keys`` are in the batch, with few false positives.

    It looks up the key's hash in a bitmap and is null-safe. If the batch's keys can be broadcast, the target is not
    shuffled anyway, so the predicate is always true. ``batch_df`` is read twice, so pass a snapshot.
    """
    if fits_broadcast(batch_df.select(*keys)):
        return lit(True)
    num_words = min(batch_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(*keys)
    bit_index = pmod(key_hash, lit(num_words * WORD_BITS))
    word_index = call_function("div", bit_index, lit(WORD_BITS))
    bit_offset = (bit_index % WORD_BITS).cast("int")
    # Cast to the target's types so that both sides hash the join key identically.
    batch_keys = batch_df.select(
        *(
            col(name).try_cast(target_df.schema[name].dataType).alias(name)
            for name in keys
        )
    )
    bitmasks = batch_keys.select(
        word_index.alias("word"),
        call_function("shiftleft", lit(1).cast("bigint"), bit_offset).alias("bits"),
    )
    zero_words = batch_df.sparkSession.range(num_words).selectExpr("id", "0L")
    bitmap_words = (
        bitmasks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    bitmap = snapshot(
        bitmap_words.selectExpr("sort_array(collect_list(struct(word, bits))).bits"),
        target_df.sparkSession,
    )
    return getbit(get(bitmap.scalar(), word_index.cast("int")), bit_offset) == 1
