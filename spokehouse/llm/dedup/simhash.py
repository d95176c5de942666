"""Near-duplicate document detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. By the pigeonhole principle, similar fingerprints nearly match on some
pair of adjacent segments: at Hamming distance 2, one segment is identical and the next differs by at most one bit.
Each such pair forms a join key. A segment that must tolerate bit differences is decoded to the indices of nearby Golay
codewords, producing several keys. Candidate pairs from the join are then filtered by exact Hamming distance, so there
are no false negatives or false positives.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, product, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokehouse.llm.columns import named, unwrap_rows, utf8_bytes, wrap_rows
from spokehouse.llm.dedup import golay
from spokehouse.llm.dedup.components import component_ids
from spokehouse.llm.tiles import assign_tiles
from spokehouse.llm.workers import apply_row_udf
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.sources.scratch import snapshot

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16
# (bit offset, width) of each segment. Every segment fits in a Golay word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Bit differences tolerated in each of a join key's two segments, ordered from most to least selective.
TOLERANCES = ((0, 1), (1, 1), (1, 2), (2, 2))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than ``shingle_words`` words forms
    a single shingle. Null, empty or whitespace-only text has fingerprint 0.
    """
    return apply_row_udf(
        partial(_fingerprint, shingle_words), "bigint", utf8_bytes(text)
    )


def simhash_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all null and empty
    documents share a component. The output has one row per input row, including duplicates; empty input gives empty
    output. A null id is the minimum only if the component has no other id. Text is never truncated, and other columns
    are ignored.
    """
    fingerprint = simhash(named(text_column), shingle_words)
    members = snapshot(
        documents.select(named(id_column).alias("id"), fingerprint.alias("node"))
    )
    nodes = snapshot(members.groupBy("node").agg(F.min("id").alias("first_id")))
    components = component_ids(nodes, fingerprint_links(nodes, "node", max_distance))
    groups = nodes.join(components, "node", "left").select(
        "node", coalesce("component_id", "first_id").alias("smallest")
    )
    return lookup(members, groups, ["node"], hot=HotKeys(members, "id")).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum id in each ``simhash_groups`` component.

    Exactly one row per component is kept. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    doc_id = named(id_column)
    text = named(text_column)
    row_key = struct(
        doc_id.isNull().alias("is_null"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    rows = wrap_rows(documents, identity=row_key, text=text)
    groups = simhash_groups(rows, "identity", "text", shingle_words, max_distance)
    duplicates = snapshot(groups.where("identity != component_id").select("identity"))
    return unwrap_rows(
        rows.drop("text")
        .join(duplicates, "identity", "left_anti")
        .dropDuplicates(["identity"]),
        {},
    )


def fingerprint_links(
    fingerprints: DataFrame, column: str, max_distance: int, tile_rows: int = 1000
) -> DataFrame:
    """Return fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance``, once per shared join key.

    Distances up to 5 are supported. The distance bounds the pairs per fingerprint regardless of corpus size (2,080 at
    distance 2). Pass a snapshot, because the input is scanned several times.
    """
    tolerances = _select_tolerances(max_distance)
    value = col("value")
    segments = [
        shiftrightunsigned(value, offset).bitwiseAND(2**width - 1)
        for offset, width in SEGMENTS
    ]
    pairs = (
        struct(
            lit(index).alias("segment"),
            segments[index - 1].alias("first"),
            segments[index].alias("second"),
        )
        for index in range(len(segments))
    )
    entries = probes = fingerprints.select(named(column).alias("value")).select(
        value, inline(array(*pairs))
    )
    for word_column, tolerance in zip(("first", "second"), tolerances, strict=True):
        if tolerance:
            entries = golay.explode_codewords(
                entries,
                word_column,
                golay.COVERING_RADIUS if tolerance == 1 else golay.LIST_DECODING_RADIUS,
            )
            probes = golay.explode_codewords(
                probes, word_column, golay.LIST_DECODING_RADIUS
            )

    key = (
        (col("segment") * 2**golay.WORD_BITS + col("first")) * 2**golay.WORD_BITS
        + col("second")
    ).alias("key")
    probes, entries = assign_tiles(
        probes.select(key, value),
        entries.select(key, value),
        ["key"],
        "value",
        tile_rows,
    )
    candidates = probes.withColumnRenamed("value", "a").join(
        entries.withColumnRenamed("value", "b"), ["key", "tile"]
    )
    return candidates.where(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _select_tolerances(max_distance: int) -> tuple[int, int]:
    """Return the most selective tolerances that guarantee a shared key for any distribution of the differing bits."""
    distributions = [
        bits
        for bits in product(range(max_distance + 1), repeat=len(SEGMENTS))
        if sum(bits) == max_distance
    ]
    for first, second in TOLERANCES:
        if all(
            any(bits[i - 1] <= first and bits[i] <= second for i in range(len(bits)))
            for bits in distributions
        ):
            return first, second
    raise ValueError(
        f"keys of two Golay words cannot bridge {max_distance} differing bits"
    )


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(shingle_size)), strict=False
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
