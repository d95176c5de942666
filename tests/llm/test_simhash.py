import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from spokehouse.llm.dedup import golay
from spokehouse.llm.dedup.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    simhash,
    simhash_groups,
)
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    connected_components,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_golay_code_is_perfect(spark):
    words_df = spark.range(0, 2**23, 997).selectExpr("id AS word", "id AS index")
    nearest, candidates = (
        collect_sorted(golay.explode_codewords(words_df, "index", radius))
        for radius in (golay.COVERING_RADIUS, golay.LIST_DECODING_RADIUS)
    )
    assert [word for word, _ in nearest] == list(range(0, 2**23, 997))
    assert all(
        (word ^ index << 11 ^ golay.syndrome(index << 11)).bit_count() <= 3
        for word, index in nearest
    )
    assert set(nearest) <= set(candidates) and set(
        Counter(word for word, _ in candidates).values()
    ) == {1, 6}


def test_fingerprints_match_reference(spark):
    fingerprints_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", simhash(col("text"))
    )
    assert collect_sorted(fingerprints_df) == [
        (doc_id, signed(plain_simhash(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_links_cover_all_one_and_two_bit_flips(spark):
    rng = random.Random(0)
    flip_masks = [1 << low | 1 << high for low in range(64) for high in range(low, 64)]
    pairs = {
        tuple(sorted([signed(base := rng.getrandbits(64)), signed(base ^ mask)]))
        for mask in flip_masks
    }
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for pair in pairs for fingerprint in pair], "bits bigint"
    )
    assert set(collect_sorted(fingerprint_links(fingerprints_df, "bits", 2))) == pairs


@pytest.mark.parametrize("distance", range(6))
def test_links_in_skewed_buckets_match_brute_force(spark, configure, distance):
    configure(NO_BROADCAST_SETTINGS)
    rng = random.Random(distance)
    cluster_centers = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(cluster_centers)
        ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(300)
    }
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    fingerprints_df = create_small_df(
        spark, zip(map(signed, fingerprints)), "bits bigint"
    )
    links_df = fingerprint_links(fingerprints_df, "bits", distance, tile_rows=9)
    assert set(collect_sorted(links_df)) == {
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    }


def test_rejects_hamming_distance_above_limit(spark):
    with pytest.raises(ValueError, match="6 differing bits"):
        fingerprint_links(spark.range(1), "id", 6)


def test_groups_match_brute_force(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    texts = (
        [f"{prose(n % 4, 400)} {prose(n, n % 7)}" for n in range(80)]
        + [prose(9, 30)] * 40
        + EDGE_CASE_TEXTS[:8]
    )
    fingerprints = list(map(plain_simhash, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = connected_components(len(texts), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in enumerate(expected)
    )
    groups_df = simhash_groups(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (5, "a"),
        (5, "a"),
        (7, "A"),
        (7, "other"),
        (8, None),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    groups = collect_sorted(simhash_groups(documents_df), "doc_id", "component_id")
    assert groups == [(None, None), (None, 5), (5, 5), (5, 5), (7, 5), (7, 7), (8, 8)]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (5, "a"),
        (7, "other"),
        (8, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
