import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from spokehouse.llm.dedup.edit_distance import definitely_within_edits, within_edits
from spokehouse.llm.dedup.lines import dedup_lines
from spokehouse.sources.frames import create_small_df
from spokehouse.sources.scratch import new_scratch_path, scratch_scope
from tests.building import collect_sorted
from tests.llm.corpora import make_documents_df, prose
from tests.watching import watched


def test_long_lines_shuffle_far_fewer_rows_than_characters(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [prose(seed, 100) for seed in range(200)]
    with watched(spark) as metrics:
        assert dedup_lines(make_documents_df(spark, enumerate(texts))).where(
            "lines_kept = 1"
        ).count() == len(texts)
    assert metrics.shuffled_rows < sum(map(len, texts)) / 10


def test_already_matched_near_duplicates_are_not_compared_pairwise(spark):
    line = prose(0, 450)
    # Synthetic data: each variant has a marker of varying length inserted at a different position.
    texts = [
        line,
        *(f"{line[:pos]}{'#' * (1 + pos % 11)}{line[pos:]}" for pos in range(30, 130)),
    ]
    with watched(spark) as metrics:
        assert (
            dedup_lines(make_documents_df(spark, enumerate(texts)))
            .where("lines_kept = 1")
            .count()
            == 1
        )
    assert metrics.written_rows < 20 * len(texts)


@pytest.mark.parametrize(
    "passage", [prose(0, 200)[:800], "Ride on. " * 250], ids=["prose", "refrain"]
)
def test_shared_passage_is_not_matched_at_every_offset(spark, passage):
    # Synthetic data: lines that share a suffix but differ too much to match.
    texts = [prose(seed, 200)[: 500 + seed] + passage for seed in range(1, 61)]
    with watched(spark) as metrics:
        assert dedup_lines(make_documents_df(spark, enumerate(texts))).where(
            "lines_kept = 1"
        ).count() == len(texts)
    assert metrics.written_rows < len(texts) * len(passage) / 10


def test_scratch_space_retains_only_line_numbers(spark):
    texts = [prose(seed, 100) for seed in range(500)]
    with scratch_scope(spark):
        deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
        files = Path(urlparse(new_scratch_path(spark, "any")).path).parent.rglob(
            "*.parquet"
        )
        assert (
            0 < sum(file.stat().st_size for file in files) < sum(map(len, texts)) / 10
        )
        assert deduped_df.where("lines_kept = 1").count() == len(texts)


def test_inserted_passage_does_not_require_full_comparison(spark):
    line = prose(0, 1000)
    variant = f"#{line[:2000]}{prose(1, 50)}{line[2000:]}#"
    pairs_df = create_small_df(
        spark, [(line, variant), (variant, line)], "a string, b string"
    )
    assert (
        pairs_df.where(
            definitely_within_edits(col("a"), col("b"), lit(len(line) // 12))
        ).count()
        == 2
    )


def test_chunked_comparison_never_underestimates_edit_distance(spark):
    rng, rows = random.Random(0), []
    for seed in range(400):
        # Synthetic data: replace random substrings of each line.
        line = variant = (
            prose(seed, rng.randint(20, 150)) if seed % 10 else "aé🚲" * seed
        )
        for _ in range(rng.randint(1, 12)):
            pos = rng.randint(0, len(variant))
            replacement = "é🚲 ba ce"[: rng.randint(0, 8)] * rng.randint(1, 5)
            variant = variant[:pos] + replacement + variant[pos + rng.randint(0, 40) :]
        rows.append((line, f"#{variant}"))
    a, b = col("a"), col("b")
    distance = levenshtein(a, b)
    checks = (
        within_edits(a, b, distance),
        within_edits(a, b, distance - 1),
        definitely_within_edits(a, b, distance - 1),
    )
    result_df = (
        create_small_df(spark, rows, "a string, b string")
        .select(*checks)
        .toDF("at", "below", "evidently_below")
    )
    assert set(collect_sorted(result_df)) == {(True, False, False)}


def test_lines_with_repeated_words_do_not_require_full_comparison(spark):
    # Synthetic data: each word repeats many times, and the variant has a few markers inserted.
    line = "".join(f"{word} " * 60 for word in prose(0, 40).split())
    variant = (
        "".join(f"#{line[pos : pos + 1000]}" for pos in range(0, len(line), 1000)) + "#"
    )
    pairs_df = create_small_df(
        spark, [(line, variant), (variant, line)], "a string, b string"
    )
    assert (
        pairs_df.where(
            definitely_within_edits(col("a"), col("b"), lit(len(line) // 12))
        ).count()
        == 2
    )


def test_index_too_large_for_one_task_is_partitioned(spark, monkeypatch):
    monkeypatch.setattr("spokehouse.llm.dedup.passages.INDEX_BYTES", 1_200_000)
    lines = [prose(seed, 100)[:300] for seed in range(1500)]
    # Synthetic data: near-duplicates that differ at both ends, so only the index can find them.
    texts = [*lines, *(f"#{line[1:-1]}#" for line in lines[:100])]
    with watched(spark) as metrics:
        removed_ids = collect_sorted(
            dedup_lines(make_documents_df(spark, enumerate(texts))).where(
                "lines_removed = 1"
            ),
            "doc_id",
        )
    assert removed_ids == [(doc_id,) for doc_id in range(len(lines), len(texts))]
    assert 0 < metrics.most_hashed_bytes < 5_000_000


def test_hot_segment_exceeding_index_limit_is_not_hashed(spark, monkeypatch):
    monkeypatch.setattr("spokehouse.llm.dedup.passages.INDEX_BYTES", 500_000)
    # Synthetic data: a large cluster of near-duplicates, one more that differs at both ends, and an unrelated line.
    cluster = [
        f"Printed by the nightly job as page {page:04d} of the manual for the cargo bicycle"
        for page in range(6500)
    ]
    texts = [*cluster, f"#{cluster[-1][1:-1]}#", prose(0, 50)[:75]]
    with watched(spark) as metrics:
        retained_ids = collect_sorted(
            dedup_lines(make_documents_df(spark, enumerate(texts))).where(
                "lines_kept = 1"
            ),
            "doc_id",
        )
    assert retained_ids == [(0,), (len(texts) - 1,)]
    assert metrics.most_hashed_bytes < 5_000_000


def test_strings_without_long_common_substring_are_compared_exactly(spark):
    line = prose(0, 100)[:400]
    # Synthetic data: every eighth character is replaced.
    variant = "".join(char if pos % 8 else "#" for pos, char in enumerate(line))
    checks = (within_edits(col("a"), col("b"), lit(limit)) for limit in (50, 49))
    result_df = create_small_df(
        spark, [(line, variant), (variant, line)], "a string, b string"
    ).select(*checks)
    assert collect_sorted(result_df.toDF("at", "below")) == [(True, False)] * 2
