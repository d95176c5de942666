import random
from itertools import product

import pytest
from pyspark.sql.functions import arrays_overlap, bit_count, col, explode, expr, lit

from spokehouse.llm.dedup.edit_distance import (
    FLIPS_PER_EDIT,
    bounded_edit_distance,
    bigram_parities,
    subsequence_hashes,
)
from spokehouse.llm.dedup.lines import Tolerance, dedup_lines
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    edit_distance,
    prose,
    with_conflicting_columns,
)
from tests.watching import watched

LETTERS = "abé🚲"
TEMPLATE = "'The checksum of the file is ' || md5(string(id))"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def deduplicate_lines_brute_force(texts: list[str], tolerance: Tolerance) -> list[str]:
    seen_lines = set()

    def should_keep(line: str) -> bool:
        def is_near_duplicate(other: str) -> bool:
            max_edits = min(len(line), len(other)) // tolerance.chars_per_edit
            if tolerance.max_edits is not None:
                max_edits = min(max_edits, tolerance.max_edits)
            return (
                abs(len(line) - len(other)) <= max_edits
                and edit_distance(line, other) <= max_edits
            )

        if not line:
            return True
        is_new = not any(map(is_near_duplicate, seen_lines))
        seen_lines.add(line)
        return is_new

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_full_matrix(spark, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, limit + 4)))
        for text in texts
    ]
    pairs += [("", ""), ("", "a"), ("a", "")]
    a, b = col("a"), col("b")
    hamming_distance = bit_count(bigram_parities(a).bitwiseXOR(bigram_parities(b)))
    result_df = create_small_df(spark, pairs, "a string, b string").select(
        a, b, bounded_edit_distance(a, b, limit), hamming_distance
    )
    for source, target, distance, flipped_bits in result_df.collect():
        assert distance == min(edit_distance(source, target), limit + 1)
        assert flipped_bits <= FLIPS_PER_EDIT * edit_distance(source, target)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_texts_within_edit_limit_share_subsequence_hash(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("abcdefgé🚲", k=rng.randint(0, 40))) for _ in range(1500)
    ]
    pairs_df = create_small_df(
        spark,
        [(text, apply_random_edits(rng, text, limit)) for text in texts],
        "a string, b string",
    )
    assert pairs_df.where(
        arrays_overlap(*(subsequence_hashes(col(side), limit) for side in "ab"))
    ).count() == len(texts)


def test_subsequence_hashes_rarely_collide_for_templated_lines(spark):
    hashes_df = spark.range(3000).select(
        explode(subsequence_hashes(expr(TEMPLATE), 2)).alias("strand")
    )
    assert (
        hashes_df.groupBy("strand")
        .count()
        .selectExpr("sum(count * (count - 1))")
        .first()[0]
        < 3000**2 / 100
    )


def test_edit_distance_propagates_null(spark):
    assert collect_sorted(
        spark.range(1).select(
            bounded_edit_distance(lit("a"), lit(None).cast("string"), 2)
        )
    ) == [(None,)]


@pytest.mark.parametrize(
    "tolerance",
    [
        Tolerance(),
        Tolerance(0),
        Tolerance(2),
        Tolerance(1, 1),
        Tolerance(3, 5),
        Tolerance(None, 1),
    ],
    ids=str,
)
def test_similarity_join_matches_brute_force(spark, configure, tolerance):
    configure(NO_BROADCAST_SETTINGS)
    rng = random.Random(1)
    base_lines = ["".join(rng.choices(LETTERS, k=length)) for length in range(1, 41)]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(5)
        )
        for _ in range(80)
    ]
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)).repartition(5),
        tolerance=tolerance,
        tile_rows=3,
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == list(
        enumerate(deduplicate_lines_brute_force(texts, tolerance))
    )


def test_removes_long_line_with_one_word_changed(spark):
    words = prose(0, 50).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join([*words[:25], "workshop", *words[26:]])),
        (3, prose(1, 50)),
    ]
    assert collect_sorted(
        dedup_lines(make_documents_df(spark, rows)), "doc_id", "lines_removed"
    ) == [(1, 0), (2, 1), (3, 0)]


def test_edit_limit_scales_with_line_length_and_is_exact(spark):
    texts, expected = [], []
    for seed, (length, edit_type, extra_edits) in enumerate(
        product([35, 36, 47, 120, 264, 400, 3000], range(3), [0, 1])
    ):
        line, num_edits = prose(seed, length)[:length], length // 12 + extra_edits
        # Synthetic data: substitute or insert markers at evenly spaced positions across the whole line.
        edit_positions = {
            edit * (length - 1) // (num_edits - 1) for edit in range(num_edits)
        }
        variant = "".join(
            "🚲" + char * bool(edit_type) if pos in edit_positions else char
            for pos, char in enumerate(line)
        )
        texts += [variant, line] if edit_type == 2 else [line, variant]
        expected += [0, 1 - extra_edits]
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(deduped_df, "doc_id", "lines_removed") == list(
        enumerate(expected)
    )


def test_multi_pass_long_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("spokehouse.llm.dedup.long_lines.PASS_CHARS", 5000)
    rng = random.Random(2)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length)) for length in range(30, 150, 6)
    ] + ["ab" * 40, "a" * 60]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 12))
            for _ in range(4)
        )
        for _ in range(40)
    ]
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(deduped_df, "doc_id", "text") == list(
        enumerate(deduplicate_lines_brute_force(texts, Tolerance()))
    )


@pytest.mark.parametrize(
    "max_parts", [4, 0], ids=["text is shuffled", "probes are shuffled"]
)
def test_partitioned_search_finds_all_matches_at_edit_limit(
    spark, monkeypatch, max_parts
):
    for name, value in {
        "CHARS_PER_ZONE": 100,
        "CHARS_PER_PART": 20_000,
        "MAX_PARTS": max_parts,
    }.items():
        monkeypatch.setattr(f"spokehouse.llm.dedup.passages.{name}", value)
    rng, texts, expected = random.Random(3), [], []
    for length in [*range(36, 40)] * 300 + [*range(40, 140)]:
        # Synthetic data: a random line and a variant with roughly the maximum allowed number of edits.
        line = variant = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé中🚲", k=length)
        )
        for _ in range(length // 12 + (rng.random() < 0.2)):
            pos, (replacement, num_deleted) = rng.randrange(len(variant)), rng.choice(
                [("#", 0), ("#", 1), ("", 1)]
            )
            variant = variant[:pos] + replacement + variant[pos + num_deleted :]
        texts += rng.sample([line, variant], 2)
        expected += [
            0,
            int(edit_distance(line, variant) <= min(len(line), len(variant)) // 12),
        ]
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted(deduped_df, "doc_id", "lines_removed") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "doc_id", ["doc_id", "printf('%04d', doc_id)"], ids=["numbers", "strings"]
)
def test_removes_line_matching_only_a_removed_duplicate_at_any_length(spark, doc_id):
    texts, expected = [], []
    for seed, (length, edit_type, extra_edits) in enumerate(
        product([60, 150, 420, 2400], range(3), [0, 1])
    ):
        # Synthetic data: a line, a near-duplicate, and a variant of the near-duplicate that differs at both ends.
        line = prose(seed, length)[:length]
        near_duplicate = f"{line[:22]}§§{line[24:]}"
        num_edits = length // (13 if edit_type == 0 else 12) + extra_edits
        edit_positions = {
            edit * (length - 1) // (num_edits - 1) for edit in range(num_edits)
        }
        variant = "".join(
            ("", "#", f"#{char}")[edit_type] if pos in edit_positions else char
            for pos, char in enumerate(near_duplicate)
        )
        texts += [line, near_duplicate, variant]
        expected += [0, 1, 1 - extra_edits]
    deduped_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)).selectExpr(
            f"{doc_id} AS doc_id", "text"
        )
    )
    assert [
        removed for _, removed in collect_sorted(deduped_df, "doc_id", "lines_removed")
    ] == expected


def test_finds_all_matches_at_edit_limit_in_shifted_and_periodic_text(spark):
    rng, pairs = random.Random(4), []
    for length, period, _ in product([130, 400, 2400], [1, 7, 22, 2400], range(12)):
        # Synthetic data: a repeating pattern, and a variant with all its edits in two bursts and at both ends.
        pattern = "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(period))
        line = variant = (pattern * length)[:length]
        num_edits = length // rng.choice([12, 13]) - rng.randint(1, 2)
        for burst_size in (
            first_size := rng.choice(
                [num_edits, num_edits // 2, rng.randint(0, num_edits)]
            ),
            num_edits - first_size,
        ):
            pos = rng.choice([0, rng.randrange(len(variant) - burst_size)])
            variant = variant[:pos] + rng.choice(
                ["#" * burst_size + variant[pos:], variant[pos + burst_size :]]
            )
        pairs.append(tuple(rng.sample([line, f"§{variant[1:-1]}§"], 2)))
    texts = [text for pair in pairs for text in pair]
    df = make_documents_df(spark, enumerate(texts))
    is_near_duplicate = expr(
        "levenshtein(a.text, b.text, int(least(length(a.text), length(b.text)) / 12)) >= 0"
    )
    duplicates_df = df.alias("a").join(
        df.alias("b"), expr("a.doc_id = b.doc_id + 1") & is_near_duplicate, "left_semi"
    )
    expected = collect_sorted(duplicates_df, "doc_id")
    assert len(pairs) / 2 < len(expected) < len(pairs)
    assert (
        collect_sorted(dedup_lines(df).where("lines_removed = 1"), "doc_id") == expected
    )


def test_does_not_materialise_all_pairs_of_long_templated_lines(spark):
    df = spark.range(600).selectExpr(
        "id AS doc_id", f"{TEMPLATE} || ', as the nightly job has confirmed' AS text"
    )
    with watched(spark) as metrics:
        assert dedup_lines(df).where("lines_kept = 1").count() == 600
    assert metrics.written_rows < 600**2 / 10


def test_keeps_only_first_line_of_near_duplicate_cluster(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "printf('Printed as page %04d of the manual', id) AS text"
    )
    assert collect_sorted(
        dedup_lines(df, tile_rows=500).where("lines_kept > 0"), "doc_id"
    ) == [(0,)]


def test_finds_near_duplicates_among_many_lines_with_common_prefix(spark):
    originals_df = spark.range(3000).selectExpr("id AS doc_id", f"{TEMPLATE} AS text")
    variants_df = originals_df.where("doc_id % 10 = 0").selectExpr(
        "doc_id + 3000", "overlay(text, '#', 40) || '!'"
    )
    deduped_df = dedup_lines(originals_df.union(variants_df))
    assert collect_sorted(
        deduped_df.where("lines_kept > 0"), "doc_id"
    ) == collect_sorted(originals_df, "doc_id")


def test_matches_very_long_lines_with_widely_spaced_edits(spark):
    line = prose(0, 8000)
    rows = [
        (1, line),
        (2, f"#{line[:-9]}#{line[-8:]}"),
        (3, f"{line[:500]}§§§{line[500:]}"),
    ]
    capped_df = dedup_lines(make_documents_df(spark, rows), tolerance=Tolerance(2))
    assert collect_sorted(capped_df, "doc_id", "lines_removed") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted(
        dedup_lines(make_documents_df(spark, rows)), "doc_id", "lines_removed"
    ) == [(1, 0), (2, 1), (3, 1)]


def test_removes_only_duplicate_lines_from_edge_case_texts(spark):
    deduped_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    expected = [
        "same line of text\n" if text and text.startswith("same") else text
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_sorted(deduped_df, "doc_id", "text") == list(enumerate(expected))
    assert collect_sorted(
        deduped_df.where("doc_id IN (0, 1, 2, 8)"), "lines_kept", "lines_removed"
    ) == [(0, 0)] * 3 + [(1, 499)]
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a\nb"), (1, "b\n\nc"), (1, "b\n\nc"), (2, "c\nd"), (2, "e")]
    expected = [(None, "a\nb"), (1, "\nc"), (1, "\nc"), (2, "d"), (2, "e")]
    assert (
        collect_sorted(dedup_lines(make_documents_df(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
