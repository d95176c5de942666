import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from spokehouse.llm.merkle import NODE, compare_trees, merkle_tree
from spokehouse.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

PARAGRAPHS = [f"{prose(seed, 12)} 🚲" for seed in range(3000)]


def collect_tree_diffs(spark, pairs: list[tuple]) -> list:
    pairs_df = with_conflicting_columns(
        create_small_df(spark, pairs, "old string, new string")
    )
    trees_df = pairs_df.select(
        merkle_tree(col("old")).alias("old"), merkle_tree(col("new")).alias("new")
    )
    return (
        trees_df.withColumn("diff", compare_trees(col("old"), col("new")))
        .select("old", "new", "diff.*")
        .collect()
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "ab",
        "a\n\nb",
        "a. bc",
        "a. \nbc",
    ]
    pairs = [(old, new) for old in texts for new in texts]
    for (old, new), row in zip(pairs, collect_tree_diffs(spark, pairs), strict=True):
        texts_equal = (old or "") == (new or "")
        assert (row.old.root == row.new.root) == texts_equal and 0 <= row.likeness <= 1
        assert not texts_equal or (row.likeness, row.removed, row.added) == (1, [], [])


def test_diff_spans_locate_edited_paragraphs(spark):
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(
        ["A new start.", *PARAGRAPHS[:1000], "Rewritten.", *PARAGRAPHS[1002:-1]]
    )
    [row] = collect_tree_diffs(spark, [(old, new)])
    assert [old[start:end] for start, end in row.removed] == [
        "\n".join([*PARAGRAPHS[1000:1002], ""]),
        PARAGRAPHS[-1],
    ]
    assert [new[start:end] for start, end in row.added] == [
        "A new start.\n",
        "Rewritten.\n",
    ]


def test_diff_isolates_edited_sentence_in_long_paragraph(spark):
    sentences = [prose(seed, 12) for seed in range(1000)]
    old = " ".join(sentences)
    new = " ".join([*sentences[:400], "Is it? 是。", *sentences[401:]]).replace(
        "。 ", "。"
    )
    [row] = collect_tree_diffs(spark, [(old, new)])
    assert [old[start:end] for start, end in row.removed] == [
        f"{sentences[400]} "
    ] and row.likeness > 0.99
    assert [new[start:end] for start, end in row.added] == ["Is it? 是。"]


def test_inserted_paragraph_changes_few_nodes(spark):
    [row] = collect_tree_diffs(
        spark, [("\n".join(PARAGRAPHS), "\n".join(["A new start.", *PARAGRAPHS]))]
    )
    old_nodes, new_nodes = (
        set(NODE.iter_unpack(tree.nodes)) for tree in (row.old, row.new)
    )
    assert len(old_nodes) > 3300 and len(new_nodes - old_nodes) < 15


def test_similarity_matches_direct_sentence_comparison(spark):
    rng = random.Random(0)
    base_docs = [
        rng.choices(["", *PARAGRAPHS[:20]], k=rng.randint(1, 200)) for _ in range(100)
    ]
    pairs = [
        (
            lines,
            lines[: rng.randint(0, 200)] + rng.choice(base_docs)[: rng.randint(1, 50)],
        )
        for lines in base_docs
    ]
    rows = collect_tree_diffs(
        spark, [("\n".join(old), "\n".join(new)) for old, new in pairs]
    )
    for pair, row in zip(pairs, rows, strict=True):
        old, new = (
            [
                sentence
                for line in lines
                for sentence in re.split(r"(?<=\. )", f"{line}\n")
            ]
            for lines in pair
        )
        shared_text = "".join((Counter(old) & Counter(new)).elements())
        assert row.likeness == pytest.approx(
            2 * len(shared_text) / len("".join(old + new))
        )


def test_comparison_with_null_tree_returns_null(spark):
    tree = merkle_tree(col("text"))
    null_tree = when(col("doc_id") == 2, tree)
    assert make_documents_df(spark, [(1, "a")]).select(
        compare_trees(tree, null_tree)
    ).first() == (None,)


def test_empty_input_returns_no_rows(spark):
    assert collect_tree_diffs(spark, []) == []
