import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokehouse.llm.quality import (
    BLOCK_BYTES,
    CompressionDictionaries,
    Example,
    fit_quality_model,
)
from spokehouse.llm.queries import quality_scores, read_table
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text."""
    return (
        random.Random(seed)
        .choice(["!! ", " | ", "$$$ "])
        .join(prose(seed, words).upper().split())
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def score_texts(spark, model, texts) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in collect_sorted(scored_df)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, (prose if n % 4 else junk)(n, 20 + n)) for n in range(400)]
    return make_documents_df(spark, rows), make_labels_df(
        spark, [(n, min(n % 4, 1)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus, sample_documents=80)


def test_classifies_unseen_texts_of_any_length(spark, model):
    lengths = [15, 200, 50_000]
    assert (
        min(
            score_texts(spark, model, [prose(1000, num_words) for num_words in lengths])
        )
        > 0.9
    )
    assert (
        max(score_texts(spark, model, [junk(1000, num_words) for num_words in lengths]))
        < 0.1
    )


def test_score_reflects_entire_text(spark, model):
    assert score_texts(spark, model, [prose(1000, 2000) + junk(1000, 30_000)])[0] < 0.1


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, corpus, model):
    docs_df, labels_df = corpus
    docs_df = docs_df.union(docs_df.limit(50)).union(
        make_documents_df(spark, [(None, "no id"), (500, None), (501, "other label")])
    )
    labels_df = labels_df.union(labels_df).union(
        make_labels_df(spark, [(None, 1), (500, None), (501, 7), (999, 0)])
    )
    noisy_corpus = with_conflicting_columns(docs_df).repartition(
        5
    ), with_conflicting_columns(labels_df)
    assert fit_quality_model(*noisy_corpus, sample_documents=80) == model


def test_fits_and_scores_edge_case_texts(spark):
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))])
    scores = score_texts(
        spark,
        fit_quality_model(
            make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), labels_df
        ),
        EDGE_CASE_TEXTS,
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_detects_low_quality_text_with_too_few_examples_to_fill_dictionary(
    spark, medium_exports
):
    held_out_df = quality_scores(spark, medium_exports).where("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, medium_exports, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        collect_sorted(labelled_df.groupBy("quality").avg("predicted"))
    )
    assert keep_rate_by_label[0] < 0.15 and keep_rate_by_label[1] > 0.95


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            Example,
            st.booleans(),
            st.lists(st.binary(min_size=1, max_size=BLOCK_BYTES), max_size=8),
        )
    )
)
def test_training_on_arbitrary_blocks_yields_finite_margins(examples):
    margins = CompressionDictionaries.train(examples).margins(
        [[b"text"], *(example.blocks for example in examples)]
    )
    assert np.isfinite(margins).all()


def test_learns_class_containing_only_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(n, "spam " * 900 if n % 2 else prose(n, 300)) for n in range(200)]
    )
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    spam_score, clean_score = score_texts(
        spark, model, ["spam " * 900, prose(1000, 300)]
    )
    assert spam_score < 0.5 < clean_score


@pytest.mark.parametrize(("marks", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_when_a_class_is_missing(spark, corpus, marks, score):
    assert score_texts(
        spark,
        fit_quality_model(corpus[0], make_labels_df(spark, marks)),
        [None, "text"],
    ) == [score, score]


def test_empty_input_returns_no_rows(spark, corpus):
    assert (
        score_texts(
            spark, fit_quality_model(make_documents_df(spark, []), corpus[1]), []
        )
        == []
    )
