import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from spokehouse.llm.tokens.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from spokehouse.llm.tokens.packing_plan import (
    SumIndex,
    best_fit_decreasing,
    plan_sequences,
)
from spokehouse.llm.tokens.word_ids import ID_TYPE, CachingEncoder
from spokehouse.sources.scratch import snapshot
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    tokenizer_file,
    with_conflicting_columns,
)

COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 12))


def assert_gapless(packed_df, capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(COUNTS_STRATEGY)
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pieces, gap, num_sequences in plan_sequences(counts, 30):
        assert sum(pieces.elements()) + gap == 30 and gap >= 0 and num_sequences > 0
        assigned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert assigned_counts == counts


@given(COUNTS_STRATEGY, st.integers(1, 30))
def test_index_finds_complement_iff_remaining_pieces_contain_one(counts, gap):
    index = SumIndex(counts, 30)
    for length, count in counts.items():
        index.take(length, count - count % 3)
    remaining = Counter({length: count % 3 for length, count in counts.items()})
    reachable = {(0, 0)}
    for length in remaining.elements():
        reachable |= {
            (size + 1, total + length) for size, total in reachable if size < 3
        }
    complement = index.complement(gap)
    assert len(complement) == min(
        (size for size, total in reachable if total == gap), default=0
    )
    assert Counter(complement) <= remaining and sum(complement) in (0, gap)


@given(COUNTS_STRATEGY)
def test_best_fit_on_counts_matches_per_piece_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=None)
        gaps.append(
            (30 if best_gap is None else gaps.pop(gaps.index(best_gap))) - length
        )
    assert sorted(gaps) == [
        gap
        for _, gap, num_sequences in best_fit_decreasing(counts, 30)
        for _ in range(num_sequences)
    ]


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 60, 27: 60, 26: 60, 23: 120}
    assert sum(pattern.sequences for pattern in best_fit_decreasing(counts, 100)) == 110
    assert sum(pattern.sequences for pattern in plan_sequences(counts, 100)) == 90


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 500_000).astype(int) % 4096 + 1
    counts = {
        length: count * 99_991 for length, count in Counter(lengths.tolist()).items()
    }
    patterns = plan_sequences(counts, 4096)
    assert len(patterns) < 3 * 4096
    assert (
        sum(pattern.sequences for pattern in patterns)
        < 1.0001 * lengths.sum() * 99_991 / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_after_cache_eviction(monkeypatch, name):
    monkeypatch.setattr("spokehouse.llm.tokens.word_ids.REMEMBERED_WORDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(tokenizer.to_str())
    for texts in (EDGE_CASE_TEXTS[1:], EDGE_CASE_TEXTS[:0:-1], [""]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(["skipped", *texts], pa.binary())[1:]).to_pylist()
            == expected
        )


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "a " * 511), (None, "a " * 512)]
    pieces_df = split_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        path,
        capacity=512,
        end_id=1,
    )
    packed_df = snapshot(pack_pieces(snapshot(pieces_df), 512))
    assert_gapless(packed_df, 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in packed_df.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id]) == 512 * piece.piece
            and piece.offset in sequence.offsets
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(sequence.ids, ID_TYPE)[
            piece.offset :
        ][: piece.length].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def test_packing_skewed_lengths_and_duplicate_rows_is_independent_of_partitioning(
    spark, configure
):
    pieces_df = spark.range(3000).selectExpr(
        "id div 2 AS n", "if(id % 6 < 2, 7, id div 2 % 64 + 1) AS length"
    )
    expected = collect_sorted(pack_pieces(pieces_df.coalesce(1), 64))
    configure({"spark.sql.shuffle.partitions": "50"})
    packed_df = pack_pieces(pieces_df.repartition(7), 64)
    assert assert_gapless(packed_df, 64) <= 1.01 * math.ceil(
        sum(row[1] for row in expected) / 64
    )
    assert collect_sorted(packed_df) == expected


def test_skewed_length_is_distributed_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    packed_df = pack_pieces(
        spark.range(30_000).selectExpr(
            "id", "if(id % 3 = 0, 7, id % 500 + 1) AS length"
        ),
        512,
    )
    assert (
        max(
            count
            for _, count in collect_sorted(
                packed_df.groupBy(spark_partition_id()).count()
            )
        )
        < 3 * 30_000 / 40
    )


def test_packing_preserves_input_columns(spark):
    assert_conflicting_columns_preserved(
        pack_pieces(with_conflicting_columns(spark.range(1, 5).toDF("length")), 4)
    )


@pytest.mark.parametrize("length", ["0", "5", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 4)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_documents(
                make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json"), 8, 1
            ),
            8,
        ).count()
        == 0
    )
