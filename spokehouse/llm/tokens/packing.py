"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Pieces of equal length are interchangeable, so a single packing plan for the corpus is built from a histogram of piece
lengths computed in Spark. Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from spokehouse.llm.columns import named, unwrap_rows, wrap_rows
from spokehouse.llm.dealing import assign_runs, group_sizes, row_hash
from spokehouse.llm.tokens.packing_plan import PackingPattern, plan_sequences
from spokehouse.llm.tokens.word_ids import ID_TYPE, token_ids


def split_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns the document id, zero-based ``piece`` index, ``start`` token offset, ``length`` and ``ids`` in ``token_ids``
    format. Null or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces.
    """
    ids, bytes_per_id = col("ids"), ID_TYPE.itemsize
    encoded = documents.select(
        named(id_column), token_ids(named(text_column), tokenizer_file, end_id)
    )
    token_count = floor(F.length(ids) / bytes_per_id)
    starts = posexplode(sequence(lit(0), token_count - 1, lit(capacity))).alias(
        "piece", "start"
    )
    sliced_ids = ids.substr(
        col("start") * bytes_per_id + 1, lit(capacity * bytes_per_id)
    )
    pieces = encoded.toDF("id", "ids").select("*", starts).withColumn("ids", sliced_ids)
    return pieces.select(
        col("id").alias(id_column), "piece", "start", token_count.alias("length"), ids
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Every row is assigned, including duplicates, and the result is independent of partitioning. Raises an error if a
    length is null or not between 1 and ``capacity``. The input is read multiple times, so pass a snapshot.
    """
    wrapped = wrap_rows(
        pieces, length=named(length_column).cast("bigint"), tie=row_hash(pieces)
    )
    # Map out-of-range lengths to null so that the number of groups is bounded by the capacity.
    lengths = wrapped.select(
        when(col("length").between(1, capacity), col("length")).alias("length")
    )
    patterns = plan_sequences(group_sizes(lengths, "length"), capacity)
    assigned = assign_runs(
        wrapped,
        "length",
        "tie",
        _iter_placement_runs(patterns),
        ["first_sequence", "first_offset", "per_sequence"],
    )
    return unwrap_rows(
        assigned,
        {
            "sequence_id": expr("first_sequence + place div per_sequence"),
            "offset": expr("first_offset + place % per_sequence * length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _iter_placement_runs(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    first_sequence = 0
    for pieces, _, num_sequences in patterns:
        offset = 0
        for length, per_sequence in pieces.items():
            yield length, per_sequence * num_sequences, first_sequence, offset, per_sequence
            offset += length * per_sequence
        first_sequence += num_sequences
