"""SentencePiece encoding with byte offsets that align each piece to the original text.

This module normalises the text by longest-prefix matching against the model's precompiled character map, tracking the
source offset of every byte. The library then only segments the normalised text. Cumulative piece lengths give offsets
in the normalised text, which are mapped back to source offsets.
"""

from __future__ import annotations

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, make_valid_utf8, transform
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.tokens import model_file
from spokehouse.llm.tokens.normaliser import SPACE_SYMBOL
from spokehouse.llm.workers import apply_batch_udf, to_int_list_array

ENCODING_SCHEMA = "struct<ids: array<int>, bounds: array<int>>"


def encode(text: Column, model_path: str) -> Column:
    """Encode text as a struct of token ``ids`` and their byte offsets, ``bounds``.

    The ids match the library's output exactly, without sampling or BOS/EOS tokens. Piece ``n`` spans the UTF-8 bytes
    from ``bounds[n]`` up to ``bounds[n + 1]``. When one character produces several pieces, the last spans all its bytes
    and the others are empty. Leading and trailing whitespace stripped by the model falls outside the bounds.

    Null or empty text yields no ids and a single bound of 0. Invalid UTF-8 is first converted to replacement
    characters. Encoding is deterministic and never truncates.
    """
    text_bytes = utf8_bytes(make_valid_utf8(text))
    return apply_batch_udf(
        partial(_encode_batch, Path(model_path).read_bytes()),
        ENCODING_SCHEMA,
        text_bytes,
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array yields an empty string."""
    return apply_batch_udf(
        partial(_decode_batch, Path(model_path).read_bytes()),
        "string",
        coalesce(ids, array()),
    )


def extract_source_texts(text: Column, encoding: Column) -> Column:
    """Return the substring of the original text for each piece in its encoding."""
    text_bytes = utf8_bytes(text)
    bounds = encoding["bounds"]
    spans = transform(
        encoding["ids"],
        lambda _, i: text_bytes.substr(bounds[i] + 1, bounds[i + 1] - bounds[i]),
    )
    return spans.cast("array<string>")


class SentencePieceCodec:
    """Encoder and decoder for a loaded SentencePiece model."""

    def __init__(self, model: bytes):
        self._normaliser = model_file.read_normaliser(model)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_file.disable_normalisation(model)
        )
        self.decode = SentencePieceProcessor(model_proto=model).decode
        vocab_ids = list(range(self._segmenter.vocab_size()))
        self._widths = np.where(
            self._segmenter.is_byte(vocab_ids),
            1,
            _widths(self._segmenter.id_to_piece(vocab_ids)),
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        normalised, source_offsets = self._normaliser.normalise(source)
        ids = np.array(self._segmenter.encode(normalised), np.int32)
        widths = self._widths[ids]
        if self._segmenter.unk_id() in ids:
            # An unknown token can cover any number of characters, so its width must come from the piece text.
            widths = _widths(self._segmenter.encode_as_pieces(normalised.decode()))
        return ids, source_offsets[np.append(0, widths).cumsum()]


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def _encode_batch(model: bytes, texts: pa.Array) -> pa.Array:
    ids, bounds = zip(*map(_get_codec(model).encode, texts.to_pylist()), strict=True)
    return pa.StructArray.from_arrays(
        [to_int_list_array(ids), to_int_list_array(bounds)], ["ids", "bounds"]
    )


def _decode_batch(model: bytes, id_lists: pa.Array) -> pa.Array:
    codec = _get_codec(model)
    return pa.array(
        [codec.decode(ids.values.to_numpy().tolist()) for ids in id_lists], pa.string()
    )


def _widths(pieces: list[str]) -> np.ndarray:
    return np.array(
        [len(piece.encode().replace(SPACE_SYMBOL, b" ")) for piece in pieces]
    )
