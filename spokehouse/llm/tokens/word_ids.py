"""Tokenization with a ``tokenizers`` model, cached so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.workers import apply_batch_udf

# Ids are stored as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
ID_TYPE = np.dtype("<u4")
# Cache size limit, to bound worker memory. Words that do not fit are tokenized again when they recur.
REMEMBERED_WORDS = 750_000
WORDS_PER_CALL = 256
# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
WHITESPACE_PROBE_TEXT = (
    " One  two's\tthree,\n4 5\r\n\v\f(six) e \N{COMBINING ACUTE ACCENT}x "
)


def token_ids(text: Column, tokenizer_file: str, end_id: int | None = None) -> Column:
    """Tokenize the full text and return its ids packed as ``ID_TYPE`` bytes.

    No special tokens are added, except that ``end_id`` is appended if given. Null text is treated as empty, and
    invalid UTF-8 is converted to the replacement character.
    """
    encode = partial(
        _encode_batch, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    return apply_batch_udf(encode, "binary", utf8_bytes(text), slice_bytes=8 * 2**20)


class CachingEncoder:
    """Tokenizer wrapper that uses a per-word id cache if the tokenizer treats whitespace only as a separator."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(
            json.dumps(json.loads(definition) | {"truncation": None, "padding": None})
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([WHITESPACE_PROBE_TEXT.encode()])
        self.encode = (
            self._by_word
            if self._by_word(probe).equals(self._whole(probe))
            else self._whole
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in _decode_utf8(texts)
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        num_cached = len(self._words)
        # Put cached words first so they keep their dictionary indices and new words are indexed after them.
        dict_array = pa.concat_arrays(
            [self._words, words.flatten().view(pa.binary())]
        ).dictionary_encode()
        new_words = _decode_utf8(dict_array.dictionary[num_cached:])
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._ids_of_words, batches)])
        self._words, self._ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        ids_per_word = ids.take(dict_array.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this worker's encoder, reusing its word cache across tasks."""
    return CachingEncoder(definition)


def _encode_batch(definition: str, end_id: int | None, texts: pa.Array) -> pa.Array:
    suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
    encoded = _get_encoder(definition).encode(texts)
    return pa.array(
        [ids.values.to_numpy().astype(ID_TYPE).tobytes() + suffix for ids in encoded],
        pa.binary(),
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
