"""A compression-based document quality classifier.

One Zstandard dictionary is trained on good text and one on bad text. A document's margin is the number of bytes the
good dictionary saves over the bad one, divided by the document's size. A logistic regression fitted on the
out-of-fold margins of labelled documents maps the margin to the probability that the document is good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    least,
    length,
    lit,
    transform,
    xxhash64,
)

from spokehouse.llm.columns import named, utf8_bytes
from spokehouse.llm.sampling import bounded_sample
from spokehouse.llm.workers import apply_batch_udf
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot_with_metric

# Long texts compress mostly against their own history. Short blocks keep the margin independent of text length.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 64 * 2**10
COMPRESSION_LEVEL = 3
# Dictionary segment size. Short segments let the dictionary cover many documents rather than just a few.
SNIPPET_BYTES = 50
# The trainer fails on too few blocks, so smaller training sets are repeated to reach this minimum.
MIN_TRAINING_BLOCKS = 16
FOLDS = 4
# Margins beyond roughly this value are dampened so that outliers cannot skew the calibration.
MARGIN_SCALE = 0.02


class Example(NamedTuple):
    """The label and sampled blocks of one training document."""

    is_good: bool
    blocks: list[bytes]


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def train(cls, examples: Sequence[Example]) -> CompressionDictionaries:
        """Train both dictionaries, even on little data: a trained one would beat a raw-text one on either class."""

        def train_for_label(is_good: bool) -> bytes:
            label_blocks = (
                block
                for example in examples
                if example.is_good == is_good
                for block in example.blocks
            )
            if not (blocks := list(dict.fromkeys(label_blocks))):
                return b""
            blocks *= math.ceil(MIN_TRAINING_BLOCKS / len(blocks))
            return zstandard.train_dictionary(
                DICTIONARY_BYTES,
                blocks,
                k=SNIPPET_BYTES,
                d=8,
                split_point=1.0,
                level=COMPRESSION_LEVEL,
            ).as_bytes()

        return cls(train_for_label(True), train_for_label(False))

    def margins(self, documents: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Compute each document's margin from its blocks. Empty documents have a margin of 0."""

        def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
            compress = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            return np.array(
                [sum(map(len, map(compress, blocks))) for blocks in documents]
            )

        raw_sizes = np.array([sum(map(len, blocks)) for blocks in documents])
        return (
            compute_compressed_sizes(self.bad) - compute_compressed_sizes(self.good)
        ) / np.maximum(raw_sizes, 1)


@dataclass(frozen=True)
class QualityModel:
    """The compression dictionaries and the logistic coefficients that map a margin to a probability."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, scoring it in full without truncation.

        Null and empty texts are scored with a margin of 0. Equal texts get equal scores.
        """
        return apply_batch_udf(partial(_score_texts, self), "double", utf8_bytes(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_documents: int = 2000,
    sample_blocks: int = 8,
) -> QualityModel:
    """Fit a quality model on documents labelled 1 (good) or 0 (bad), using only their text.

    Training uses a bounded sample: up to ``sample_documents`` per label and ``sample_blocks`` evenly spaced blocks per
    document. Sample weights restore the original class proportions. Null or other labels, labels without a matching
    document and null ids are ignored, and ids are deduplicated per label. If no document is labelled bad, as with
    empty inputs, every text scores 1. If all labelled documents are bad, every text scores 0.
    """
    label = named(label_column).cast("int")
    labelled = labels.where(label.isin(0, 1)).select(
        named(id_column).alias("id"), (label == 1).alias("is_good")
    )
    texts = documents.select(
        named(id_column).alias("id"), utf8_bytes(named(text_column)).alias("text")
    )
    labelled, (good_count, bad_count) = snapshot_with_metric(
        labelled.join(texts, "id", "left_semi").distinct(),
        expr("struct(count_if(is_good), count_if(NOT is_good))"),
    )
    if not good_count or not bad_count:
        return QualityModel(
            CompressionDictionaries(b"", b""), 0.0, -np.inf if bad_count else np.inf
        )

    sampled_ids = union_all(
        bounded_sample(
            labelled.where(col("is_good") == is_good),
            label_count,
            sample_documents,
            col("id"),
        )
        for is_good, label_count in ((True, good_count), (False, bad_count))
    )
    sample = texts.join(broadcast(sampled_ids), "id").withColumn(
        "blocks", _sample_blocks_evenly(col("text"), sample_blocks)
    )
    sample = sample.groupBy("id", "is_good").agg(F.min("blocks").alias("blocks"))
    # Assign folds by content hash so that duplicate texts cannot leak between training and held-out data.
    rows = sorted(sample.select(xxhash64("blocks"), "is_good", "blocks").collect())
    examples = [
        Example(is_good, list(map(bytes, blocks))) for _, is_good, blocks in rows
    ]
    margins = _held_out_margins(
        examples, np.array([text_hash % FOLDS for text_hash, _, _ in rows])
    )

    is_good = np.array([example.is_good for example in examples])
    weights = np.where(
        is_good, good_count / is_good.sum(), bad_count / (~is_good).sum()
    )
    slope, intercept = _fit_calibration(
        _scale_margins(margins), is_good, weights / weights.mean()
    )
    return QualityModel(CompressionDictionaries.train(examples), slope, intercept)


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    margins = model.dictionaries.margins(
        [_split_blocks(text) for text in texts.to_pylist()]
    )
    return pa.array(_logistic(model.slope * _scale_margins(margins) + model.intercept))


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _sample_blocks_evenly(text: Column, max_blocks: int) -> Column:
    """Return up to ``max_blocks`` evenly spaced blocks of a text, using the same boundaries as ``_split_blocks``."""
    num_blocks = ceil(length(text) / BLOCK_BYTES)
    num_sampled = least(num_blocks, lit(max_blocks)).cast("int")

    def get_block(_: Column, index: Column) -> Column:
        return text.substr(
            (floor(index * num_blocks / num_sampled) * BLOCK_BYTES + 1).cast("int"),
            lit(BLOCK_BYTES),
        )

    return transform(array_repeat(lit(0), num_sampled), get_block)


def _held_out_margins(examples: Sequence[Example], folds: np.ndarray) -> np.ndarray:
    margins = np.zeros(len(examples))
    for fold in np.unique(folds):
        dictionaries = CompressionDictionaries.train(
            [examples[index] for index in np.flatnonzero(folds != fold)]
        )
        held_out = np.flatnonzero(folds == fold)
        margins[held_out] = dictionaries.margins(
            [examples[index].blocks for index in held_out]
        )
    return margins


def _scale_margins(margins: np.ndarray) -> np.ndarray:
    return np.arcsinh(margins / MARGIN_SCALE)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_calibration(
    scaled_margins: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A small L2 penalty keeps them finite under perfect separation."""
    features = np.column_stack([scaled_margins, np.ones_like(scaled_margins)])
    l2_penalty = 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        probability = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probability - is_good)) + l2_penalty * coefs
        hessian = (
            features.T * (weights * probability * (1 - probability))
        ) @ features + l2_penalty * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])
