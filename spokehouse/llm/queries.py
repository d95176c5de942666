"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``. Tokenizer files are loaded from the directory
set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    element_at,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.dedup.embeddings import embedding_groups
from spokehouse.llm.dedup.lines import dedup_lines
from spokehouse.llm.dedup.simhash import simhash_groups
from spokehouse.llm.html.extraction import stock_extractor
from spokehouse.llm.quality import QualityModel, fit_quality_model
from spokehouse.llm.sharding import assign_shards
from spokehouse.llm.tokens import sentence_pieces
from spokehouse.llm.tokens.packing import split_documents, pack_pieces
from spokehouse.llm.warc.reading import read_index, read_records, resolve_revisits
from spokehouse.llm.warc.writing import write_packages
from spokehouse.sources.scratch import new_scratch_path, snapshot

SHARDS = 24
ID_BYTES = 8
MIN_QUALITY = 0.7
MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
SEQUENCE_TOKENS = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# DuckDB reference query for the expected result of the archive round trip.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads and other boilerplate."""
    text = stock_extractor(spark).main_text(col("html"))
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, with a size and checksum per document.

    ``grown_shard`` is null: with bounded loads, a document's shard depends on the other documents, not just its id.
    """
    text = utf8_bytes(col("text"))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(
        snapshot(manifest).withColumn("law", lit("rows")), "doc_id", SHARDS
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    score = train_quality_model(documents, data_dir).score(col("text"))
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = read_records(
        read_index(write_packages(pages, new_scratch_path(spark, "archives")))
    ).select(
        col("page_id").cast(pages.schema["page_id"].dataType),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        snapshot(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, keeping one per group."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into training sequences and return the packing manifest."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash fingerprint."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both results and the byte count its tokens span."""
    model_path = _tokenizer_path(SENTENCEPIECE_MODEL)
    ids = col("ids")
    bounds = col("encoding.bounds")
    encoding = sentence_pieces.encode(col("text"), model_path)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", encoding.alias("encoding")
    )
    encoded = encoded.select(
        "doc_id",
        "encoding.ids",
        (element_at(bounds, -1) - bounds[0]).alias("spanned_bytes"),
    )
    return encoded.select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(sentence_pieces.decode(ids, model_path), 256).alias("decoded_sha256"),
        "spanned_bytes",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, allowing one edit per 12 characters."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the documents, using a 75% training split of the labels in ``data_dir``."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~_is_holdout()),
    )


def remove_duplicate_lines(documents: DataFrame) -> DataFrame:
    """Apply ``dedup_lines`` and recompute ``n_chars``."""
    return dedup_lines(documents).withColumn("n_chars", length("text").cast("bigint"))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = split_documents(
        documents, _tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        snapshot(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")),
        SEQUENCE_TOKENS,
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
