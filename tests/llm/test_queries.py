"""Compare the predefined queries and the pipeline with reference implementations on the exported tables."""

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from spokehouse.llm import queries
from spokehouse.sources.scratch import snapshot
from tests.building import collect_sorted
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.watching import watched


def read_column_by_id(directory: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{directory}/{table}.parquet")
    return dict(
        sorted(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_page_main_texts_extracts_article_text(spark, medium_exports):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    articles = {
        page_id: extract_article(page)
        for page_id, page in read_column_by_id(medium_exports, "pages", "html").items()
    }
    actual = collect_sorted(
        queries.page_main_texts(spark, medium_exports), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in articles.items()]


def test_shard_manifest_matches_documents_and_is_balanced(spark, small_exports):
    manifest_df = queries.document_shards(spark, small_exports)
    texts = read_column_by_id(small_exports, "documents", "text").items()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted(manifest_df, "doc_id", "size", "text_crc32") == expected
    shards, shard_sizes = zip(
        *collect_sorted(manifest_df.groupBy("shard").count()), strict=True
    )
    assert shards == tuple(range(24)) and max(shard_sizes) - min(shard_sizes) <= 1


def test_held_out_quality_scores_are_accurate_and_calibrated(spark, large_exports):
    labels_df = queries.read_table(spark, large_exports, "labels")
    scored = (
        queries.quality_scores(spark, large_exports)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id)
    assert (scored.predicted == scored.quality).groupby(
        scored.quality
    ).mean().min() > 0.94
    assert ((scored.score - scored.quality) ** 2).mean() < 0.03
    assert scored.score.mean() == pytest.approx(scored.quality.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, small_exports, tmp_path):
    labels_df, documents_df = (
        queries.read_table(spark, small_exports, name)
        for name in ("labels", "documents")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.train_quality_model(
        documents_df, str(tmp_path)
    ) == queries.train_quality_model(documents_df, small_exports)


def test_archived_pages_match_reference_sql(spark, medium_exports, tmp_path):
    pages_df = queries.read_table(spark, medium_exports, "pages")
    copies_df = pages_df.selectExpr(
        "-1 - page_id",
        "url",
        "CASE page_id % 3 WHEN 0 THEN html WHEN 1 THEN 'short' END",
    )
    pages_df.union(copies_df).write.parquet(f"{tmp_path}/pages.parquet")
    with connect_duckdb(str(tmp_path)) as connection:
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).toArrow(), expected)


def test_packing_uses_minimum_number_of_sequences(spark, medium_exports):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in read_column_by_id(medium_exports, "documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk.tobytes()))
            for n, chunk in chunks
        ]
    packed = collect_sorted(queries.packed_documents(spark, medium_exports))
    assert [row[:5] for row in packed] == expected
    assert len({row[5] for row in packed}) == math.ceil(
        sum(row[3] for row in packed) / 4096
    )


def test_sentencepiece_digests_match_reference(spark, medium_exports):
    reference = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    expected = []
    for doc_id, text in read_column_by_id(medium_exports, "documents", "text").items():
        ids = reference.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert (
        collect_sorted(queries.sentencepiece_round_trip(spark, medium_exports))
        == expected
    )


@pytest.mark.parametrize("query", [queries.document_shards, queries.deduplicated_lines])
def test_native_queries_avoid_python_operators_and_cross_joins(
    spark, small_exports, query
):
    with watched(spark) as execution:
        query(spark, small_exports).collect()
    assert len(execution.plans) > 1 and not execution.operators(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop"
    )
