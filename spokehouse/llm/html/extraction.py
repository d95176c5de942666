"""Extract a page's main text by removing boilerplate such as menus, ads, notices and comments.

Gradient-boosted trees score each node with the log-odds that it contains main text. Thresholding nodes independently
could select a paragraph inside a dropped sidebar, so the scores are decoded jointly. The result is the most likely
selection in which every selected node has a selected parent and has selected text in its subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct

from spokehouse.llm.columns import named, utf8_bytes
from spokehouse.llm.html.boosting import BoostedTrees
from spokehouse.llm.html.dom import Node, parse_page
from spokehouse.llm.html.features import node_features
from spokehouse.llm.html.layouts import example_page
from spokehouse.llm.sampling import bounded_sample
from spokehouse.llm.workers import apply_batch_udf, apply_row_udf
from spokehouse.sources.scratch import snapshot

EXAMPLE_PAGES = 3000
# Bytes of HTML per slice, sized so that the slice's features fit in the CPU cache.
SLICE_BYTES = 2**19


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def main_text(self, html: Column) -> Column:
        """Extract each page's main text: the selected blocks in document order, joined by newlines.

        A line break ends a block. Character references are decoded, and whitespace within a block is collapsed.
        Null pages, empty pages and pages without main text return an empty string. Malformed HTML is parsed on a
        best-effort basis, with no limit on page size or nesting depth. The result is deterministic and depends only
        on the page.
        """
        return apply_batch_udf(
            partial(_extract_main_texts, self),
            "string",
            utf8_bytes(html),
            slice_bytes=SLICE_BYTES,
        )

    def extract(self, pages: Iterable[str]) -> list[str]:
        """Extract the main text from in-memory HTML strings. See ``main_text``."""
        trees = list(map(parse_page, pages))
        log_odds = iter(self.trees.log_odds(node_features(trees)).tolist())
        return [
            "\n".join(select_content_texts(nodes, [next(log_odds) for _ in nodes]))
            for nodes in trees
        ]


def fit_extractor(
    labelled_df: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    sample_pages: int = EXAMPLE_PAGES,
    sample_nodes: int = 40,
    rounds: int = 160,
    depth: int = 5,
) -> Extractor:
    """Train an extractor on pages labelled with their main text. A block is positive if it matches a line of that text.

    Training uses a random sample bounded by ``sample_pages`` pages and ``sample_nodes`` nodes per page.
    Rows with a null in either column are dropped. Raises ``ValueError`` if no rows remain.
    """
    pages = labelled_df.select(
        named(html_column).alias("html"), named(text_column).alias("text")
    ).dropna()
    if not (page_count := pages.count()):
        raise ValueError("there is no labelled page to learn from")
    if page_count > sample_pages:
        pages = bounded_sample(pages, page_count, sample_pages, struct("html", "text"))
    examples = apply_batch_udf(
        partial(_build_training_examples, sample_nodes),
        "array<binary>",
        col("html"),
        col("text"),
    )
    rows = sorted(pages.select(explode(examples)).toArrow()[0].to_pylist())
    matrix = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).T
    return Extractor(
        BoostedTrees.fit(np.ascontiguousarray(matrix[1:]), matrix[0], rounds, depth)
    )


@cache
def stock_extractor(spark: SparkSession) -> Extractor:
    """Return a general-purpose extractor, trained once per session on synthetic pages from ``layouts``."""
    page = apply_row_udf(example_page, "struct<html: string, text: string>", col("id"))
    return fit_extractor(
        snapshot(spark.range(EXAMPLE_PAGES).select(page.alias("page")).select("page.*"))
    )


def select_content_texts(
    nodes: Sequence[Node], log_odds: Sequence[float]
) -> Iterator[str]:
    """Yield the texts of the node selection that maximises total log-odds under the tree constraints."""
    scores = list(log_odds)
    best_child = [0] * len(nodes)
    child_totals = [0.0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node, best = nodes[index], best_child[index]
        if not node.text:
            # A selected block needs at least one child: take all with a positive score, or else the highest-scoring.
            scores[index] += (
                (child_totals[index] or scores[best]) if best else -math.inf
            )
        child_totals[node.parent] += max(scores[index], 0)
        if (
            not best_child[node.parent]
            or scores[index] >= scores[best_child[node.parent]]
        ):
            best_child[node.parent] = index

    is_selected = [True] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_required = node.parent > 0 and best_child[node.parent] == index
        is_selected[index] = is_selected[node.parent] and (
            scores[index] > 0 or is_required
        )
        if is_selected[index] and node.text:
            yield node.text


def _extract_main_texts(extractor: Extractor, pages: pa.Array) -> pa.Array:
    return pa.array(
        extractor.extract(html.decode(errors="replace") for html in pages.to_pylist()),
        pa.string(),
    )


def _build_training_examples(
    sample_nodes: int, pages: pa.Array, main_texts: pa.Array
) -> pa.Array:
    """Sample nodes from each page and serialise each node as its label followed by its features."""
    trees, examples, offset = list(map(parse_page, pages.to_pylist())), [], 0
    features = node_features(trees)
    for nodes, main_text in zip(trees, main_texts.to_pylist(), strict=True):
        lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
        cumulative_matches = np.cumsum([0, *(node.text in lines for node in nodes)])
        labels = (
            cumulative_matches[[node.end for node in nodes]] > cumulative_matches[:-1]
        )
        sampled = np.random.default_rng(len(main_text)).permutation(len(nodes))[
            :sample_nodes
        ]
        examples.append(
            [
                row.tobytes()
                for row in np.vstack([labels[sampled], features[:, offset + sampled]]).T
            ]
        )
        offset += len(nodes)
    return pa.array(examples, pa.list_(pa.binary()))
