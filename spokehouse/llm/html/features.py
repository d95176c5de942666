"""Node features for the extraction model: subtree text density, marks on and around the node, depth and siblings.

All features are language-independent, and their computation is vectorised over a batch of pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from spokehouse.llm.html.dom import Node
from spokehouse.llm.html.marks import (
    BIT,
    CONTENT_MARKS,
    BOILERPLATE_MARKS,
    HEADER_MARKS,
    MARKS,
)

SENTENCE_ENDS = tuple(".!?…。！？")


class Forest:
    """The nodes of a batch of pages, concatenated into columnar arrays."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        sizes = [len(page) for page in pages]
        matrix = np.array([_numeric_fields(node) for page in pages for node in page])
        parent, end, self.marks, own_chars, link_chars, controls, is_sentence = matrix.T
        self.index = np.arange(sum(sizes))
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.parent, self.end = self.root + parent, self.root + end
        self.is_child = self.parent != self.index
        self.own_prose = np.maximum(own_chars - link_chars, 0)
        self.chars, self.prose, self.texts = map(
            self.in_subtree, (own_chars, self.own_prose, own_chars > 0)
        )
        self.controls, self.sentences = self.in_subtree(controls), self.in_subtree(
            is_sentence
        )
        self.link_density = _safe_ratio(self.chars - self.prose, self.chars)
        self.page_share = _safe_ratio(self.prose, self.prose[self.root])

    def has(self, mask: int) -> np.ndarray:
        return self.marks & mask != 0

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[self.index]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * self.is_child, len(self.index))

    def nearest(self, is_match: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest matching ancestor-or-self, falling back to the root."""
        ancestor = np.where(is_match, self.index, self.parent)
        while (ancestor[ancestor] != ancestor).any():
            ancestor = ancestor[ancestor]
        return ancestor


def node_features(pages: Sequence[Sequence[Node]]) -> np.ndarray:
    """Build the feature matrix, with shape (features, nodes)."""
    forest = Forest(pages)
    groups = (
        _density_features(forest),
        _mark_features(forest),
        _position_features(forest),
        _sibling_features(forest),
    )
    return np.stack(
        [feature.astype(np.float32) for group in groups for feature in group]
    )


def _numeric_fields(node: Node) -> tuple[int, ...]:
    is_sentence = node.text.endswith(SENTENCE_ENDS)
    return (
        node.parent,
        node.end,
        node.marks,
        len(node.text),
        node.link_chars,
        node.controls,
        is_sentence,
    )


def _density_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield text length and prose (non-link text) density features for each node, its parent and its grandparent."""
    subtree_features = [
        forest.chars,
        forest.texts,
        forest.link_density,
        forest.page_share,
        forest.controls,
        _safe_ratio(forest.prose, forest.end - forest.index),
        _safe_ratio(forest.sentences, forest.texts),
        _safe_ratio(forest.in_subtree(forest.has(BIT["paragraph"])), forest.texts),
        forest.in_subtree(forest.has(BIT["title"])),
        forest.in_subtree(forest.has(CONTENT_MARKS)),
    ]
    for indices in (forest.index, forest.parent, forest.parent[forest.parent]):
        yield from (feature[indices] for feature in subtree_features)


def _mark_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield node and ancestor marks, plus the distance to and size of the nearest enclosing region of each type."""
    for mark in MARKS:
        yield forest.has(BIT[mark])
        yield forest.on_path(forest.has(BIT[mark]))
    depth = forest.on_path(forest.is_child)
    article_mark_count = forest.in_subtree(forest.has(BIT["title"] | BIT["main"]))
    for mask in (CONTENT_MARKS, HEADER_MARKS, BOILERPLATE_MARKS):
        region = forest.nearest(forest.has(mask))
        is_inside = region != forest.root
        yield from (
            np.where(is_inside, value, 99)
            for value in (depth - depth[region], forest.page_share[region])
        )
        yield is_inside & (article_mark_count[region] == 0)
        yield forest.in_subtree(forest.has(mask))[forest.root] > 0


def _position_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield each node's depth and its position relative to the page title and the block with the most direct prose."""
    yield forest.on_path(forest.is_child)
    prose_before = forest.before(forest.own_prose)
    page_prose = forest.prose[forest.root]
    yield _safe_ratio(prose_before, page_prose)
    yield _safe_ratio(page_prose - prose_before - forest.prose, page_prose)
    is_title = forest.has(BIT["title"])
    titles_before = forest.before(is_title)
    yield titles_before
    yield forest.in_subtree(is_title)[forest.root] - titles_before - forest.in_subtree(
        is_title
    )

    direct_prose = forest.among_children(forest.own_prose)
    max_prose = np.zeros(len(forest.index))
    np.maximum.at(max_prose, forest.root, direct_prose)
    has_title_child = forest.among_children(is_title & (forest.link_density < 1)) > 0
    for is_anchor in (direct_prose == max_prose[forest.root], has_title_child):
        common_ancestor = forest.nearest(forest.in_subtree(is_anchor) > 0)
        yield forest.on_path(is_anchor) > 0
        yield forest.on_path(forest.in_subtree(is_anchor) == 0)
        yield forest.link_density[common_ancestor]
        yield _safe_ratio(forest.chars[common_ancestor], forest.chars[forest.root])


def _sibling_features(forest: Forest) -> Iterator[np.ndarray]:
    """Yield features comparing each node with its siblings, followed by the same features for its parent."""
    sibling_count = forest.among_children(forest.is_child)[forest.parent]
    has_next = forest.is_child & (forest.end < forest.end[forest.parent])
    next_sibling = np.where(has_next, forest.end, -1)
    prev_sibling = np.full(len(sibling_count), -1)
    prev_sibling[forest.end[has_next]] = forest.index[has_next]
    _, group_ids, counts = np.unique(
        forest.parent << len(MARKS) | forest.marks,
        return_inverse=True,
        return_counts=True,
    )
    features = [
        sibling_count,
        _safe_ratio(counts[group_ids], sibling_count),
        _safe_ratio(forest.chars, forest.chars[forest.parent]),
        _safe_ratio(
            forest.among_children(forest.has(BIT["paragraph"]))[forest.parent],
            sibling_count,
        ),
    ]
    for sibling in (prev_sibling, next_sibling):
        for value in (
            forest.chars,
            forest.link_density,
            forest.has(BIT["paragraph"]),
            forest.has(BIT["title"]),
        ):
            features.append(np.where(sibling < 0, -1, value[sibling]))
    yield from features
    yield from (feature[forest.parent] for feature in features)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
