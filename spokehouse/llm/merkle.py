"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate the edits.

Text is split into paragraphs at line feeds. Paragraphs are grouped recursively into sections, up to a single root,
using content-defined chunking: a section ends at a blank line or at a digest that meets the boundary condition.
Boundaries depend on content rather than position, so inserting or deleting a paragraph only changes its ancestors.
The leaves are sentences, so edits can be located even in a text that consists of one long paragraph.

Comparisons only need the serialized trees, not the original texts.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column

from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.workers import apply_row_udf

USUAL_CHILDREN = 8
MAX_CHILDREN = 64
# Trees are serialized in preorder. Node layout: digest, height, length in code points, subtree size in bytes.
NODE = struct.Struct("<16sBII")
LEAF_TAG, BRANCH_TAG = b"\0", b"\1"
SENTENCE_END = re.compile("[.!?] |。".encode())
SPANS = "array<struct<start: bigint, end: bigint>>"


class Subtree(NamedTuple):
    """A subtree under construction. Every paragraph, including the last, has a trailing line feed."""

    digest: bytes
    chars: int
    stored: bytes


class StoredNode(NamedTuple):
    """A deserialized node, with its code point ``start`` in the text and its byte ``offset`` in the tree."""

    digest: bytes
    height: int
    chars: int
    stored_bytes: int
    start: int
    offset: int


def merkle_tree(text: Column) -> Column:
    """Return the Merkle ``root`` (32 hex digits) and serialized ``nodes`` of a text, without truncating it.

    Null is treated as empty text, which is a single empty paragraph. Equal texts produce equal trees.
    """
    return apply_row_udf(
        _build_tree, "struct<root: string, nodes: binary>", utf8_bytes(text)
    )


def compare_trees(before: Column, after: Column) -> Column:
    """Diff two trees, returning their similarity (``likeness``) and the ``removed`` and ``added`` spans.

    Similarity is the fraction of both texts covered by shared subtrees, from 0 to 1. A span is a zero-based, half-open
    code point range covering whole sentences and their trailing space or line feed. Moved text changes the root but
    is not reported as an edit. Repeated text is matched as many times as it appears on both sides, earliest
    occurrences first. Returns null if either tree is null.
    """
    return_type = f"struct<likeness: double, removed: {SPANS}, added: {SPANS}>"
    return apply_row_udf(_diff_trees, return_type, before["nodes"], after["nodes"])


def _build_tree(text: bytes) -> tuple[str, bytes]:
    level, height = [_build_paragraph(line + b"\n") for line in text.split(b"\n")], 1
    while len(level) > 1:
        height += 1
        level = [_build_parent(children, height) for children in _split_level(level)]
    return level[0].digest.hex(), level[0].stored


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]


def _build_paragraph(text: bytes) -> Subtree:
    boundaries = [
        0,
        *(match.end() for match in SENTENCE_END.finditer(text, 0, len(text) - 2)),
        len(text),
    ]
    sentences = [_build_leaf(text[start:end]) for start, end in pairwise(boundaries)]
    return _build_parent(sentences, 1) if len(sentences) > 1 else sentences[0]


def _build_leaf(sentence: bytes) -> Subtree:
    digest = _digest(LEAF_TAG + sentence)
    chars = len(sentence.decode(errors="replace"))
    return Subtree(digest, chars, NODE.pack(digest, 0, chars, NODE.size))


def _build_parent(children: Sequence[Subtree], height: int) -> Subtree:
    digests, sizes, serialized = zip(*children, strict=True)
    digest = _digest(BRANCH_TAG + b"".join(digests))
    chars = sum(sizes)
    child_bytes = b"".join(serialized)
    return Subtree(
        digest,
        chars,
        NODE.pack(digest, height, chars, NODE.size + len(child_bytes)) + child_bytes,
    )


def _split_level(level: Sequence[Subtree]) -> Iterator[Sequence[Subtree]]:
    """Split a level into sections. All but the last have at least two children, so the next level is smaller."""
    start = 0
    for end, node in enumerate(level, 1):
        is_boundary = node.chars == 1 or node.digest[0] % USUAL_CHILDREN == 0
        if (
            (is_boundary and end - start > 1)
            or end - start == MAX_CHILDREN
            or end == len(level)
        ):
            yield level[start:end]
            start = end


def _diff_trees(
    before: bytes | None, after: bytes | None
) -> tuple[float, list, list] | None:
    """Traverse both trees top-down, pruning shared subtrees at each level."""
    if before is None or after is None:
        return None
    removed, added = [_read_node(before, 0, 0)], [_read_node(after, 0, 0)]
    old_chars = removed[0].chars
    new_chars = added[0].chars
    for height in range(max(removed[0].height, added[0].height), -1, -1):
        removed, added = list(_expand_to_height(height, removed, before)), list(
            _expand_to_height(height, added, after)
        )
        removed, added = _unmatched_nodes(removed, added), _unmatched_nodes(
            added, removed
        )
    similarity = 1 - sum(leaf.chars for leaf in removed + added) / (
        old_chars + new_chars
    )
    return (
        similarity,
        _leaf_spans(removed, old_chars - 1),
        _leaf_spans(added, new_chars - 1),
    )


def _read_node(tree: bytes, start: int, offset: int) -> StoredNode:
    return StoredNode(*NODE.unpack_from(tree, offset), start, offset)


def _expand_to_height(
    height: int, nodes: Sequence[StoredNode], tree: bytes
) -> Iterator[StoredNode]:
    """Yield the nodes, replacing any above ``height`` with their children."""
    for node in nodes:
        if node.height <= height:
            yield node
            continue
        start = node.start
        offset = node.offset + NODE.size
        while offset < node.offset + node.stored_bytes:
            child = _read_node(tree, start, offset)
            yield child
            start = start + child.chars
            offset = offset + child.stored_bytes


def _unmatched_nodes(
    nodes: Sequence[StoredNode], other_nodes: Sequence[StoredNode]
) -> list[StoredNode]:
    digest_counts = Counter(other.digest for other in other_nodes)
    unmatched = []
    for node in nodes:
        digest_counts[node.digest] -= 1
        if digest_counts[node.digest] < 0:
            unmatched.append(node)
    return unmatched


def _leaf_spans(
    leaves: Sequence[StoredNode], text_length: int
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start
        spans.append((start, min(leaf.start + leaf.chars, text_length)))
    return spans
