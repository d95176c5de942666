"""SentencePiece text normalisation that maps each output byte back to its source offset."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
# SentencePiece's whitespace marker. Literal occurrences are indistinguishable from spaces, so they become spaces.
SPACE_SYMBOL = "▁".encode()

# The end offset of a matched source span, and its replacement.
Rule = tuple[int, bytes]


class AlignedText(NamedTuple):
    """Text with a source offset for each byte, plus one for the end position."""

    text: bytes
    origins: np.ndarray

    def without(self, drop_mask: np.ndarray) -> AlignedText:
        return AlignedText(
            _to_byte_array(self.text)[~drop_mask].tobytes(),
            self.origins[np.append(~drop_mask, True)],
        )


class CharacterMap:
    """A precompiled character map, stored as the size of a double-array trie, the trie and its replacement strings.

    Each trie unit holds a label in bits 0-7, an end-of-rule flag in bit 8 and the child offset in bits 10 and up. The
    offset is shifted left by 8 bits if bit 9 is set. The child at label 0 points to the rule's replacement.
    """

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & (1 << 31 | 0xFF)
        self._values = units & ~(1 << 31)
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << 8 * (units >> 9 & 1))
        self._replacements = compiled[trie_end:]

    def longest_rules(self, source: np.ndarray) -> dict[int, Rule]:
        """Return the longest matching rule, if any, at each offset. Trie traversal is vectorized across offsets."""
        if not len(self._labels):
            return {}
        starts = np.flatnonzero(_is_char_boundary(source))
        matches = {}
        depth = 0
        nodes = np.zeros_like(starts)
        padded = np.append(source, 0)
        while len(starts):
            labels = padded[starts + depth]
            nodes = self._children[nodes] ^ labels
            has_transition = (self._labels[nodes] == labels) & (labels != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            replacement_offsets = self._values[self._children[nodes[is_terminal]]]
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist(), strict=True
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation rules. ``user_symbols`` pass through unchanged, and spaces are not escaped."""

    character_map: CharacterMap
    user_symbols: Sequence[bytes] = ()
    adds_space: bool = True
    space_is_suffix: bool = False
    removes_extra_spaces: bool = True

    def normalise(self, source: bytes) -> AlignedText:
        """Normalise valid UTF-8. Each output byte maps to the start of the character or rule match that produced it."""
        rewrites = dict(self._rewrites(source))
        content_start = 0
        aligned = _apply_rewrites(source, rewrites)
        if self.removes_extra_spaces:
            content_start = _skip_leading_spaces(source, rewrites)
            is_space = _to_byte_array(aligned.text) == SPACE
            aligned = aligned.without(is_space & np.append(True, is_space)[:-1])
        if SPACE_SYMBOL in aligned.text:
            padded = aligned.text.replace(SPACE_SYMBOL, b" \xff\xff")
            aligned = AlignedText(padded, aligned.origins).without(
                _to_byte_array(padded) == 0xFF
            )
        (text, origins), adds_space = aligned, self.adds_space and content_start < len(
            source
        )
        if adds_space and not self.space_is_suffix:
            text = b" " + text
            origins = np.insert(origins, 0, content_start)
        if self.removes_extra_spaces:
            text = text.rstrip(b" ")
            origins = origins[: len(text) + 1]
        if adds_space and self.space_is_suffix:
            text = text + b" "
            origins = np.append(origins, origins[-1])
        return AlignedText(text, origins)

    def _rewrites(self, source: bytes) -> Iterator[tuple[int, Rule]]:
        """Yield non-overlapping, leftmost-longest rule matches with their start offsets."""
        rules = self.character_map.longest_rules(_to_byte_array(source))
        prev_end = 0
        for symbol in sorted(self.user_symbols, key=len):
            if symbol in source:
                starts = (
                    match.start()
                    for match in re.finditer(b"(?=%s)" % re.escape(symbol), source)
                )
                rules |= {start: (start + len(symbol), symbol) for start in starts}
        for start, (end, replacement) in sorted(rules.items()):
            if start >= prev_end:
                yield start, (end, replacement)
                prev_end = end


def _apply_rewrites(source: bytes, rewrites: dict[int, Rule]) -> AlignedText:
    offsets = np.arange(len(source) + 1, dtype=np.int32)
    char_starts = np.maximum.accumulate(
        offsets * np.append(_is_char_boundary(_to_byte_array(source)), True)
    )
    segments, origins, prev_end = [], [], 0
    for start, (end, replacement) in rewrites.items():
        segments += [source[prev_end:start], replacement]
        origins += [
            char_starts[prev_end:start],
            np.full(len(replacement), start, np.int32),
        ]
        prev_end = end
    return AlignedText(
        b"".join([*segments, source[prev_end:]]),
        np.concatenate([*origins, char_starts[prev_end:]]),
    )


def _skip_leading_spaces(source: bytes, rewrites: dict[int, Rule]) -> int:
    offset = 0
    while (rule := rewrites.get(offset, (offset + 1, source[offset : offset + 1])))[
        1
    ] == b" ":
        offset = rule[0]
    return offset


def _to_byte_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _is_char_boundary(text: np.ndarray) -> np.ndarray:
    return text & 0xC0 != 0x80
