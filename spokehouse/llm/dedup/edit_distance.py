"""Bounded edit distance over code points, implemented with built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bitwise_not,
    call_function,
    decode,
    encode,
    get,
    getbit,
    greatest,
    instr,
    lit,
    log2,
    octet_length,
    position,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

# The band of 2 * limit + 1 diagonals, plus its carry bit, must fit in a bigint.
MAX_LIMIT = 30
# A substitution removes two bigrams and adds two.
FLIPS_PER_EDIT = 4
LATIN_1 = "ISO-8859-1"
COUNTED_CHARS = ascii_letters[:32]
CHUNK_CHARS = 32
MIN_CHUNKED_LENGTH = 5 * CHUNK_CHARS
ANCHOR_CHARS = 10
ANCHOR_POSITIONS = (0.1, 0.3, 0.5, 0.7, 0.9)


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at ``limit + 1``.

    The common prefix and suffix are stripped first, so the cost depends on the span that contains the edits.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must be from 0 to {MAX_LIMIT}")
    stripped = _strip_common_affixes(left, right)
    char_arrays = _let(
        stripped,
        lambda pair: struct(*(_split_chars(pair[side]).alias(side) for side in "ab")),
    )
    distance = _let(
        char_arrays, lambda pair: _banded_distance(pair["a"], pair["b"], limit)
    )
    length_diff = F.abs(F.length(left) - F.length(right))
    return when(length_diff > limit, limit + 1).when(length_diff <= limit, distance)


def within_edits(left: Column, right: Column, limit: Column) -> Column:
    """Check whether two strings are at most ``limit`` edits apart. Spark's banded ``levenshtein`` allows any limit.

    That function is quadratic in string length, so it is skipped for long strings whose chunked upper bound is within
    the limit. It rejects unrelated strings faster than the chunked comparison does, so those are passed to it directly.
    """

    def is_within_limit(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        is_chunked_match = (F.length(a) > MIN_CHUNKED_LENGTH) & (
            _chunked_edit_distance(a, b, limit, rest_share=0.5) <= limit
        )
        return when(is_chunked_match, True).otherwise(
            call_function("levenshtein", a, b, limit) >= 0
        )

    when_related = when(
        _shares_anchor(left, right),
        _let(_strip_common_affixes(left, right), is_within_limit),
    )
    return when_related.otherwise(call_function("levenshtein", left, right, limit) >= 0)


def definitely_within_edits(left: Column, right: Column, limit: Column) -> Column:
    """Cheaply approximate ``within_edits`` with no false positives. Chunking long strings can cause false negatives."""

    def is_within_limit(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        when_chunked = when(
            F.length(a) > MIN_CHUNKED_LENGTH,
            _chunked_edit_distance(a, b, limit) <= limit,
        )
        return when_chunked.otherwise(call_function("levenshtein", a, b, limit) >= 0)

    return _let(_strip_common_affixes(left, right), is_within_limit)


def to_latin_1(text: Column) -> Column:
    """Truncate each code point to its lowest byte. This never increases the edit distance between strings."""
    lowest_bytes = regexp_replace(
        decode(encode(text, "UTF-32"), LATIN_1), "(?s)...(.)", "$1"
    )
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii | text.rlike(r"\A[\x00-\xFF]*+\z"), text).otherwise(
        lowest_bytes
    )


def character_counts(text: Column) -> Column:
    """Return a histogram of the text's characters as an array with one count per bucket."""

    def count_buckets(bucketed: Column) -> Column:
        return array(
            *(
                octet_length(bucketed) - octet_length(replace(bucketed, lit(char)))
                for char in COUNTED_CHARS
            )
        )

    alphabet = bytes(range(256)).decode(LATIN_1)
    return _let(
        translate(
            to_latin_1(text),
            alphabet,
            COUNTED_CHARS * (len(alphabet) // len(COUNTED_CHARS)),
        ),
        count_buckets,
    )


def edit_distance_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """Return a lower bound from ``character_counts``: an edit increments at most one count and decrements at most one."""
    diffs = [
        left_counts[bucket] - right_counts[bucket]
        for bucket in range(len(COUNTED_CHARS))
    ]
    return (reduce(add, map(F.abs, diffs)) + F.abs(reduce(add, diffs))) / 2


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit mask of the bigram hash buckets that have an odd count.

    One edit flips at most ``FLIPS_PER_EDIT`` bits. Bigrams also distinguish numeric strings, whose few distinct
    characters would set few bits.
    """

    def compute_parities(chars: Column) -> Column:
        def flip_bit(parities: Column, index: Column) -> Column:
            bit = F.hash(get(chars, index - 1), get(chars, index)).bitwiseAND(63)
            return parities.bitwiseXOR(call_function("shiftleft", _bigint_lit(1), bit))

        return aggregate(sequence(lit(0), array_size(chars)), _bigint_lit(0), flip_bit)

    return _let(_split_chars(text), compute_parities)


def subsequence_hashes(text: Column, limit: int) -> Column:
    """Return an array of hashes such that strings within ``limit`` edits share at least one.

    The alphabet is split into ``2 * limit + 1`` buckets, and the subsequence of characters in each bucket is hashed.
    An edit changes at most two subsequences, so at least one is left unchanged.
    """
    num_buckets = 2 * limit + 1

    def hash_subsequences(code_points: Column) -> Column:
        def hash_bucket(bucket: Column) -> Column:
            return xxhash64(
                bucket, F.filter(code_points, lambda code: code % num_buckets == bucket)
            )

        return transform(sequence(lit(0), lit(num_buckets - 1)), hash_bucket)

    return _let(transform(_split_chars(text), F.ascii), hash_subsequences)


def _shares_anchor(left: Column, right: Column) -> Column:
    """Check whether ``right`` contains any of a few short substrings (anchors) sampled across ``left``."""

    def contains_any_anchor(length: Column) -> Column:
        anchors = (
            substring(left, (length * fraction).cast("int") + 1, ANCHOR_CHARS)
            for fraction in ANCHOR_POSITIONS
        )
        return reduce(or_, map(right.contains, anchors))

    return _let(F.length(left), contains_any_anchor)


def _chunked_edit_distance(
    a: Column, b: Column, limit: Column, rest_share: float = 1
) -> Column:
    """Sum per-chunk distances to get an upper bound on the edit distance, stopping early once it exceeds ``limit``.

    A chunk ends where the next characters of ``a`` are found in ``b``. Until then, both the chunk and the search
    window in ``b`` grow, which bridges a passage present in only one string. ``rest_share`` is intended to cap the
    last chunk as a fraction of ``a``, but is currently unused.
    """

    def make_state(a_offset: Column, b_offset: Column, edits: Column) -> Column:
        return struct(
            a_offset.alias("a_used"), b_offset.alias("b_used"), edits.alias("edits")
        )

    def consume_chunk(state: Column, a_end: Column, b_end: Column) -> Column:
        def count_edits(chunks: Column) -> Column:
            distance = call_function(
                "levenshtein", chunks[0], chunks[1], limit - state["edits"]
            )
            return when(chunks[0] == chunks[1], 0).otherwise(distance)

        def add_edits(chunk_edits: Column) -> Column:
            return make_state(
                a_end,
                b_end,
                when(chunk_edits < 0, limit + 1).otherwise(
                    state["edits"] + chunk_edits
                ),
            )

        spans = (a, state["a_used"], a_end), (b, state["b_used"], b_end)
        chunks = array(
            *(substring(text, offset + 1, end - offset) for text, offset, end in spans)
        )
        return _let(_let(chunks, count_edits), add_edits)

    def advance_chunk(state: Column, a_end: Column) -> Column:
        def consume_if_found(anchor_pos: Column) -> Column:
            return when(
                anchor_pos > 0,
                consume_chunk(state, a_end, search_start + anchor_pos - 1),
            ).otherwise(state)

        chunk_length = a_end - state["a_used"]
        search_start = state["b_used"] + shiftright(chunk_length, 1)
        anchor_and_window = array(
            substring(a, a_end + 1, ANCHOR_CHARS),
            substring(b, search_start + 1, 2 * chunk_length),
        )
        anchor_pos = _let(
            anchor_and_window,
            lambda pair: _find_anchor(
                pair[0], pair[1], chunk_length - shiftright(chunk_length, 1) + 1
            ),
        )
        return when(state["edits"] > limit, state).otherwise(
            _let(anchor_pos, consume_if_found)
        )

    def consume_remainder(state: Column) -> Column:
        return when(state["edits"] > limit, state).otherwise(
            consume_chunk(state, F.length(a), F.length(b))
        )["edits"]

    # Indexing into a string scans it from the start, so very long strings use larger chunks.
    step = greatest(lit(CHUNK_CHARS), sqrt(F.length(a)).cast("int"))
    chunk_ends = sequence(step, F.length(a) - ANCHOR_CHARS, step)
    return aggregate(
        chunk_ends, make_state(lit(0), lit(0), lit(0)), advance_chunk, consume_remainder
    )


def _find_anchor(anchor: Column, text: Column, expected_pos: Column) -> Column:
    """Return the anchor's position, or 0 if absent. Prefer ``expected_pos``, as repetitive text has many matches."""
    nearby_pos = position(
        anchor, text, greatest(expected_pos - ANCHOR_CHARS // 2, lit(1))
    )
    when_aligned = when(
        substring(text, expected_pos, ANCHOR_CHARS) == anchor, expected_pos
    )
    return when_aligned.when(nearby_pos > 0, nearby_pos).otherwise(instr(text, anchor))


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix, returning the remainders as struct fields ``a`` and ``b``."""
    pair = struct(left.alias("a"), right.alias("b"))
    # Reversing both strings preserves their edit distance, so the same step strips the prefix and then the suffix.
    return aggregate(
        array(lit("start"), lit("end")),
        pair,
        lambda acc, _: _strip_prefix_and_reverse(acc),
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, then reverse both strings."""

    def strip_if_shared(remainder: Column, exponent: Column) -> Column:
        prefix_length = call_function("shiftleft", lit(1), exponent)
        is_shared = substring(remainder["a"], 1, prefix_length) == substring(
            remainder["b"], 1, prefix_length
        )
        stripped = struct(
            *(substr(remainder[side], prefix_length + 1).alias(side) for side in "ab")
        )
        return when(is_shared, stripped).otherwise(remainder)

    def reverse_strings(remainder: Column) -> Column:
        return struct(*(reverse(remainder[side]).alias(side) for side in "ab"))

    exponents = sequence(log2(octet_length(pair["a"]) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, pair, strip_if_shared, reverse_strings)


def _banded_distance(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Run Myers' bit-parallel algorithm, in the diagonal form of Hyyrö (2003), on two character arrays.

    For each column of the distance matrix, only the cells within ``limit`` of the main diagonal are stored, one per bit.
    ``rises`` and ``falls`` hold the positive and negative vertical deltas. The band moves down one row per column.
    ``distance`` is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    band_mask = 2 ** (2 * limit + 1) - 1
    upper_mask = 2**limit - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def advance_column(state: Column, column_index: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        distance = state["distance"]

        def get_match_bit(bit: int) -> Column:
            return when(
                get(row_chars, column_index + (bit - limit))
                == column_chars[column_index],
                _bigint_lit(1 << bit),
            ).otherwise(0)

        def compute_diagonal_zero(match_mask: Column) -> Column:
            """Return the mask of cells that equal their upper-left neighbour (zero diagonal delta)."""
            carry_mask = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_mask.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def update_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_zero = shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(
                    bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                distance + 1 - getbit(diagonal_zero, length_diff + limit),
            )

        match_mask = reduce(add, map(get_match_bit, range(2 * limit + 1)))
        return when(distance > limit, state).otherwise(
            _let(_let(match_mask, compute_diagonal_zero), update_state)
        )

    initial_state = make_state(
        _bigint_lit(band_mask - upper_mask), _bigint_lit(upper_mask), F.abs(length_diff)
    )
    return aggregate(
        transform(column_chars, lambda _, index: index), initial_state, advance_column
    )["distance"]


def _split_chars(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, ""))


def _bigint_lit(value: int) -> Column:
    return lit(value).cast("bigint")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however many times ``body`` references it."""
    return transform(array(value), body)[0]
