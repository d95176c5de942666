"""Binary Golay decoding, implemented with column expressions and one broadcast join.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords, the word's
nearest codeword. List decoding with radius 4 gives either one or six candidate codewords. It follows that:

- if two words differ in 1 bit, the nearest codeword of each is a candidate for the other, and
- if two words differ in 2 bits, they share a candidate: the nearest codeword of a word halfway between them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, shiftleft, shiftright

from spokehouse.sources.frames import create_small_df

WORD_BITS = 23
CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Codewords are multiples of this polynomial, indexed by their top 12 bits.
GENERATOR = 0b110001110101
COVERING_RADIUS = 3
LIST_DECODING_RADIUS = 4


def syndrome(word: int) -> int:
    """Return the remainder of dividing the word, read as a polynomial, by the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def explode_codewords(df: DataFrame, column: str, radius: int) -> DataFrame:
    """Emit one row per codeword within ``radius`` bits of the word in ``column``, replacing it with the codeword index."""
    error_patterns = (
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(WORD_BITS), n)
    )
    syndrome_table = create_small_df(
        df.sparkSession,
        ((syndrome(error), error) for error in error_patterns),
        "syndrome bigint, error bigint",
    )
    # An error pattern corrects a word to a codeword if and only if their syndromes match.
    joined_df = df.join(
        broadcast(syndrome_table), _syndrome_expr(col(column)) == col("syndrome")
    )
    codeword_index = shiftright(col(column).bitwiseXOR(col("error")), CHECK_BITS)
    return joined_df.withColumn(column, codeword_index).select(*df.columns)


def _syndrome_expr(word: Column) -> Column:
    """Build ``syndrome`` as a column expression. It is linear, so each bit is the parity of some of the word's bits."""

    def compute_check_bit(position: int) -> Column:
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if syndrome(1 << bit) >> position & 1
        )
        return shiftleft(bit_count(word.bitwiseAND(mask)).bitwiseAND(1), position)

    return reduce(add, map(compute_check_bit, range(CHECK_BITS)))
