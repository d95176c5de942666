"""Exact and fuzzy line deduplication using only DataFrame functions.

Near-duplicates are found with Pass-Join (Li, Deng, Wang and Feng, 2011). A line that allows t edits is split into
t + 1 segments, so at least one survives t edits unchanged. Each line probes for the segments of lines of equal or
slightly shorter length, at the few positions those segments could have shifted to. Lines that share a segment are
verified with banded bit-parallel edit distance. The search shuffles only hashes and fetches text for candidates.

Lines generated from one template all share a segment, however much they differ elsewhere. These hot keys are split
by a secondary set of keys, which avoids an all-pairs comparison without losing any matches.

This search handles lines that allow at most ``SMALL_EDIT_LIMIT`` edits. ``long_lines`` handles the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    ltrim,
    posexplode,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokehouse.llm.columns import named, unwrap_rows, wrap_rows
from spokehouse.llm.dedup.edit_distance import (
    FLIPS_PER_EDIT,
    bounded_edit_distance,
    bigram_parities,
    subsequence_hashes,
)
from spokehouse.llm.dedup.long_lines import find_long_duplicates
from spokehouse.llm.dedup.numbered import CO_PARTITION_SETTINGS, NumberedSnapshot
from spokehouse.llm.tiles import assign_tiles
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.session import default_settings
from spokehouse.sources.scratch import (
    snapshot_with_cleanup,
    snapshot_with_metric,
    snapshot,
)

SMALL_EDIT_LIMIT = 2
SEARCH_SETTINGS = {
    **CO_PARTITION_SETTINGS,
    # Save disk space: delete a step's shuffle files once its result is materialized, and compress stored text well.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Use a shuffled hash join instead of sorting the probes when every index partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A sort-merge join buffers all rows for a key. Let the buffer spill above this row count.
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "200000",
    # Keep unioned joins in separate tasks so that no task holds several indexes.
    "spark.sql.unionOutputPartitioning": "false",
    # Null checks inferred from a join would compute the key of every probe twice.
    "spark.sql.constraintPropagation.enabled": "false",
    # Positions within a line cannot overflow, so skip the cost of checking every probe.
    "spark.sql.ansi.enabled": "false",
}


@dataclass(frozen=True)
class Tolerance:
    """Edit distance threshold: one edit per ``chars_per_edit`` of the shorter line, capped at ``max_edits`` if set.

    Lines too short to distinguish a typo from a different word must match exactly, while long lines may differ by
    whole words.
    """

    max_edits: int | None = None
    chars_per_edit: int = 12

    def edits(self, length: Column) -> Column:
        uncapped_edits = call_function("div", length, lit(self.chars_per_edit)).cast(
            "int"
        )
        return (
            uncapped_edits
            if self.max_edits is None
            else least(uncapped_edits, lit(self.max_edits))
        )


class Probe(NamedTuple):
    """A position to check for an unchanged ``segment`` of a line that allows ``edits`` and is ``shorter_by`` shorter."""

    edits: int
    shorter_by: int
    segment: int
    shift: int


def dedup_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: Tolerance = Tolerance(),
    tile_rows: int = 1000,
) -> DataFrame:
    """Remove lines that match an earlier line, and add ``lines_kept`` and ``lines_removed`` counts.

    Text is split on line feeds. Lines are ordered by document ID (nulls first), then by position in the document.
    The first line in each group of duplicates is kept, and no two kept lines match.

    Blank lines are always kept and are not counted. Null text stays null. Every row is returned with all its columns,
    even if all its lines are removed. Rows with the same ID and text count as one document and get the same result.
    Lines are compared in full regardless of length. Existing count columns are overwritten. Empty input produces
    empty output.
    """
    text = named(text_column)
    wrapped_df = wrap_rows(documents, id=named(id_column), text_hash=xxhash64(text))
    lines = split(col("row")[text_column], "\n")
    with default_settings(documents.sparkSession, SEARCH_SETTINGS):
        kept_lines_df = snapshot_with_cleanup(
            documents.sparkSession,
            lambda: _kept_lines(wrapped_df, lines, tolerance, tile_rows),
        )

    # Collect only line numbers per document, then use them to filter the text within its row.
    blank_line_numbers = transform(
        "lines", lambda line, line_no: when(_is_blank(line), line_no)
    )
    joined_df = (
        lookup(wrapped_df, kept_lines_df, ["id", "text_hash"])
        .withColumns({"lines": lines, "kept": coalesce("kept", array())})
        .withColumn("blank", array_compact(blank_line_numbers))
    )
    output_lines = transform(
        sort_array(concat("kept", "blank")), lambda line_no: col("lines")[line_no]
    )
    removed_count = coalesce(
        array_size("lines") - array_size("blank") - array_size("kept"), lit(0)
    )
    results = {
        text_column: array_join(output_lines, "\n"),
        "lines_kept": array_size("kept"),
        "lines_removed": removed_count,
    }
    return unwrap_rows(joined_df, results)


def probes_for(max_edits: int) -> list[Probe]:
    """List the probes needed to find every match within ``max_edits``.

    Every match has an unchanged segment with no more edits on either side of it than there are segments on that side.
    """
    return [
        Probe(edits, shorter_by, segment, shift)
        for edits in range(1, max_edits + 1)
        for shorter_by in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= edits - segment
    ]


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r")) == ""


def _kept_lines(
    df: DataFrame, lines: Column, tolerance: Tolerance, tile_rows: int
) -> DataFrame:
    """Collect each document's line numbers that have no earlier match. Documents with none are omitted."""
    distinct_lines = NumberedSnapshot(_distinct_lines(df, lines), "line_id")
    deduped_df = distinct_lines.rows
    if tolerance.max_edits != 0:
        deduped_df = distinct_lines.joined(
            snapshot(_find_near_duplicates(distinct_lines, tolerance, tile_rows)),
            "left_anti",
        )
    return deduped_df.groupBy("first.id", "first.text_hash").agg(
        collect_list("first.line_no").alias("kept")
    )


def _distinct_lines(df: DataFrame, lines: Column) -> DataFrame:
    """Return each distinct non-blank ``line`` with its ``length`` and ``first`` occurrence."""
    line = col("line")
    occurrences = df.select(
        "id", "text_hash", posexplode(lines).alias("line_no", "line")
    ).where(~_is_blank(line))
    # The aggregation sorts the lines. A leading numeric key avoids nearly all string comparisons and orders the output
    # by length, which enables data skipping for scans that filter on length.
    sort_key = shiftleft(F.length(line).cast("bigint"), 32) + F.hash(line)
    grouped_df = occurrences.groupBy(sort_key, line).agg(
        expr("min(struct(id, text_hash, line_no)) AS first")
    )
    return grouped_df.selectExpr("first", "line", "length(line) AS length")


def _segment_keys(
    lines: DataFrame, probes: list[Probe], tolerance: Tolerance
) -> DataFrame:
    """Generate a join ``key`` for each probe that applies to a line. ``is_own`` flags the line's own segments."""
    exploded_probes = inline(
        array(*(struct(*map(lit, probe)) for probe in probes))
    ).alias(*Probe._fields)
    edits, shorter_by, segment, shift = map(col, Probe._fields)
    length = col("length") - shorter_by
    start, end = (
        floor(length / (edits + 1) * boundary + 0.5).cast("int")
        for boundary in (segment, segment + 1)
    )
    # Indexing into a string requires a scan. ASCII text can be sliced as bytes instead, which gives the same hash.
    bytes_hash, string_hash = (
        xxhash64(length, segment, col(name).substr(start + shift + 1, end - start))
        for name in ("ascii", "line")
    )
    key = when(col("ascii").isNotNull(), bytes_hash).otherwise(string_hash)
    encoded_df = lines.withColumn(
        "ascii", expr("if(octet_length(line) = length, binary(line), NULL)")
    )
    probes_df = encoded_df.select("*", exploded_probes).where(
        tolerance.edits(length) == edits
    )
    return probes_df.select(
        key.alias("key"), "line_id", ((shorter_by == 0) & (shift == 0)).alias("is_own")
    )


def _shared_segments(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the ``_segment_keys`` where one line's probe matches another line's segment.

    The index stores only the minimum and maximum line ID per segment, so each probe joins to at most one row.
    If several lines own a segment, each is emitted by its own probe. A sole owner is emitted by the probes that hit it.
    """
    probes = probes_for(tolerance.max_edits)
    segments = _segment_keys(
        lines,
        [probe for probe in probes if not probe.shorter_by and not probe.shift],
        tolerance,
    )
    index = segments.groupBy("key").agg(
        F.min("line_id").alias("lowest"), F.max("line_id").alias("highest")
    )
    hits = lookup(
        _segment_keys(lines, probes, tolerance),
        index,
        ["key"],
        "inner",
        HotKeys(segments, "line_id"),
    )
    pair = expr(
        "array(struct(line_id, is_own), struct(lowest AS line_id, true AS is_own))"
    )
    matched_df = hits.where("lowest != line_id OR highest != line_id").select(
        "key", inline(pair)
    )
    return matched_df.groupBy("key", "line_id").agg(bool_or("is_own").alias("is_own"))


def _split_hot_keys(
    candidates: DataFrame, max_edits: int, hot_key_threshold: int
) -> DataFrame:
    """Replace each ``key`` shared by more than ``hot_key_threshold`` lines with one key per subsequence hash."""
    hot_keys_df = (
        candidates.groupBy("key")
        .count()
        .where(col("count") > hot_key_threshold)
        .select("key")
    )
    hot_keys_df, hot_key_count = snapshot_with_metric(hot_keys_df)
    if not hot_key_count:
        return candidates
    hot_keys = HotKeys(candidates, "line_id")
    hot_df, cold_df = (
        lookup(candidates, hot_keys_df, ["key"], how, hot_keys)
        for how in ("left_semi", "left_anti")
    )
    hashed_df = snapshot(
        hot_df.withColumn("strand", subsequence_hashes(col("line"), max_edits))
    )
    rekeyed_df = hashed_df.withColumn("strand", explode("strand")).withColumn(
        "key", xxhash64("key", "strand")
    )
    return cold_df.unionByName(rekeyed_df.drop("strand"))


def _find_near_duplicates(
    lines: NumberedSnapshot, tolerance: Tolerance, tile_rows: int
) -> DataFrame:
    """Return the ``line_id`` of each line with an earlier match. A pair's shorter line determines the search used."""
    if tolerance.max_edits is not None and tolerance.max_edits <= SMALL_EDIT_LIMIT:
        return _find_small_edit_duplicates(lines, lines.rows, tolerance, tile_rows)
    min_long_length = (SMALL_EDIT_LIMIT + 1) * tolerance.chars_per_edit
    short_df = lines.rows.where(col("length") < min_long_length + SMALL_EDIT_LIMIT)
    short_duplicates = _find_small_edit_duplicates(
        lines,
        short_df,
        Tolerance(SMALL_EDIT_LIMIT, tolerance.chars_per_edit),
        tile_rows,
    )
    return short_duplicates.union(
        find_long_duplicates(lines, tolerance, min_long_length, tile_rows)
    )


def _find_small_edit_duplicates(
    lines: NumberedSnapshot, search_df: DataFrame, tolerance: Tolerance, tile_rows: int
) -> DataFrame:
    """Find near-duplicates within a small edit limit. The semi join stops at the first match and emits no pairs."""
    candidates = lines.fetch(
        _shared_segments(search_df, tolerance), parities=bigram_parities(col("line"))
    )
    candidates = _split_hot_keys(candidates, tolerance.max_edits, tile_rows)
    left, right = assign_tiles(candidates, candidates, ["key"], "line_id", tile_rows)

    def column_pair(column: str) -> tuple[Column, Column]:
        return col(f"later.{column}"), col(f"earlier.{column}")

    allowed_edits = tolerance.edits(least(*column_pair("length")))
    is_candidate = expr(
        "later.key = earlier.key AND later.tile = earlier.tile"
        " AND (later.is_own OR earlier.is_own) AND earlier.first < later.first"
    )
    passes_prefilter = (
        expr("bit_count(later.parities ^ earlier.parities)")
        <= FLIPS_PER_EDIT * allowed_edits
    )
    is_match = when(
        passes_prefilter,
        bounded_edit_distance(*column_pair("line"), tolerance.max_edits)
        <= allowed_edits,
    )
    return (
        left.alias("later")
        .join(right.alias("earlier"), is_candidate & is_match, "left_semi")
        .select("line_id")
    )
