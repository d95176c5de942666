"""Candidate generation for long lines: find the shared passage every match must have, without materializing pairs.

The indexed line of a pair (``owner``) is split into ``SPARE_SEGMENTS`` more segments than its edit limit. Consider the
last segment preceded by at least as many edits as segments. The two counts are equal, the segment is unchanged, the
next has at most one edit, and the next two have at most two (the pigeonring principle of Qin and Xiao, 2018). The query
line (``seeker``) probes at every character position. Unrelated lines often share a segment but rarely the text after
it, so both sides carry that right context (``sequel``).

The segment belongs to a run of shared segments. Only the first in a run, whose left context (``prequel``) differs,
counts as a hit. A passage common to many lines therefore produces only a few rows per line, regardless of its length.

Of two unresolved lines, the longer is the query. A confirmed duplicate (``is_settled``) is never a query: it is indexed
for both longer and shorter lines, unless their document precedes its own. Two confirmed duplicates are never compared.

Probes are many times larger than their source text. The text is therefore shuffled into tiles, one per length class
and position range (zone), and only then exploded into segments and probes, which join without another shuffle. Each
task builds a hash index of its segments that cannot spill, so index sizes are estimated up front and the indexes are
built for one part of the key space at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import methodcaller, or_
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    instr,
    isnull,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    shiftright,
    substr,
    substring,
    when,
    xxhash64,
)

from spokehouse.llm.dedup.edit_distance import LATIN_1, to_latin_1
from spokehouse.sources.frames import union_all

if TYPE_CHECKING:
    from spokehouse.llm.dedup.lines import Tolerance

SPARE_SEGMENTS = 2
LENGTH_CLASS_RATIO = 1.125
CHARS_PER_ZONE = 5_000_000
MAX_ZONES = 8
# Target characters of a line per zone, even for small inputs. Narrow zones keep each index small.
ZONE_WIDTH = 50
# Tiles with less text than this share a task.
CHARS_PER_TASK = 500_000
# Larger length classes are searched one part of the key space at a time, which bounds the lookups per task.
CHARS_PER_PART = 50_000_000
# Maximum size of the rows in a task's index. The index grows by doubling, so peak memory is over twice this.
INDEX_BYTES = 100_000_000
# Index sizes are estimated from a sample, at a rate that draws roughly this many lines from a full index.
INDEX_SAMPLE = 1000
# Number of hash slots used to estimate index sizes and assign keys to parts.
KEY_SLOTS = 240
# Number of parts that reuse one shuffle of the text. More would make the query plan too large.
PARTS_PER_SHUFFLE = 4
# Above this many parts, the probes are shuffled once and sorted instead of being regenerated for each part.
MAX_PARTS = 24
# A longer line could hold enough copies of one segment to slow down every probe for it.
VERY_LONG_LINE_CHARS = 2000
SEQUEL_EDITS = 2
POOLED_COLUMNS = ("line_id", "length", "at", "document")
SPAN_COLUMNS = ("codes", "start", "end", "offset", "period")


def length_class(length: Column) -> Column:
    return log(LENGTH_CLASS_RATIO, length + 1).cast("int")


@dataclass(frozen=True)
class SegmentJoinSide:
    """One side of the join between probes and segments, with ``rows`` aliased as ``side``.

    Until ``detached`` drops the text spans, the context around each row is extracted only when a join needs it.
    """

    side: str
    rows: DataFrame
    prequel: Column
    sequel: Column

    def bounds(self, name: str) -> list[Column]:
        """Return each row's minimum and maximum for a column. They are equal unless the column was aggregated."""
        return [
            col(f"{self.side}.{name if name in self.rows.columns else prefix + name}")
            for prefix in ("min_", "max_")
        ]

    def where(self, condition: Column) -> SegmentJoinSide:
        return replace(self, rows=self.rows.where(condition))

    def having(
        self, other: SegmentJoinSide, condition: Column, join_hint: str
    ) -> SegmentJoinSide:
        return replace(
            self,
            rows=self.rows.join(other.rows.hint(join_hint), condition, "left_semi"),
        )

    def detached(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> SegmentJoinSide:
        """Replace the span columns with the context columns, then apply ``transform`` (e.g. a shuffle or aggregation)."""
        narrow_df = self.rows.withColumns(
            {"prequel": self.prequel, "sequel": self.sequel}
        ).drop(*SPAN_COLUMNS)
        result_df = transform(narrow_df.alias(self.side)).alias(self.side)
        return SegmentJoinSide(
            self.side,
            result_df,
            col(f"{self.side}.prequel"),
            col(f"{self.side}.sequel"),
        )

    def pooled(self) -> SegmentJoinSide:
        """Aggregate identical passages into min/max ranges, grouping rows with a null ``document`` separately."""
        min_columns = [
            F.min(self.bounds(name)[0]).alias(f"min_{name}") for name in POOLED_COLUMNS
        ]
        max_columns = [
            F.max(self.bounds(name)[1]).alias(f"max_{name}") for name in POOLED_COLUMNS
        ]
        group_keys = (
            "tile",
            "key",
            "prequel",
            "sequel",
            isnull("document").alias("is_in_doubt"),
        )
        return self.detached(
            lambda df: df.groupBy(*group_keys).agg(*min_columns, *max_columns)
        )


@dataclass(frozen=True)
class PassageSearch:
    """A search of query lines of length ``shortest`` to ``longest`` against indexed lines of at least ``min_length``.

    The query lines fall into the given length ``classes``, each with at most ``class_chars`` characters in total.
    """

    tolerance: Tolerance
    min_length: int
    shortest: int
    longest: int
    classes: range
    class_chars: int

    @property
    def width(self) -> int:
        """Segment width in characters, chosen so that even the shortest indexed line has its spare segments."""
        chars_per_edit = self.tolerance.chars_per_edit
        return (
            self._shortest_owner
            * chars_per_edit
            // (self._shortest_owner + SPARE_SEGMENTS * chars_per_edit)
        )

    def works_like(self, other: PassageSearch) -> bool:
        """Return whether both searches use the same segment width and strategy, so merging them costs nothing."""
        return self.width == other.width and (self.longest > VERY_LONG_LINE_CHARS) == (
            other.longest > VERY_LONG_LINE_CHARS
        )

    def extended(self, other: PassageSearch) -> PassageSearch:
        """Merge this search with ``other``, which covers longer lines."""
        classes = range(self.classes.start, other.classes.stop)
        class_chars = max(self.class_chars, other.class_chars)
        return PassageSearch(
            self.tolerance,
            self.min_length,
            self.shortest,
            other.longest,
            classes,
            class_chars,
        )

    def shared_keys(self, lines: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of each line's matching ``tile`` and ``key`` values, with ``is_own`` set on the indexed side.

        Both semi joins stop at the first match, so the rows per line do not grow with the lines sharing its passage.
        Lines flagged ``is_settled`` must have a ``document``: the ID of the document in which they first occur.
        """
        query_spans = self._sought(lines)
        index_spans = self._owned(lines)
        num_tasks = self._tasks
        num_parts = self._parts(index_spans)
        if num_parts > MAX_PARTS:
            repartition_by_key = methodcaller(
                "repartition", num_tasks * num_parts, "tile", "key"
            )
            yield self._joined(
                *(
                    side.detached(repartition_by_key)
                    for side in self._cuts(query_spans, index_spans)
                )
            )
            return
        sides = self._cuts(
            *(
                side.repartitionById(num_tasks, "tile")
                for side in (query_spans, index_spans)
            )
        )

        def search_part(part: int) -> DataFrame:
            is_in_part = _key_slot() % num_parts == part if num_parts > 1 else lit(True)
            return self._joined(*(side.where(is_in_part) for side in sides), num_tasks)

        for batch_start in range(0, num_parts, PARTS_PER_SHUFFLE):
            yield union_all(
                map(
                    search_part,
                    range(batch_start, min(batch_start + PARTS_PER_SHUFFLE, num_parts)),
                )
            )

    @property
    def _shortest_owner(self) -> int:
        chars_per_edit = self.tolerance.chars_per_edit
        return max(
            self.shortest * chars_per_edit // (chars_per_edit + 1), self.min_length
        )

    @property
    def _step(self) -> int:
        return max(self.width, 1)

    @property
    def _zones(self) -> int:
        return min(
            max(
                self.longest // ZONE_WIDTH, math.ceil(self.class_chars / CHARS_PER_ZONE)
            ),
            MAX_ZONES,
        )

    @property
    def _tasks(self) -> int:
        return len(self.classes) * min(
            math.ceil(self.class_chars / min(CHARS_PER_TASK, CHARS_PER_ZONE)),
            self._zones,
        )

    def _parts(self, index_spans: DataFrame) -> int:
        """Return the number of parts needed to keep each index within ``INDEX_BYTES``.

        The result exceeds ``MAX_PARTS`` if a single key is over that limit.
        """
        slot_sizes = self._index_weights(index_spans)

        def max_index_bytes(num_parts: int) -> float:
            index_sizes = Counter()
            for task, slot, size_bytes in slot_sizes:
                index_sizes[task, slot % num_parts] += size_bytes
            return max(index_sizes.values(), default=0)

        num_parts = math.ceil(
            max(self.class_chars / CHARS_PER_PART, max_index_bytes(1) / INDEX_BYTES)
        )
        while num_parts <= MAX_PARTS and max_index_bytes(num_parts) > INDEX_BYTES:
            num_parts += 1
        return num_parts

    def _index_weights(self, index_spans: DataFrame) -> list[tuple[int, int, float]]:
        """Estimate the index size in bytes per task and key slot. Sampling does not affect the search results."""
        length = col("length")
        sample_interval = math.ceil(INDEX_BYTES / INDEX_SAMPLE / 2)
        # Sample with probability proportional to length, so that very large lines are always included.
        sample_df = index_spans.where(
            pmod(xxhash64("line_id"), lit(sample_interval)) < length
        )
        _, segments = self._cuts(sample_df, sample_df)
        # Eight bytes each for every column, the null bitmap and the next-row pointer, plus ``sequel`` and any ID.
        fixed_bytes = 8 * (len(self._index(segments).rows.columns) + 2) + 2 * self.width
        row_bytes = fixed_bytes + coalesce(
            octet_length(col("document").cast("string")), lit(0)
        )
        by_slot = segments.rows.groupBy(col("tile") % self._tasks, _key_slot())
        return by_slot.agg(
            F.sum(row_bytes * greatest(sample_interval / length, lit(1)))
        ).collect()

    def _sought(self, lines: DataFrame) -> DataFrame:
        """Build the query spans by splitting each query line evenly across the zones of its own length class."""
        length, zone = col("length"), col("zone")
        query_df = lines.where(
            length.between(self.shortest, self.longest) & ~col("is_settled")
        )
        start, stop = (
            ceil(length.cast("bigint") * boundary / self._zones)
            for boundary in (zone, zone + 1)
        )
        end = least(stop - 1, length - max(2 * self.width - 1, 0))
        return self._stretches(
            query_df, array(length_class(length)), start, end, SEQUEL_EDITS
        )

    def _owned(self, lines: DataFrame) -> DataFrame:
        """Build the index spans: for each length class a line can match, the segments that can shift into each zone."""
        length = col("length")
        zone = col("zone")
        is_settled = col("is_settled")
        edits = self.tolerance.edits(length).cast("bigint")
        min_query_length = when(is_settled, length - edits).otherwise(length)
        max_indexed_length = (
            self.longest + self.longest // self.tolerance.chars_per_edit
        )
        index_df = lines.where(
            length.between(self._shortest_owner, max_indexed_length)
            & (min_query_length <= self.longest)
        )
        shortest = lit(self.shortest)
        longest = lit(self.longest)
        length_bounds = (
            greatest(least(bound, longest), shortest)
            for bound in (min_query_length, length + edits)
        )
        num_zones = self._zones
        step = self._step
        length_diffs = (min_query_length - length, edits)

        def segment_at(
            boundary: Column,
            length_diff: Column,
            twice_shift: Column,
            stride: int = step,
        ) -> Column:
            return (2 * boundary * (length + length_diff) - num_zones * twice_shift) / (
                2 * num_zones * stride
            )

        # Only half the edits left after the length difference can shift a segment, since the shift must be undone.
        first_segment = least(
            *(segment_at(zone, diff, diff + edits) for diff in length_diffs)
        )
        last_segment = greatest(
            *(segment_at(zone + 1, diff, diff - edits) for diff in length_diffs)
        )
        # Each preceding segment leaves one fewer edit for undoing the shift.
        last_segment = least(
            last_segment,
            segment_at(
                zone + 1, length_diffs[0], 2 * (length_diffs[0] - edits), step + 1
            ),
        )
        if step > 1:
            first_segment = greatest(
                first_segment, segment_at(zone, edits, 4 * edits, step - 1)
            )
        return self._stretches(
            index_df.withColumn("document", when(is_settled, col("document"))),
            sequence(*map(length_class, length_bounds)),
            greatest(ceil(first_segment), lit(0)) * step,
            least(floor(last_segment), edits) * step,
        )

    def _stretches(
        self,
        lines: DataFrame,
        classes: Column,
        start: Column,
        end: Column,
        extra_chars: int = 0,
    ) -> DataFrame:
        """Extract each ``tile``'s text span, covering segments that begin from ``start`` to ``end`` and their context.

        Lines are encoded as bytes because indexing into a string requires a scan. Left padding gives the first segment
        a left context.
        """
        line = col("line")
        ascii_bytes = when(octet_length(line) == col("length"), line.cast("binary"))
        line_bytes = ascii_bytes.otherwise(encode(to_latin_1(line), LATIN_1))
        return (
            lines.withColumn("codes", concat(lit(bytes(self.width)), line_bytes))
            .withColumn("class", explode(classes))
            .withColumn("zone", explode(lit(list(range(self._zones)))))
            .withColumns({"start": start.cast("int"), "end": end.cast("int")})
            .where("start <= end")
            .withColumn("tile", col("class") * self._zones + col("zone"))
            .withColumn(
                "codes",
                expr(
                    f"substr(codes, start + 1, end - start + {4 * self.width + extra_chars})"
                ),
            )
            .select("tile", "line_id", "length", "document", "start", "end", "codes")
        )

    def _cuts(
        self, query_spans: DataFrame, index_spans: DataFrame
    ) -> tuple[SegmentJoinSide, SegmentJoinSide]:
        """Explode the spans into probes and segments. Probes get a longer right context to allow for insertions."""
        width = self.width

        def build_side(
            spans: DataFrame, side: str, step: int, extra_chars: int
        ) -> SegmentJoinSide:
            def slice_span(offset: int, num_chars: int) -> Column:
                return expr(
                    f"substr({side}.codes, {side}.offset + {offset + 1}, {num_chars})"
                )

            is_very_long = self.longest > VERY_LONG_LINE_CHARS
            positions = (
                _explode_distinct_positions(spans, step, 4 * width + extra_chars)
                if is_very_long
                else _explode_positions(spans, step)
            )
            keyed_df = positions.withColumn(
                "key", expr(f"hash(substr(codes, offset + {width + 1}, {width}))")
            )
            left_context_hash = when(
                expr(f"{side}.start + {side}.offset >= {self._step}"),
                xxhash64(slice_span(0, width)),
            )
            return SegmentJoinSide(
                side,
                keyed_df.alias(side),
                left_context_hash,
                slice_span(2 * width, 2 * width + extra_chars),
            )

        return build_side(query_spans, "seeker", 1, SEQUEL_EDITS), build_side(
            index_spans, "owner", self._step, 0
        )

    def _index(self, segments: SegmentJoinSide) -> SegmentJoinSide:
        return (
            segments.pooled()
            if self.longest > VERY_LONG_LINE_CHARS
            else segments.detached()
        )

    def _joined(
        self,
        probes: SegmentJoinSide,
        segments: SegmentJoinSide,
        num_tasks: int | None = None,
    ) -> DataFrame:
        """Return the matching rows from both sides.

        Uses hash joins partitioned by tile if ``num_tasks`` is given, otherwise sort-merge joins, which can spill.
        """
        index = self._index(segments)
        join_hint = "shuffle_hash" if num_tasks else "merge"
        matched_probes = probes.having(index, self._is_hit(probes, index), join_hint)
        # Shuffle the few matched probes so that both consumers reuse the exchange and the join runs only once.
        shuffled_probes = matched_probes.detached(
            lambda df: (
                df.repartitionById(num_tasks, "tile")
                if num_tasks
                else df.repartition("line_id")
            )
        )
        pooled_probes = shuffled_probes.pooled()
        matched_segments = (
            segments.having(
                pooled_probes, self._is_hit(pooled_probes, segments), join_hint
            )
            .detached()
            .rows
        )
        return shuffled_probes.rows.withColumn("is_own", lit(False)).unionByName(
            matched_segments.withColumn("is_own", lit(True))
        )

    def _is_hit(self, probes: SegmentJoinSide, segments: SegmentJoinSide) -> Column:
        """Build the join condition that checks whether a probe and a segment are consistent with a line match.

        For a ``pooled`` side, the condition checks whether a match is possible within the row's min/max ranges.
        """
        query_bounds = probes.bounds
        index_bounds = segments.bounds

        def diff_bounds(name: str) -> tuple[Column, Column]:
            (query_min, query_max), (index_min, index_max) = query_bounds(
                name
            ), index_bounds(name)
            return query_min - index_max, query_max - index_min

        id_diffs, length_diffs, shifts = map(diff_bounds, ("line_id", "length", "at"))
        is_shared = expr("seeker.tile = owner.tile AND seeker.key = owner.key") & (
            (id_diffs[0] != 0) | (id_diffs[1] != 0)
        )
        # Edits before a segment shift it, and edits after it account for the rest of the length difference.
        min_edits_before, max_edits_before = (
            call_function("div", pos, lit(self._step)) for pos in index_bounds("at")
        )
        edits = self.tolerance.edits(
            least(query_bounds("length")[1], index_bounds("length")[1])
        )
        max_edits_after = edits - min_edits_before
        is_in_band = (2 * shifts[1] - length_diffs[0] >= -edits) & (
            2 * shifts[0] - length_diffs[1] <= edits
        )
        length_in_range = (length_diffs[1] >= -edits) & (length_diffs[0] <= edits)
        start_in_range = (shifts[1] >= -max_edits_before) & (
            shifts[0] <= max_edits_before
        )
        end_in_range = (length_diffs[1] - shifts[0] >= -max_edits_after) & (
            length_diffs[0] - shifts[1] <= max_edits_after
        )
        duplicate_doc_id = index_bounds("document")[0]
        is_eligible = when(duplicate_doc_id.isNull(), length_diffs[1] >= 0).otherwise(
            duplicate_doc_id <= query_bounds("document")[1]
        )
        starts_run = coalesce(probes.prequel != segments.prequel, lit(True))
        # A run may start with a larger shift than its position allows if it extends to where that shift is valid.
        run_continues = substring(probes.sequel, 1, self.width) == substring(
            segments.sequel, 1, self.width
        )
        is_candidate = (
            is_shared & is_eligible & length_in_range & is_in_band & end_in_range
        )
        return (
            is_candidate
            & (start_in_range | run_continues)
            & starts_run
            & self._goes_on_alike(probes, segments, max_edits_after)
        )

    def _goes_on_alike(
        self,
        probes: SegmentJoinSide,
        segments: SegmentJoinSide,
        remaining_edits: Column,
    ) -> Column:
        """Check that half of the next segment is unchanged and the right contexts are within the edit limit.

        A single edit always leaves one half of a segment unchanged.
        """

        def slice_context(side: SegmentJoinSide, start: int, stop: int) -> Column:
            return substring(side.sequel, start + 1, stop - start)

        width, middle = self.width, self.width // 2
        if not middle:
            return lit(True)
        second_half_matches = (
            slice_context(probes, middle + shift, width + shift)
            == slice_context(segments, middle, width)
            for shift in (-1, 0, 1)
        )
        either_half_matches = reduce(
            or_,
            second_half_matches,
            slice_context(probes, 0, middle) == slice_context(segments, 0, middle),
        )
        # Edits shift the end of the query's right context. Padding absorbs any trailing text at a constant cost.
        padding = 2 * SEQUEL_EDITS
        padded_context = concat(segments.sequel, lit(bytes(padding)))
        query_context = substring(
            probes.sequel, 1, F.length(segments.sequel) + SEQUEL_EDITS
        )
        threshold = least(remaining_edits.cast("int"), lit(SEQUEL_EDITS)) + padding
        distance = call_function(
            "levenshtein",
            decode(padded_context, LATIN_1),
            decode(query_context, LATIN_1),
            threshold,
        )
        return either_half_matches & (remaining_edits >= 0) & (distance >= 0)


def _key_slot() -> Column:
    return pmod("key", lit(KEY_SLOTS))


def _explode_positions(spans: DataFrame, step: int) -> DataFrame:
    """Explode each span into one row per step, with its position in the line (``at``) and in the span (``offset``)."""
    positions = spans.withColumn("at", explode(sequence("start", "end", lit(step))))
    return positions.withColumn("offset", col("at") - col("start"))


def _explode_distinct_positions(
    spans: DataFrame, step: int, window_size: int
) -> DataFrame:
    """Like ``_explode_positions``, but collapse periodic repeats into one row covering ``min_at`` to ``max_at``.

    The period is estimated at the middle of the span. Positions are merged only if their ``window_size`` characters
    are identical, so a wrong estimate is safe.
    """
    text = decode("codes", LATIN_1)
    middle = shiftright(col("end") - col("start"), 1) + 1
    period = (
        instr(substr(text, middle + 1), substring(text, middle, window_size)) * step
    )

    def has_repeat(sign: str) -> Column:
        current, shifted = (
            f"substr(codes, {offset} + 1, {window_size})"
            for offset in ("offset", f"offset {sign} period")
        )
        return expr(
            f"period > 0 AND at {sign} period >= start AND at {sign} period <= `end` AND {current} = {shifted}"
        )

    first_occurrences = _explode_positions(
        spans.withColumn("period", period), step
    ).where(~has_repeat("-"))
    max_position = when(has_repeat("+"), col("end")).otherwise(col("at"))
    return first_occurrences.withColumn("max_at", max_position).withColumnRenamed(
        "at", "min_at"
    )
