"""Near-duplicate detection for lines with arbitrarily large edit limits, using only DataFrame functions.

Probing for every segment of every possible length is cubic in the number of allowed edits. Long lines are instead
matched on shared ``passages``, a filter with no false negatives. Candidates are then clustered, and each line is
compared with earlier lines in its cluster until one matches. No step materializes all pairs in a duplicate group.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm.dedup.edit_distance import (
    character_counts,
    definitely_within_edits,
    edit_distance_lower_bound,
    within_edits,
)
from spokehouse.llm.dedup.numbered import NumberedSnapshot
from spokehouse.llm.dedup.passages import PassageSearch, length_class
from spokehouse.llm.tiles import assign_tiles
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot

if TYPE_CHECKING:
    from spokehouse.llm.dedup.lines import Tolerance

AFFIX_CHARS = 20
# A search copies the text several times. To limit disk usage, all lengths are covered in sequential passes.
PASS_CHARS = 8_000_000
PASS_SHARE = 0.2
# Long lines are expensive to compare, so the row count on each side of a tile is divided by this factor.
TILE_DIVISOR = 5


def find_long_duplicates(
    lines: NumberedSnapshot, tolerance: Tolerance, min_length: int, tile_rows: int
) -> DataFrame:
    """Return the ``line_id`` of each line with an earlier match, where both are at least ``min_length`` long."""
    long_df = lines.rows.where(col("length") >= min_length)
    if not (passes := _plan_search_passes(long_df, tolerance, min_length)):
        return long_df.select("line_id")
    # Fast path: one match is enough, and most near-duplicates match one of a few likely candidates.
    affix_duplicates = _verify_candidate_pairs(
        lines, _pairs_by_affix(long_df, tolerance, tile_rows), tolerance
    )
    duplicate_flags = affix_duplicates.selectExpr("line_id", "true AS found")
    flagged_df = lines.joined(duplicate_flags, "left").selectExpr(
        "line_id",
        "length",
        "line",
        "first.id AS document",
        "found IS NOT NULL AND first.id IS NOT NULL AS is_settled",
    )
    shared_keys = union_all(
        snapshot(keys) for search in passes for keys in search.shared_keys(flagged_df)
    )
    clusters = _candidate_clusters(
        snapshot(
            shared_keys.select(
                xxhash64("tile", "key").alias("key"), "line_id", "is_own"
            ).distinct()
        )
    )
    # Join the flags before fetching the text, and count characters before exploding to one row per cluster.
    candidates = lines.joined(
        snapshot(clusters.join(duplicate_flags, "line_id", "left"))
    )
    char_counts_df = candidates.withColumn("counts", character_counts(col("line")))
    members = snapshot(char_counts_df.select("*", inline("circles")).drop("circles"))
    return affix_duplicates.union(
        _match_within_clusters(members, tolerance, math.ceil(tile_rows / TILE_DIVISOR))
    )


def _plan_search_passes(
    df: DataFrame, tolerance: Tolerance, min_length: int
) -> list[PassageSearch]:
    """Plan searches that together cover all line lengths. Only per-class statistics are collected to the driver."""
    class_stats = (
        df.groupBy(length_class(col("length")))
        .agg(F.min("length"), F.max("length"), F.sum("length"))
        .collect()
    )
    chars_by_class = Counter(
        {class_id: char_count for class_id, *_, char_count in class_stats}
    )
    searches = []
    pass_chars = 0
    max_pass_chars = max(PASS_CHARS, PASS_SHARE * chars_by_class.total())
    for class_id, shortest, longest, char_count in sorted(class_stats):
        # Lines from the previous length class are indexed too.
        class_chars = max(char_count, chars_by_class[class_id - 1])
        search = PassageSearch(
            tolerance,
            min_length,
            shortest,
            longest,
            range(class_id, class_id + 1),
            class_chars,
        )
        pass_chars += char_count
        if searches and pass_chars <= (
            max_pass_chars if search.works_like(searches[-1]) else PASS_CHARS
        ):
            searches[-1] = searches[-1].extended(search)
        else:
            searches.append(search)
            pass_chars = char_count
    return searches


def _match_length_bounds(tolerance: Tolerance) -> tuple[Column, Column]:
    """Return lower and upper bounds on the length of a matching line."""
    length = col("length")
    return length - tolerance.edits(length), length + tolerance.edits(length)


def _pairs_by_affix(df: DataFrame, tolerance: Tolerance, tile_rows: int) -> DataFrame:
    """Pair each ``later`` line with the first and a recent ``earlier`` line that share its prefix or suffix."""
    affix_keys = (
        xxhash64(length_class(col("length")), affix_fn("line", lit(AFFIX_CHARS)))
        for affix_fn in (F.left, F.right)
    )
    keyed_df = snapshot(
        df.select(
            explode(array(*affix_keys)).alias("key"), "first", "line_id", "length"
        )
    )
    # Nearly all affixes are unique. A count filters them out without the sort needed to find each group's first line.
    group_sizes = (
        keyed_df.groupBy("key").agg(expr("count(*) AS size")).where("size > 1")
    )
    shared_df = snapshot(
        lookup(keyed_df, group_sizes, ["key"], "inner", HotKeys(keyed_df, "line_id"))
    )
    first_lines = shared_df.groupBy("key").agg(
        expr("min(struct(first, line_id, length)) AS head")
    )
    joined_df = lookup(
        shared_df, first_lines, ["key"], "inner", HotKeys(shared_df, "line_id")
    )
    tile = pmod(xxhash64("line_id"), ceil(col("size") / tile_rows))
    previous_line = lag(struct("first", "line_id", "length")).over(
        Window.partitionBy("key", tile).orderBy("first")
    )
    pairs = joined_df.withColumn("recent", previous_line).withColumn(
        "other", explode(array("head", "recent"))
    )
    candidates = pairs.where("other.line_id != line_id").where(
        col("other.length").between(*_match_length_bounds(tolerance))
    )
    return candidates.selectExpr(
        "line_id AS later", "other.line_id AS earlier"
    ).distinct()


def _candidate_clusters(shared_keys: DataFrame) -> DataFrame:
    """Assign each query line to one cluster (``circle``), along with all indexed lines hit by that cluster's queries.

    The cluster ID is the smallest indexed line ID that a query hits. Most lines in a duplicate group get the same ID,
    so the group's keys are resolved to indexed lines once, and two lines are compared once however many keys they
    share. The result has one row per line, with its clusters listed in ``circles``.
    """
    query_df = shared_keys.where("NOT is_own")
    index_df = shared_keys.where("is_own")
    hot_keys = HotKeys(shared_keys, "line_id")
    min_id_by_key = index_df.groupBy("key").agg(F.min("line_id").alias("circle"))
    hits = lookup(query_df, min_id_by_key, ["key"], "inner", hot_keys)
    query_members = snapshot(
        hits.withColumn("circle", F.min("circle").over(Window.partitionBy("line_id")))
    )
    # Many keys map an indexed line to the same few clusters, so deduplicate the clusters before exploding.
    clusters_by_key = query_members.groupBy("key").agg(
        collect_set("circle").alias("circles")
    )
    distinct_clusters = array_distinct(flatten(collect_set("circles"))).alias("circles")
    clusters_by_line = (
        lookup(index_df, clusters_by_key, ["key"], "inner", hot_keys)
        .groupBy("line_id", "is_own")
        .agg(distinct_clusters)
    )
    index_members = clusters_by_line.withColumn("circle", explode("circles"))
    members = union_all(
        side.select("circle", "line_id", "is_own")
        for side in (query_members, index_members)
    )
    return members.groupBy("line_id").agg(
        collect_set(struct("circle", "is_own")).alias("circles")
    )


def _match_within_clusters(
    members: DataFrame, tolerance: Tolerance, tile_rows: int
) -> DataFrame:
    """Return the ``line_id`` of each member not yet ``found`` with an earlier match on its cluster's opposite side."""
    unresolved_df = members.where("found IS NULL").withColumn("side", col("is_own"))
    candidates = members.withColumn("side", ~col("is_own"))
    tiled_dfs = assign_tiles(
        unresolved_df, candidates, ["circle", "side"], "line_id", tile_rows
    )
    # Tiles are small but CPU-intensive. Repartition explicitly so Spark does not coalesce them into a few tasks.
    left, right = (
        df.repartition(
            get_shuffle_partitions(df.sparkSession), "circle", "side", "tile"
        )
        for df in tiled_dfs
    )

    def column_pair(column: str) -> tuple[Column, Column]:
        return col(f"later.{column}"), col(f"earlier.{column}")

    allowed_edits = tolerance.edits(least(*column_pair("length")))
    is_candidate = expr(
        "later.circle = earlier.circle AND later.side = earlier.side AND later.tile = earlier.tile"
        " AND if(later.is_own, later.length < earlier.length, later.length >= earlier.length OR earlier.found)"
        " AND earlier.first < later.first"
    )
    length_in_range = (
        F.abs(col("later.length") - col("earlier.length")) <= allowed_edits
    )
    passes_prefilter = length_in_range & (
        edit_distance_lower_bound(*column_pair("counts")) <= allowed_edits
    )
    is_match = when(passes_prefilter, within_edits(*column_pair("line"), allowed_edits))
    return (
        left.alias("later")
        .join(right.alias("earlier"), is_candidate & is_match, "left_semi")
        .select("line_id")
    )


def _verify_candidate_pairs(
    lines: NumberedSnapshot, pairs: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return the ``line_id`` of each ``later`` line that definitely matches one of its ``earlier`` candidates."""
    # Pairs can outnumber lines, so use sort-merge joins, which can spill to disk.
    earlier_df = lines.joined(
        pairs.selectExpr("earlier AS line_id", "later"), method="merge"
    )
    paired_df = lines.joined(
        earlier_df.selectExpr("later AS line_id", "struct(line, length) AS other"),
        method="merge",
    )
    allowed_edits = tolerance.edits(least("length", "other.length"))
    is_match = definitely_within_edits(col("line"), col("other.line"), allowed_edits)
    return snapshot(paired_df.where(is_match).select("line_id").distinct())
