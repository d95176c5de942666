"""Near-duplicate embedding detection using product quantisation.

Each distinct vector is a member of one inverted list (its ``home``) and probes every list that may hold its neighbours.
A probe is a short code of the vector's residual for that list, so it takes about 40 bytes regardless of dimension.
Spark cogroups each list's encoded probes with its members' exact vectors in tiles of bounded size, where distance table
lookups prune nearly all pairs. Exact vectors are then fetched to verify the candidates by cosine similarity.
Each tile emits link counts and a spanning forest, so a large cluster of near-duplicates is never materialised as pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    forall,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm.columns import named
from spokehouse.llm.dedup.components import component_ids
from spokehouse.llm.dedup.numbered import NumberedSnapshot
from spokehouse.llm.dedup.quantiser import (
    ROUNDING_TOLERANCE,
    ROWS_PER_BATCH,
    Quantiser,
    normalize_rows,
)
from spokehouse.llm.sampling import bounded_sample
from spokehouse.llm.tiles import assign_tiles
from spokehouse.llm.workers import apply_batch_udf
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.scratch import snapshot_with_metric, snapshot

SAMPLED_PER_LIST = 16
# Tiles shrink with partition size, but must stay large enough to amortise the overhead of a Python call.
MIN_TILE_ROWS = 128
TILE_KEYS = ("scope", "list_no", "tile")


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    recall: float = 0.999,
    subspaces: int = 16,
    sample_values: int = 2**22,
    tile_rows: int = 1000,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``min_cosine`` into connected components.

    Returns each row's id, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the minimum
    id in its component) and ``kept`` (whether it has that id). Pairs below the threshold are never linked. Probing is
    tuned to reach ``recall`` for pairs at the threshold, and higher recall for closer pairs; a ``recall`` of 1 is exact.
    The index is trained on a sample of at most ``sample_values`` elements in total, then populated with every vector.

    Vectors are compared only if they have the same dimension and the same value in the ``within`` column. A vector is
    never linked if it is null, empty or zero, contains a null or non-finite element, or has a null ``within`` value.
    Repeated rows are linked like any other duplicates. A null id is the minimum only if there is no non-null id.
    Other columns are ignored, and empty input gives an empty result.
    """
    vector = named(vector_column)
    label = named(within) if within else lit(0)
    scope = struct(label.alias("label"), size(vector).alias("width"))
    hashes = (xxhash64(lit(seed), scope, vector) for seed in range(2))
    digest = when(label.isNotNull() & _is_finite_nonzero(vector), struct(*hashes))
    df = embeddings.select(named(id_column), digest, scope, vector).toDF(
        "id", "digest", "scope", "vector"
    )
    row_digests, (valid_count, mean_dim) = snapshot_with_metric(
        df.selectExpr("id", "digest", "if(digest IS NULL, NULL, scope.width) AS width"),
        expr("struct(count(width), coalesce(ceil(avg(width)), 1))"),
    )
    valid_df = df.dropna(subset="digest")
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    quantiser = _fit_quantiser(
        valid_df, valid_count, mean_dim, subspaces, sample_values, radius, recall
    )
    distinct_df = valid_df.groupBy("digest", "scope", "vector").agg(
        expr("min(id) first_id"), expr("count(*) copies")
    )
    index = NumberedSnapshot(_with_probes(distinct_df, quantiser), "node")

    partition_rows = max(
        valid_count // get_shuffle_partitions(df.sparkSession), MIN_TILE_ROWS
    )
    candidates = index.fetch(
        _shortlist(index.rows, quantiser, radius, min(tile_rows, partition_rows))
    )
    matches = snapshot(_rerank(candidates, min_cosine))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("others"))
    linked_nodes = link_counts.join(
        component_ids(index.rows, matches.selectExpr("node AS a", "root AS b")), "node"
    )
    groups = index.rows.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(others, 0) AS links",
        "coalesce(component_id, first_id) AS smallest",
    )
    component_id = coalesce("smallest", "id")
    return (
        lookup(row_digests, groups, ["digest"], hot=HotKeys(row_digests, "id"))
        .select(
            "id",
            coalesce("links", lit(0)),
            component_id,
            component_id.eqNullSafe(col("id")),
        )
        .toDF(id_column, "n_links", "component_id", "kept")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _fit_quantiser(
    df: DataFrame,
    row_count: int,
    dim: int,
    subspaces: int,
    sample_values: int,
    radius: float,
    recall: float,
) -> Quantiser:
    subspaces = min(subspaces, dim)
    dim = math.ceil(dim / subspaces) * subspaces
    sample_df = bounded_sample(
        df, row_count, max(sample_values // dim, 1), struct("id", "digest")
    )
    sample = _to_index_vectors(
        sample_df.select(F.slice("vector", 1, dim)).toArrow()[0].combine_chunks(), dim
    )
    num_lists = max(min(math.isqrt(row_count), len(sample) // SAMPLED_PER_LIST), 1)
    return Quantiser.fit(
        sample if len(sample) else np.ones((1, dim)),
        num_lists,
        subspaces,
        radius,
        recall,
    )


def _with_probes(df: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add each vector's ``home`` list and its ``probes``, each with a list number, codes and quantisation error."""
    entry = apply_batch_udf(
        partial(_index_entries, quantiser),
        "struct<home: bigint, probes: array<struct<list_no: bigint, codes: binary, error: float>>>",
        col("vector"),
        slice_bytes=ROWS_PER_BATCH * quantiser.width * 4,
    )
    return df.withColumn("entry", entry).select(*df.columns, "entry.*")


def _shortlist(
    index: DataFrame, quantiser: Quantiser, radius: float, tile_rows: int
) -> DataFrame:
    """Return each candidate ``node`` with its tile and an ``is_probe`` flag, which is false for list members."""
    probes = index.select("scope", "node", "home", inline("probes"))
    members = index.selectExpr(
        "scope", "node", "home AS list_no", "probes.list_no AS probed", "vector"
    )
    # Both sides derive from the same DataFrame. Re-alias their columns to avoid ambiguous references.
    sides = (
        side.toDF(*side.columns)
        for side in assign_tiles(probes, members, TILE_KEYS[:2], "node", tile_rows)
    )
    probe_tiles, member_tiles = (side.groupBy(*TILE_KEYS) for side in sides)

    def find_candidates(tile_probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        is_candidate = np.zeros((len(tile_probes), len(tile_members)), bool)
        if is_candidate.size:
            is_candidate = _candidate_mask(
                tile_probes, tile_members, quantiser, radius
            ) & _canonical_pair_mask(tile_probes, tile_members)
        filtered_sides = tile_probes.filter(
            is_candidate.any(axis=1)
        ), tile_members.filter(is_candidate.any(axis=0))
        candidates = pa.concat_tables(filtered_sides, promote_options="default").select(
            ["list_no", "tile", "node"]
        )
        return candidates.append_column(
            "is_probe", pa.array(np.arange(len(candidates)) < len(filtered_sides[0]))
        )

    output_schema = "list_no bigint, tile bigint, node bigint, is_probe boolean"
    return probe_tiles.cogroup(member_tiles).applyInArrow(
        find_candidates, output_schema
    )


def _rerank(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidates exactly, returning each matched ``node`` with its per-tile ``links`` count and ``root``."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _links(
            tile.filter(tile["is_probe"]),
            tile.filter(pc.invert(tile["is_probe"])),
            min_cosine,
        )

    projected_df = candidates.selectExpr(
        *TILE_KEYS,
        "is_probe",
        "node",
        "home",
        "probes.list_no probed",
        "copies",
        "vector",
    )
    return projected_df.groupBy(*TILE_KEYS).applyInArrow(
        find_links, "node bigint, links bigint, root bigint"
    )


def _to_index_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalise vectors, then pad or truncate them to the index dimension, neither of which increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), dim))
    for length in np.unique(lengths):
        points[lengths == length, :length] = _unit_vectors(
            vectors.filter(lengths == length)
        )[:, :dim]
    return points


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(
        pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    )


def _index_entries(quantiser: Quantiser, vectors: pa.Array) -> pa.Array:
    points = _to_index_vectors(vectors, quantiser.width)
    home_lists, boundary_distances = quantiser.borders(points)
    point_indices, list_ids = np.nonzero(boundary_distances <= quantiser.margin)
    batches = np.array_split(
        np.arange(len(list_ids)), len(list_ids) // ROWS_PER_BATCH + 1
    )
    encoded = (
        quantiser.encode(points[point_indices[batch]], list_ids[batch])
        for batch in batches
    )
    codes, errors = map(np.concatenate, zip(*encoded, strict=True))
    fields = [list_ids, list(map(bytes, codes)), errors.astype(np.float32)]
    probes = pa.StructArray.from_arrays(fields, ["list_no", "codes", "error"])
    offsets = np.searchsorted(point_indices, np.arange(len(points) + 1)).astype(
        np.int32
    )
    return pa.StructArray.from_arrays(
        [home_lists, pa.ListArray.from_arrays(offsets, probes)], ["home", "probes"]
    )


def _candidate_mask(
    probes: pa.Table, members: pa.Table, quantiser: Quantiser, radius: float
) -> np.ndarray:
    """Return a probe-by-member candidate mask. The radius is widened by the quantisation error so no match is missed."""
    codes = np.frombuffer(b"".join(probes["codes"].to_pylist()), np.uint8).reshape(
        len(probes), -1
    )
    member_vectors = _to_index_vectors(
        members["vector"].combine_chunks(), quantiser.width
    )
    distances = quantiser.distances(member_vectors, probes["list_no"][0].as_py(), codes)
    return (
        distances
        <= (radius + probes["error"].to_numpy()[:, None]) ** 2 + ROUNDING_TOLERANCE
    )


def _canonical_pair_mask(probes: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates pairs probing each other's home lists, keeping the lower node as the probe."""
    probed_lists = members["probed"].combine_chunks()
    home_lists = probes["home"].to_numpy()
    list_ids = probed_lists.flatten().to_numpy()
    is_probed_by = np.zeros(
        (max(list_ids.max(), home_lists.max()) + 1, len(members)), bool
    )
    is_probed_by[list_ids, probed_lists.value_parent_indices().to_numpy()] = True
    return ~is_probed_by[home_lists] | (
        probes["node"].to_numpy()[:, None] < members["node"].to_numpy()
    )


def _links(probes: pa.Table, members: pa.Table, min_cosine: float) -> pa.Table:
    cosines = _unit_vectors(probes["vector"]) @ _unit_vectors(members["vector"]).T
    probe_indices, member_indices = np.nonzero(
        (cosines >= min_cosine) & _canonical_pair_mask(probes, members)
    )

    def get_endpoint_values(column: str) -> np.ndarray:
        return np.stack(
            [
                probes[column].to_numpy()[probe_indices],
                members[column].to_numpy()[member_indices],
            ]
        )

    nodes, edge_index = np.unique(get_endpoint_values("node"), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    link_counts = np.bincount(
        edge_index.ravel(), get_endpoint_values("copies")[::-1].ravel()
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "root": nodes[_component_roots(len(nodes), *edge_index)],
        }
    )


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
