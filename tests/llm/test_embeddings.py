import math

import numpy as np
import pytest

from spokehouse.llm.dedup.embeddings import embedding_groups
from spokehouse.llm.dedup.quantiser import Quantiser, normalize_rows
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_neighbours(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_groups_and_expected_links(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> tuple[list[tuple], np.ndarray]:
    df = create_small_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    return (
        collect_sorted(embedding_groups(df, 0.93, within="label", **options)),
        adjacency,
    )


def test_estimated_distances_are_within_quantisation_error():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(2000, 32)))
    quantiser = Quantiser.fit(
        vectors[:1000], lists=8, subspaces=8, radius=0.4, recall=0.99
    )
    list_ids, _ = quantiser.borders(vectors)
    members = vectors[list_ids == 3]
    codes, errors = quantiser.encode(members, list_ids[list_ids == 3])
    exact = np.linalg.norm(members[:, None] - vectors[:200], axis=2)
    estimated = np.sqrt(quantiser.distances(vectors[:200], 3, codes).clip(0))
    assert (
        np.abs(estimated - exact) <= errors[:, None] + 1e-3
    ).all() and errors.mean() < 0.4


def test_recall_near_threshold_with_index_fitted_on_sample(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_neighbours(rng, base_vectors, rng.uniform(0.925, 0.94, 2000)),
        ]
    )
    actual, adjacency = compute_groups_and_expected_links(
        spark, vectors, np.zeros(4000, int), sample_values=1000 * 64
    )
    link_counts = np.array([row[1] for row in actual])
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.99 * adjacency.sum() > 2000


def test_full_recall_is_exact_for_chains_dense_clusters_and_duplicates(
    spark, configure
):
    configure(NO_BROADCAST_SETTINGS)
    rng = np.random.default_rng(2)
    chains = [normalize_rows(rng.normal(size=(30, 21)))]
    for _ in range(7):
        chains.append(generate_neighbours(rng, chains[-1], rng.uniform(0.92, 0.99, 30)))
    cluster = generate_neighbours(
        rng, np.tile(chains[0][0], (200, 1)), rng.uniform(0.95, 1, 200)
    )
    vectors = rng.permutation(
        np.vstack([*chains, cluster, np.tile(cluster[0], (150, 1)), 7 * cluster[:9]])
    )
    actual, adjacency = compute_groups_and_expected_links(
        spark, vectors, (rng.random(len(vectors)) < 0.1) * 1, recall=1, tile_rows=25
    )
    component_ids = connected_components(len(vectors), np.argwhere(adjacency))
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    singletons = (
        [(vector, 1) for vector in invalid * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    )
    linked = [
        (50, [1e-300, 0.0], 1),
        (51, [1e300, 1e299], 1),
        (51, [1e300, 1e299], 1),
        (None, [2.0, 0.1], 1),
    ]
    df = create_small_df(
        spark, [(n, *row) for n, row in enumerate(singletons)] + linked, SCHEMA
    )
    assert collect_sorted(
        embedding_groups(with_conflicting_columns(df), 0.93, within="label")
    ) == [
        (None, 3, 50, False),
        *((n, 0, n, True) for n in range(len(singletons))),
        (50, 3, 50, True),
        *[(51, 3, 50, False)] * 2,
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_too_few_distinct_vectors_to_index(spark, count):
    df = create_small_df(spark, [(n, [1.0, 2.0], n) for n in range(count)], SCHEMA)
    assert collect_sorted(embedding_groups(df, 0.93)) == [
        (n, count - 1, 0, n == 0) for n in range(count)
    ]
