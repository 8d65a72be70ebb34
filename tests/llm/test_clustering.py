"""Tests for clustering, validated against a brute-force nearest-centroid search."""

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns, disable_broadcasts
from tests.support import collect_sorted_rows, table
from wattloom.llm import queries
from wattloom.llm.clustering import ClusteringConfig, Clusters
from wattloom.llm.vantage_tree import VantageTree
from wattloom.sources.files import get_shared_folder

POINTS = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=40
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector, centroids) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )[::-1]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    ).selectExpr("*", "'x' AS vector", "'x' AS cluster", "'x' AS distance")


@settings(deadline=None)
@given(POINTS, POINTS, st.integers(1, 5), st.sampled_from([1, 1000, 170_000_001]))
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    centroids, vectors, leaf_size, scale
):
    centroids, vectors = (np.array(points) * scale for points in (centroids, vectors))
    result = VantageTree(centroids, leaf_size).nearest(vectors)
    assert list(zip(result.number, result.distance)) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_tree_ranks_distances_exactly_beyond_double_precision():
    result = VantageTree(
        np.array([[10**9, 1], [10**9, 0], [-(10**9), 0]]), 1
    ).nearest(np.zeros((1, 2), np.int64))
    assert (result.number[0], result.distance[0]) == (1, 10**18)


def test_tree_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (2000, 4))
    result = VantageTree(centroids).nearest(
        centroids + rng.integers(-20, 20, centroids.shape)
    )
    assert result.number.tolist() == list(range(2000)) and result.measured.mean() < 40


def test_query_matches_reference_kmeans(spark, small_folder):
    rows = collect_sorted_rows(
        queries.read_table(spark, small_folder, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"2:{vec_id}"))[:40]
    ]
    for _ in range(5):
        assignments = {
            vec_id: nearest(vector, centroids)[0] for vec_id, vector in vectors.items()
        }
        for cluster_id in set(assignments.values()):
            members = [
                vectors[vec_id]
                for vec_id in vectors
                if assignments[vec_id] == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    final_assignments = {
        vec_id: nearest(vector, centroids) for vec_id, vector in vectors.items()
    }
    inertia = [
        sum(
            distance
            for assigned_id, distance in final_assignments.values()
            if assigned_id == cluster_id
        )
        for cluster_id in range(40)
    ]
    assert collect_sorted_rows(queries.embedding_clusters(spark, small_folder)) == [
        (
            vec_id,
            cluster_id,
            distance,
            inertia[cluster_id],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, (cluster_id, distance) in final_assignments.items()
    ]


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [-0.5, 0.0]),
        (1, [-0.5, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 2),
    ]
    with disable_broadcasts(spark):
        clusters = Clusters.fit(
            make_embeddings_df(spark, rows), ClusteringConfig(5, 2, scale=1)
        )
        assert collect_sorted_rows(clusters.summary()) == [
            (0, [-1, 0], 2, 0),
            (1, [-1, 0], 0, 0),
            (2, [9, 9], 1, 0),
        ]
    assert collect_sorted_rows(clusters.members) == [(None, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert collect_sorted_rows(
        clusters.assign(make_embeddings_df(spark, [(7, [8.0, 7.0]), (8, None)]))
    ) == [(7, 2, 5)]


def test_centroid_means_round_toward_negative_infinity(spark):
    clusters = Clusters.fit(
        make_embeddings_df(spark, [(1, [-1.0, 1.0]), (2, [-2.0, 2.0])]),
        ClusteringConfig(1, 2, scale=1),
    )
    assert clusters.centroids.tolist() == [[-2, 1]]


@pytest.mark.parametrize("count", [0, 30])
def test_loaded_model_assigns_with_saved_centroids_and_scale(spark, tmp_path, count):
    df = make_embeddings_df(
        spark, [(vec_id, [vec_id / 7, vec_id % 4 / 3]) for vec_id in range(count)]
    )
    (fitted := Clusters.fit(df, ClusteringConfig(12, 2, iterations=1, scale=10))).save(
        str(tmp_path)
    )
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob(
            "wattloom/integer-vectors-*"
        )
    )
    loaded = Clusters.load(spark, str(tmp_path))
    assert (loaded.how, loaded.centroids.tolist()) == (
        fitted.how,
        fitted.centroids.tolist(),
    )
    assert (
        collect_sorted_rows(loaded.assign(df))
        == collect_sorted_rows(loaded.members)
        == collect_sorted_rows(fitted.members)
    )


def test_empty_table(spark):
    clusters = Clusters.fit(make_embeddings_df(spark, []), ClusteringConfig(3, 2))
    assert clusters.with_clusters(clusters.summary()).isEmpty()
    assert collect_sorted_rows(
        clusters.assign(make_embeddings_df(spark, [(1, [1.0, 1.0])]))
    ) == [(1, None, None)]


def test_rejects_inputs_exceeding_overflow_or_broadcast_limits(spark):
    with pytest.raises(Exception, match="lower the scale"):
        Clusters.fit(
            make_embeddings_df(spark, [(1, [1e30, 0.0])]), ClusteringConfig(1, 2)
        )
    with pytest.raises(ValueError, match="components in all"):
        Clusters.fit(make_embeddings_df(spark, []), ClusteringConfig(10**6, 1024))
