"""Tests for word clustering, PCA and model alignment, validated against dense NumPy results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from coembed.operators import clustering, projections
from coembed.queries import lookups
from coembed.queries.common_sql import WIDE_VECTORS
from coembed.sources.tables import create_small_dataframe
from tests import plain_model
from tests.support import assert_same_table, run_sql, collect_sorted_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def wide_vectors(folder, condition="true"):
    rows = collect_sorted_rows(
        run_sql(folder, f"WITH {WIDE_VECTORS} FROM wide WHERE {condition}")
    )
    return map(np.array, zip(*rows))


def create_vector_df(spark, vectors):
    return create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), "id bigint, vec array<double>"
    )


def assert_clustering_quality(result_df, ids, vectors, n_clusters):
    def compute_squared_distances(centroids):
        return np.square(vectors[:, None] - centroids).sum(axis=2)

    def compute_centroid_distances(labels):
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = np.array(
            [vectors[labels == k].mean(axis=0) for k in range(labels.max() + 1)]
        )
        return compute_squared_distances(centroids)[
            np.arange(len(ids)), labels
        ], compute_squared_distances(centroids).min(axis=1)

    actual_ids, labels, sizes, distances = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    assigned_dist, nearest_dist = compute_centroid_distances(labels)
    assert actual_ids.tolist() == ids.tolist()
    assert len(set(labels)) == min(n_clusters, len(ids))
    assert labels.tolist() == [ids[labels == label].min() for label in labels]
    assert sizes.tolist() == [(labels == label).sum() for label in labels]
    assert_allclose(distances, assigned_dist, atol=1e-12)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.99
    assert (
        assigned_dist.sum()
        <= compute_centroid_distances(
            compute_squared_distances(vectors[:n_clusters]).argmin(axis=1)
        )[0].sum()
        + 1e-9
    )


def test_clustering_converges_and_is_deterministic(spark, folder):
    ids, vectors = wide_vectors(folder, "list_dot_product(vec, vec) > 0")
    result_df = lookups.cluster_word_vectors(spark, folder)
    assert_clustering_quality(
        result_df, ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 50
    )
    assert_same_table(result_df, lookups.cluster_word_vectors(spark, folder).toArrow())


@pytest.mark.parametrize("n_distinct", [1, 3, 30])
def test_duplicate_vectors_produce_no_empty_clusters(spark, n_distinct):
    distinct = np.random.default_rng(5).normal(size=(n_distinct, 3))
    vectors = np.vstack([distinct[[0] * 20], distinct])
    result_df = clustering.word_classes(create_vector_df(spark, vectors), 3, 6)
    assert_clustering_quality(result_df, np.arange(len(vectors)), vectors, 6)


def test_principal_components_match_dense_svd(spark, folder):
    ids, vectors = wide_vectors(folder)
    _, singular_values, axes = np.linalg.svd(centered := vectors - vectors.mean(axis=0))
    axes *= np.sign(axes[np.arange(32), np.abs(axes).argmax(axis=1)])[:, None]
    projected = centered @ axes.T
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    expected = [
        (key, k, coords[k], variance_ratios[k])
        for key, coords in zip(ids, projected)
        for k in range(4)
    ]
    assert_allclose(
        collect_sorted_rows(lookups.reduce_word_vectors(spark, folder)),
        expected,
        atol=1e-9,
    )


def test_identical_vectors_have_zero_explained_variance(spark):
    vectors_df = create_vector_df(spark, np.tile([0.1, 0.7, 1e6 / 3], (30, 1)))
    result_df = projections.principal_components(vectors_df, 3, 2).select(
        "val", "variance_share"
    )
    assert_allclose(collect_sorted_rows(result_df), np.zeros((60, 2)), atol=1e-9)


def test_alignment_matches_minimum_norm_least_squares(spark, folder):
    (ids, vectors), model = wide_vectors(folder), plain_model.load_model(folder)
    is_shared = np.isin(ids, list(model))
    targets = np.array([model[key]["w"] + model[key]["wc"] for key in ids[is_shared]])
    centered = vectors - vectors[is_shared].mean(axis=0)
    matrix = np.linalg.lstsq(centered[is_shared], targets - targets.mean(axis=0))[0]
    aligned = centered @ matrix + targets.mean(axis=0)
    distances = np.full(len(ids), np.nan)
    distances[is_shared] = np.linalg.norm(aligned[is_shared] - targets, axis=1)
    actual_columns = zip(
        *collect_sorted_rows(lookups.align_vector_models(spark, folder))
    )
    for column, expected in zip(
        actual_columns, (ids, is_shared, aligned, distances), strict=True
    ):
        assert_allclose(np.array(column, float), expected, atol=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        lookups.cluster_word_vectors,
        lookups.reduce_word_vectors,
        lookups.align_vector_models,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_alignment_without_shared_ids_returns_no_rows(spark):
    vectors_df = create_vector_df(spark, np.eye(2))
    assert (
        projections.align_vectors(
            vectors_df, 2, vectors_df.filter("id > 5"), 2
        ).collect()
        == []
    )
