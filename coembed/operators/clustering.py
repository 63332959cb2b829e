"""Full-batch k-means clustering of ``(id, vec)`` rows.

Each iteration is a single pass that does not shuffle the vectors: every task computes partial sums
per cluster, and only those are shuffled. The centroids are broadcast to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from coembed.functions import draws
from coembed.functions.batches import chunk_rows, find_indices, to_matrix, to_vectors
from coembed.plans.lineage import checkpoint
from coembed.sources.tables import create_small_dataframe

CLASSES_SCHEMA = "id bigint, class_id bigint, class_size bigint, sq_distance double"
# Squared distances this close are tied, so rounding in distributed sums cannot change assignments.
TIE_TOLERANCE = 1e-12
NO_ID = np.iinfo(np.int64).max


class ClusterAssigner(NamedTuple):
    """Assigns vectors to their nearest centroid, with the id ``anchors[k]`` pinned to cluster k."""

    centroids: np.ndarray
    anchors: np.ndarray = np.empty(0, np.int64)

    def assign(self, ids: pa.Array, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cluster index, breaking ties by the lowest index."""
        nearest = [
            (excess <= TIE_TOLERANCE).argmax(axis=1)
            for _, excess in self._gaps(vectors)
        ]
        anchor_idx = find_indices(ids, pa.array(self.anchors))
        return np.where(anchor_idx >= 0, anchor_idx, np.concatenate(nearest))

    def is_misplaced(self, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors that are closer to another centroid than to their own."""
        assigned_excess = [
            excess[np.arange(len(rows)), labels[rows]]
            for rows, excess in self._gaps(vectors)
        ]
        return np.concatenate(assigned_excess) > TIE_TOLERANCE

    def _gaps(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's row indices and squared centroid distances minus the row minimum."""
        squared_norms = np.vecdot(self.centroids, self.centroids)
        for rows in chunk_rows(np.arange(len(vectors)), len(self.centroids)):
            distances = squared_norms - 2 * vectors[rows] @ self.centroids.T
            yield rows, distances - distances.min(axis=1, keepdims=True)


class ClusterStats(NamedTuple):
    """Per-cluster size, mean, minimum id, and minimum id among members that are not misplaced."""

    sizes: np.ndarray
    means: np.ndarray
    least_ids: np.ndarray
    least_settled_ids: np.ndarray
    n_misplaced_before: int


def sample_vectors(df: DataFrame, n: int, seed: int, salt: str) -> pa.Table:
    """Collect ``n`` random rows to the driver as an Arrow table."""
    randomized = df.select("id", "vec").orderBy(expr(draws.uniform(seed, salt, "id")))
    return randomized.limit(n).toArrow()


def fit_centroids(
    df: DataFrame, n_clusters: int, dim: int, seed: int, n_iter: int
) -> np.ndarray:
    """Run ``n_iter`` k-means iterations from random rows. Empty clusters keep their centroids."""
    centroids = to_matrix(sample_vectors(df, n_clusters, seed, "centroids")["vec"], dim)
    for _ in range(n_iter):
        centroids = compute_cluster_stats(df, ClusterAssigner(centroids)).means
    return centroids


def with_cluster(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cluster`` column with the index of the nearest centroid."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("int")
    def assign_cluster(ids: pa.Array, batch: pa.Array) -> pa.Array:
        vectors = to_matrix(batch, broadcast_centroids.value.shape[1])
        return pa.array(
            ClusterAssigner(broadcast_centroids.value).assign(ids, vectors), pa.int32()
        )

    return df.withColumn("cluster", assign_cluster("id", "vec"))


def word_classes(
    df: DataFrame,
    dim: int,
    n_classes: int,
    max_misplaced_fraction: float = 0.01,
    max_iter: int = 300,
) -> DataFrame:
    """Cluster the vectors into exactly ``n_classes`` non-empty classes, or one per vector if fewer.

    Lloyd's algorithm is initialized with the vectors of the smallest ids. It converges when at
    most ``max_misplaced_fraction`` of the vectors are closer to another class's mean than to their
    own. Each iteration pins one member per class, so no class becomes empty even with duplicate
    vectors. ``class_id`` is the smallest id in the class, and ``sq_distance`` is a vector's
    squared distance from its class mean.
    """
    spark = df.sparkSession
    df = checkpoint(df.select("id", "vec"))
    seeds = df.orderBy("id").limit(n_classes).toArrow()
    if not len(seeds):
        return create_small_dataframe(spark, [], CLASSES_SCHEMA)
    assigner = ClusterAssigner(to_matrix(seeds["vec"], dim), seeds["id"].to_numpy())
    stats = compute_cluster_stats(df, assigner)
    for _ in range(max_iter):
        anchor_ids = stats.least_settled_ids
        next_assigner = ClusterAssigner(
            stats.means, np.where(anchor_ids < NO_ID, anchor_ids, assigner.anchors)
        )
        next_stats = compute_cluster_stats(df, next_assigner, before=assigner)
        if next_stats.n_misplaced_before <= max_misplaced_fraction * stats.sizes.sum():
            return _describe_members(df, assigner, stats)
        assigner, stats = next_assigner, next_stats
    raise ArithmeticError(f"the classes have not settled after {max_iter} steps")


def compute_cluster_stats(
    df: DataFrame, assigner: ClusterAssigner, before: ClusterAssigner | None = None
) -> ClusterStats:
    """Compute per-cluster statistics in a single pass.

    If ``before`` is given, also count the vectors that it assigns to a cluster whose current
    centroid is not the nearest.
    """
    broadcast_assigners = df.sparkSession.sparkContext.broadcast(
        [tuple(a) for a in (assigner, before) if a]
    )
    n_clusters, dim = assigner.centroids.shape
    totals = (
        df.select("id", "vec")
        .mapInArrow(
            lambda batches: _compute_partition_stats(
                batches, *(ClusterAssigner(*a) for a in broadcast_assigners.value)
            ),
            "cluster bigint, sums array<double>, least bigint, settled bigint",
        )
        .selectExpr("*", "posexplode(sums) AS (k, total)")
        .groupBy("cluster", "k")
        .agg(F.sum("total"), F.min("least"), F.min("settled"))
    )
    labels, positions, *values = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    sums = np.zeros((n_clusters, dim + 2))
    min_ids = np.full((2, n_clusters), NO_ID)
    sums[labels, positions], min_ids[0, labels], min_ids[1, labels] = values
    sizes = sums[:, dim, None]
    means = np.where(
        sizes > 0, sums[:, :dim] / np.maximum(sizes, 1), assigner.centroids
    )
    return ClusterStats(
        sizes.ravel().astype(np.int64), means, *min_ids, int(sums[:, -1].sum())
    )


def _compute_partition_stats(
    batches: Iterable[pa.RecordBatch],
    assigner: ClusterAssigner,
    before: ClusterAssigner | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield partial cluster statistics for one partition.

    ``sums`` holds a cluster's vector sum, its size, and how many members ``before`` misplaced.
    """
    n_clusters, dim = assigner.centroids.shape
    sums, (min_ids, min_unforced_ids) = np.zeros((n_clusters, dim + 2)), np.full(
        (2, n_clusters), NO_ID
    )
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        vectors = to_matrix(batch["vec"], dim)
        labels = assigner.assign(batch["id"], vectors)
        was_misplaced = np.zeros(len(ids))
        if before:
            was_misplaced = assigner.is_misplaced(
                vectors, before.assign(batch["id"], vectors)
            )
        is_forced = np.isin(ids, assigner.anchors)
        is_forced[is_forced] = assigner.is_misplaced(
            vectors[is_forced], labels[is_forced]
        )
        np.add.at(sums, labels, np.c_[vectors, np.ones(len(ids)), was_misplaced])
        np.minimum.at(min_ids, labels, ids)
        np.minimum.at(min_unforced_ids, labels[~is_forced], ids[~is_forced])
    non_empty = np.flatnonzero(sums[:, dim])
    columns = dict(
        sums=to_vectors(sums[non_empty]),
        least=min_ids[non_empty],
        settled=min_unforced_ids[non_empty],
    )
    yield pa.record_batch({"cluster": non_empty, **columns})


def _describe_members(
    df: DataFrame, assigner: ClusterAssigner, stats: ClusterStats
) -> DataFrame:
    def assign_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vec"], stats.means.shape[1])
            labels = assigner.assign(batch["id"], vectors)
            offsets = vectors - stats.means[labels]
            columns = dict(
                id=batch["id"],
                class_id=stats.least_ids[labels],
                class_size=stats.sizes[labels],
            )
            yield pa.record_batch(
                {**columns, "sq_distance": np.vecdot(offsets, offsets)}
            )

    return df.mapInArrow(assign_classes, CLASSES_SCHEMA)
