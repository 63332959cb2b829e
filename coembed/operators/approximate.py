"""Approximate nearest neighbour search for large query sets, scoring a small fraction of the items.

The index is a two-level inverted file (IVF). Items are grouped into small clusters, and a query
probes only the clusters with the highest-scoring centroids. Neighbouring clusters are grouped into
a few large regions, and a query is shuffled to each region at most once, however many clusters it
probes there. The number of probes needed to reach the target recall depends on the data, so it is
calibrated on a sample of the queries.

When queries probe many regions, the search runs in two passes. Searching each query's best region
first gives a minimum score, and the other regions rank and return only the few items that reach it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, inline, when

from coembed.functions import draws
from coembed.functions.batches import chunk_rows, to_matrix
from coembed.operators import search
from coembed.operators.clustering import sample_vectors, fit_centroids, with_cluster
from coembed.operators.search import Ranking
from coembed.plans.limits import BLOCK_ROWS, ONE_PASS_REGIONS, TILE_BYTES
from coembed.plans.lineage import checkpoint, checkpoint_and_count, run_with_metrics
from coembed.plans.ordering import top_per_group
from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS
from coembed.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Clusters with fewer items than this are not worth the overhead of a separate probe.
SMALL_CLUSTER = 64
# Sentinel cluster and region id for the popular items that every query probes.
FAVORITES = -1
# Maximum fraction of the items per region. Regions grow with the table as long as they fit in a
# task, so the region count, which bounds query replication, stays constant.
REGION_SHARE = 1 / 12
# Number of probes, and of candidate pairs, that a task processes per batch.
WORKING_PAIRS = 1 << 19


@dataclass(frozen=True)
class SearchSettings:
    """Settings that determine the results of an approximate search.

    Attributes:
        recall: The target fraction of true top items to retrieve, across all queries.
        trial_queries: The number of sample queries searched exactly to calibrate the probe count.
        favorites_share: The minimum fraction of top results that a few popular items must account
            for to be probed by every query.
        kmeans_steps: The number of k-means iterations over all items.
        index_items: The maximum items per index. Larger inputs are sharded, and every shard is
            searched. This limits the broadcast centroids to ``16 * sqrt(index_items)``.
        seed: The random seed for centroid initialization and query sampling.
    """

    recall: float = 0.97
    trial_queries: int = 400
    favorites_share: float = 0.5
    kmeans_steps: int = 2
    index_items: int = 10**8
    seed: int = DEFAULTS.seed


def approximate_search(
    queries: DataFrame, items: DataFrame, ranking: Ranking, settings: SearchSettings
) -> DataFrame:
    """Return candidates with a recall of about ``settings.recall`` across all queries.

    Every query gets ``ranking.n`` candidates, provided there are enough items. ``queries`` is
    evaluated more than once.
    """
    # Among duplicate vectors only the lowest ids can rank, and clustering cannot separate them.
    eligible_items = top_per_group(items, "vec", "id", ranking.n).select("id", "vec")
    items, n_items = checkpoint_and_count(eligible_items)
    query_sample = sample_vectors(
        queries, settings.trial_queries, settings.seed, "trial"
    )
    if not n_items or not len(query_sample):
        return create_small_dataframe(items.sparkSession, [], search.CANDIDATES_SCHEMA)
    n_shards = math.ceil(n_items / settings.index_items)
    n_clusters = _choose_num_clusters(n_items // n_shards)
    shard_expr = draws.slot("index", n_shards, "id")
    shards = (
        items.filter(f"{shard_expr} = {shard_id}") for shard_id in range(n_shards)
    )
    candidates = (
        _search_index(queries, query_sample, shard, n_clusters, ranking, settings)
        for shard in shards
    )
    return reduce(DataFrame.union, candidates)


def _choose_num_clusters(n_items: int) -> int:
    """Choose the cluster count, favoring small clusters while centroid scoring stays cheap.

    Scoring a centroid costs far less than probing a cluster.
    """
    sqrt_items = math.isqrt(n_items)
    return min(max(sqrt_items, n_items // SMALL_CLUSTER), 16 * sqrt_items)


def _search_index(
    queries: DataFrame,
    query_sample: pa.Table,
    items: DataFrame,
    n_clusters: int,
    ranking: Ranking,
    settings: SearchSettings,
) -> DataFrame:
    centroids = fit_centroids(
        items, n_clusters, ranking.dim, settings.seed, settings.kmeans_steps
    )
    items = checkpoint(with_cluster(items, centroids))
    probe_plan = _plan_probes(query_sample, items, centroids, ranking, settings)
    broadcast_plan = items.sparkSession.sparkContext.broadcast(tuple(probe_plan))
    probed_clusters = probe_plan.visits(query_sample["vec"], ranking.n)[1]
    scan_fraction = probe_plan.sizes[probed_clusters].sum() / (
        len(query_sample) * probe_plan.sizes.sum()
    )
    log.info("each query is compared with %.4f of the items", scan_fraction)

    @arrow_udf("array<struct<region: int, is_best: boolean, clusters: array<int>>>")
    def route_queries(batch: pa.Array) -> pa.Array:
        return _ProbePlan(*broadcast_plan.value).tours(batch, ranking.n)

    @arrow_udf("int")
    def get_region(clusters: pa.Array) -> pa.Array:
        return pa.array(_ProbePlan(*broadcast_plan.value).regions[clusters.to_numpy()])

    cluster = when(col("id").isin(probe_plan.favorites), FAVORITES).otherwise(
        col("cluster")
    )
    routed_queries = queries.select("id", "vec", route_queries("vec").alias("tour"))
    (tours, metrics), items = run_concurrently(
        items.sparkSession,
        lambda: run_with_metrics(
            routed_queries, checkpoint, n_queries="count(1)", n_stops="sum(size(tour))"
        ),
        lambda: checkpoint(
            items.withColumns({"cluster": cluster, "region": get_region(cluster)})
        ),
    )
    region_items = _max_region_items(items, probe_plan.sizes.sum(), ranking.dim)
    return _follow_tours(tours, items, ranking, region_items, **metrics)


def _max_region_items(items: DataFrame, n_items: int, dim: int) -> int:
    """Return the maximum items per region. A task holds these and an equal number of queries."""
    task_capacity = TILE_BYTES.of(items) // (2 * 8 * (dim + 8))
    return max(BLOCK_ROWS.of(items), min(int(REGION_SHARE * n_items), task_capacity))


def _follow_tours(
    tours: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    region_items: int,
    n_queries: int,
    n_stops: int,
) -> DataFrame:
    """Search the regions listed in each query's ``tour`` column and return the candidates."""

    def score_block(block_queries: pa.Table, block_items: pa.Table) -> pa.Table:
        return _score_probed_clusters(block_queries, block_items, ranking)

    def probe_regions(region_probes: DataFrame, n_region_probes: int) -> DataFrame:
        return search.search_regions(
            region_probes, items, ranking, n_region_probes, score_block, region_items
        )

    region_probes = tours.select("id", "vec", inline("tour"))
    if n_stops <= ONE_PASS_REGIONS.of(tours) * n_queries:
        return probe_regions(region_probes, n_stops)
    initial_candidates = checkpoint(
        probe_regions(region_probes.filter("is_best"), n_queries)
    )
    min_scores = initial_candidates.groupBy(col("query_id").alias("id")).agg(
        expr(f"IF(count(1) < {ranking.n}, NULL, min(score)) AS floor")
    )
    region_probes = tours.join(min_scores, "id", "left").select(
        "id", "vec", "floor", inline("tour")
    )
    return initial_candidates.union(
        probe_regions(region_probes.filter("NOT is_best"), n_stops)
    )


def _score_probed_clusters(
    queries: pa.Table, items: pa.Table, ranking: Ranking
) -> pa.Table:
    """Return candidates from one block of a region, scoring each query against its ``clusters``."""
    if not len(queries) or not len(items):
        return ranking.among(queries, items, [])
    items = items.sort_by("cluster").combine_chunks().to_batches()[0]
    n_probes = pc.sum(pc.list_value_length(queries["clusters"])).as_py()
    batch_size = max(1, WORKING_PAIRS // max(n_probes // len(queries), 4 * ranking.n))
    batches = (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    )
    return pa.concat_tables(
        ranking.among(batch, items, _iter_candidate_pairs(batch, items, ranking))
        for batch in batches
    )


def _iter_candidate_pairs(
    queries: pa.Table, items: pa.RecordBatch, ranking: Ranking
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, item) index pairs that may rank in a query's top n.

    ``items`` must be sorted by cluster. Each query has a pruning threshold just below its n-th best
    score so far, or just below its ``floor``.
    """
    cluster_lists = queries["clusters"].combine_chunks()
    probed_clusters = cluster_lists.flatten().to_numpy()
    order = np.argsort(probed_clusters)
    clusters, probe_starts = np.unique(probed_clusters[order], return_index=True)
    queries_by_cluster = np.split(
        pc.list_parent_indices(cluster_lists).to_numpy()[order], probe_starts[1:]
    )
    item_starts, item_ends = np.searchsorted(
        items["cluster"].to_numpy(), [clusters, clusters + 1]
    )
    query_matrix = to_matrix(queries["vec"], ranking.dim)
    item_matrix = to_matrix(items["vec"], ranking.dim)
    top_scores = np.full((len(query_matrix), ranking.n), -np.inf)
    if "floor" in queries.column_names:
        top_scores[:] = queries["floor"].fill_null(-np.inf).to_numpy()[:, None]
    thresholds, buffer, n_buffered = ranking.just_below(top_scores[:, 0]), [], 0

    def filter_buffered_pairs() -> tuple[np.ndarray, np.ndarray]:
        rows, columns, scores = map(np.concatenate, zip(*buffer))
        above_threshold = scores > thresholds[rows]
        return rows[above_threshold], columns[above_threshold]

    for query_rows, start, end in zip(queries_by_cluster, item_starts, item_ends):
        for rows in chunk_rows(query_rows, end - start):
            scores = query_matrix[rows] @ item_matrix[start:end].T
            has_candidates = (scores > thresholds[rows, None]).any(axis=1)
            if not has_candidates.any():
                continue
            rows, scores = rows[has_candidates], scores[has_candidates]
            merged_scores = np.hstack([top_scores[rows], scores])
            top_scores[rows] = np.partition(merged_scores, -ranking.n, axis=1)[
                :, -ranking.n :
            ]
            thresholds[rows] = ranking.just_below(top_scores[rows, 0])
            local_rows, columns = np.nonzero(scores > thresholds[rows, None])
            buffer.append(
                (rows[local_rows], start + columns, scores[local_rows, columns])
            )
            n_buffered += len(local_rows)
            if n_buffered > WORKING_PAIRS:
                yield filter_buffered_pairs()
                buffer, n_buffered = [], 0
    if buffer:
        yield filter_buffered_pairs()


class _ProbePlan(NamedTuple):
    """Determines which clusters each query probes.

    Attributes:
        sizes: The item count of each cluster, with the popular-items cluster last.
        regions: The region of each cluster, with the popular-items cluster last.
        n_visits: The minimum number of top-scoring clusters that a query probes.
        favorites: The ids of the few popular items, if any, that dominate the top results, such as
            contexts with a large bias. They form a separate cluster that every query also probes.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    regions: np.ndarray
    n_visits: int
    favorites: list[int]

    def visits(
        self, queries: pa.Array, min_items: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair query rows with their top non-empty clusters, adding more to cover ``min_items``."""
        vectors = to_matrix(queries, self.centroids.shape[1])
        sizes = self.sizes[:-1]
        query_rows = np.arange(len(vectors))
        max_probes = min(max(self.n_visits, min_items), len(sizes))
        probes = (
            [(query_rows, np.full(len(vectors), FAVORITES))] if self.favorites else []
        )
        for rows in chunk_rows(query_rows, len(sizes)):
            neg_scores = np.where(
                sizes > 0, -(vectors[rows] @ self.centroids.T), np.inf
            )
            top_clusters = np.argpartition(neg_scores, max_probes - 1, axis=1)[
                :, :max_probes
            ]
            top_clusters = np.take_along_axis(
                top_clusters,
                np.take_along_axis(neg_scores, top_clusters, 1).argsort(axis=1),
                1,
            )
            n_items_before = (
                len(self.favorites)
                + np.cumsum(sizes[top_clusters], axis=1)
                - sizes[top_clusters]
            )
            probe_mask = (np.arange(max_probes) < self.n_visits) | (
                n_items_before < min_items
            )
            probes.append(
                (np.repeat(rows, probe_mask.sum(axis=1)), top_clusters[probe_mask])
            )
        return tuple(map(np.concatenate, zip(*probes)))

    def tours(self, queries: pa.Array, min_items: int) -> pa.Array:
        """Group each query's probed clusters from :meth:`visits` by region."""
        rows, clusters = self.visits(queries, min_items)
        best_regions = self.regions[clusters[np.unique(rows, return_index=True)[1]]]
        group_keys = rows * len(self.regions) + self.regions[clusters]
        order = np.argsort(group_keys)
        clusters = clusters[order]
        group_starts = np.unique(group_keys[order], return_index=True)[1]
        cluster_lists = _to_list_array(
            np.append(group_starts, len(order)), pa.array(clusters, pa.int32())
        )
        rows = rows[order[group_starts]]
        regions = self.regions[clusters[group_starts]]
        fields = {
            "region": regions,
            "is_best": regions == best_regions[rows],
            "clusters": cluster_lists,
        }
        region_probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return _to_list_array(
            np.searchsorted(rows, np.arange(len(queries) + 1)), region_probes
        )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _plan_probes(
    query_sample: pa.Table,
    items: DataFrame,
    centroids: np.ndarray,
    ranking: Ranking,
    settings: SearchSettings,
) -> _ProbePlan:
    """Run an exact search on the sample to find the fewest probes that reach the target recall."""
    exact_results = search.select_top_candidates(
        search.scan_items(query_sample, items, ranking), ranking.n
    )
    # Safe to broadcast: at most ranking.n * settings.trial_queries rows.
    results_with_clusters = items.join(
        broadcast(exact_results.selectExpr("query_id", "item_id AS id")), "id"
    )
    ground_truth, cluster_counts = run_concurrently(
        items.sparkSession,
        results_with_clusters.select("query_id", "id", "cluster").toArrow,
        items.groupBy("cluster").count().toArrow,
    )
    query_ids, item_ids, clusters = (
        column.to_numpy() for column in ground_truth.columns
    )
    sizes = np.bincount(
        cluster_counts["cluster"], cluster_counts["count"], len(centroids)
    )

    probes_needed = np.zeros(len(ground_truth), dtype=np.int64)
    for query_id, query in zip(
        query_sample["id"].to_numpy(), to_matrix(query_sample["vec"], ranking.dim)
    ):
        centroid_scores = centroids @ query
        query_mask = query_ids == query_id
        probes_needed[query_mask] = (
            centroid_scores >= centroid_scores[clusters[query_mask], None]
        ).sum(axis=1)

    max_popular_items = 2 * math.isqrt(int(sizes.sum()))
    popular_indices, is_covered = _find_popular_items(
        item_ids, max_popular_items, settings.favorites_share
    )
    np.subtract.at(sizes, clusters[popular_indices], 1)
    n_probes = np.quantile(
        np.where(is_covered, 1, probes_needed), settings.recall, method="higher"
    )
    region_items = _max_region_items(items, sizes.sum(), ranking.dim)
    return _ProbePlan(
        centroids,
        np.append(sizes, len(popular_indices)),
        np.append(
            _partition_clusters(centroids, sizes, region_items), FAVORITES
        ).astype(np.int32),
        int(n_probes),
        item_ids[popular_indices].tolist(),
    )


def _partition_clusters(
    centroids: np.ndarray, sizes: np.ndarray, max_items: int
) -> np.ndarray:
    """Assign clusters to regions by repeatedly bisecting them along their principal axis.

    Splitting stops when a region has at most ``max_items`` items or a single cluster.
    """
    regions = np.empty(len(centroids), int)
    stack = [np.arange(len(centroids))]
    while stack:
        cluster_ids = stack.pop()
        if len(cluster_ids) == 1 or sizes[cluster_ids].sum() <= max_items:
            regions[cluster_ids] = cluster_ids[0]
            continue
        centered = centroids[cluster_ids] - centroids[cluster_ids].mean(axis=0)
        principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
        stack += np.array_split(cluster_ids[np.argsort(centered @ principal_axis)], 2)
    return regions


def _find_popular_items(
    item_ids: np.ndarray, at_most: int, min_coverage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each popular item's first index in ``item_ids``, and a mask of the hits they cover."""
    _, first_indices, inverse_indices, hit_counts = np.unique_all(item_ids)
    threshold = np.sort(hit_counts)[::-1][at_most:].max(initial=1)
    # Leave-one-out estimate for unseen queries: count a hit only if its item is popular without it.
    is_covered = hit_counts[inverse_indices] - 1 > threshold
    meets_coverage = is_covered.mean() >= min_coverage
    return (
        first_indices[(hit_counts > threshold) & meets_coverage],
        is_covered & meets_coverage,
    )
