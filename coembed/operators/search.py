"""Maximum inner product search: find the top-scoring item vectors for each query vector.

Queries and items are tables ``(id, vec)``. A search returns *candidates* ``(query_id, item_id,
score, rank_key)``: the top items from each block that a query was compared with. Tasks compute
scores block by block and emit rows only for those items. Callers can filter the candidates before
ranking them with :func:`select_top_candidates`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coembed.functions.batches import chunk_rows, to_matrix
from coembed.plans.blocks import Kernel, apply_to_groups, split_into_blocks
from coembed.plans.limits import BLOCK_ROWS
from coembed.plans.lineage import checkpoint_and_count
from coembed.plans.ordering import top_per_group
from coembed.plans.tiling import choose_tile_count

CANDIDATES_SCHEMA = "query_id bigint, item_id bigint, score double, rank_key double"
TOP_ITEMS_SCHEMA = "id bigint, items array<bigint>, scores array<double>"
# Shuffling a block of vectors costs more than scoring it, so group this many blocks per side.
BLOCKS_PER_GROUP = 4


@dataclass(frozen=True)
class Ranking:
    """Top-``n`` ranking by score, rounded to ``decimals`` if given. Ties go to the lower id."""

    dim: int
    n: int
    decimals: int | None = None

    def candidates(
        self, query_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        """Build a candidates table from parallel arrays of query ids, item ids and scores."""
        rank_keys = scores if self.decimals is None else np.round(scores, self.decimals)
        return pa.table(
            dict(query_id=query_ids, item_id=item_ids, score=scores, rank_key=rank_keys)
        )

    def compare(
        self,
        queries: pa.Table,
        items: pa.Table | pa.RecordBatch,
        precomputed_scores: np.ndarray | None = None,
    ) -> pa.Table:
        """Return the top candidates for one block of queries and one block of items.

        ``precomputed_scores`` is an optional score matrix, with -inf for pairs to exclude.
        """
        query_matrix = to_matrix(queries["vec"], self.dim)
        item_matrix = to_matrix(items["vec"], self.dim)
        return self.among(
            queries,
            items,
            self._shortlists(query_matrix, item_matrix, precomputed_scores),
        )

    def among(
        self,
        queries: pa.Table,
        items: pa.Table | pa.RecordBatch,
        shortlists: Iterable[tuple[np.ndarray, ...]],
    ) -> pa.Table:
        """Score each shortlist of (query, item) row indices and return its top candidates."""
        query_ids = np.asarray(queries["id"])
        item_ids = np.asarray(items["id"])
        query_matrix = to_matrix(queries["vec"], self.dim)
        item_matrix = to_matrix(items["vec"], self.dim)
        results = [self.candidates(query_ids[:0], item_ids[:0], np.empty(0))]
        for query_rows, item_rows in shortlists:
            # Sum in a fixed order, unlike a matrix product, so that equal vectors tie exactly.
            scores = sum(
                query_matrix[query_rows, k] * item_matrix[item_rows, k]
                for k in range(self.dim)
            )
            shortlist = self.candidates(
                query_ids[query_rows], item_ids[item_rows], scores
            )
            results.append(self.keep_best(shortlist))
        return pa.concat_tables(results)

    def keep_best(self, candidates: pa.Table) -> pa.Table:
        """Return the top ``n`` candidates for each query."""
        query_ids, item_ids, _, rank_keys = (
            np.asarray(column) for column in candidates.columns
        )
        order = np.lexsort((item_ids, -rank_keys, query_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        return candidates.take(order[ranks < self.n])

    def just_below(self, scores: np.ndarray) -> np.ndarray:
        """Return strict lower bounds on values that could tie with ``scores`` after rounding."""
        tolerance = 2 * 10.0 ** -(12 if self.decimals is None else self.decimals)
        return scores - tolerance * np.maximum(1, np.abs(scores))

    def _shortlists(
        self,
        query_matrix: np.ndarray,
        item_matrix: np.ndarray,
        precomputed_scores: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield index pairs scoring at least their query's n-th best, within rounding error."""
        if not len(item_matrix):
            return
        n = min(self.n, len(item_matrix))
        for query_rows in chunk_rows(np.arange(len(query_matrix)), len(item_matrix)):
            scores = (
                query_matrix[query_rows] @ item_matrix.T
                if precomputed_scores is None
                else precomputed_scores[query_rows]
            )
            nth_best = np.partition(scores, -n, axis=1)[:, -n, None]
            rows, columns = np.nonzero(scores > self.just_below(nth_best))
            yield query_rows[rows], columns


def select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` candidates for each query, with their 1-based rank in ``place``."""
    return top_per_group(candidates, "query_id", "rank_key DESC, item_id", n)


def exact_search(queries: DataFrame, items: DataFrame, ranking: Ranking) -> DataFrame:
    """Return candidates guaranteed to include each query's top items.

    Up to ``BLOCK_ROWS`` queries are collected and sent to every task, so the items are scanned
    once without a shuffle. With more queries, both tables are split into blocks.
    """
    block_size = BLOCK_ROWS.of(queries)
    collected_queries = queries.select("id", "vec").limit(block_size + 1).toArrow()
    if len(collected_queries) <= block_size:
        return scan_items(collected_queries, items, ranking)
    queries, n_queries = checkpoint_and_count(queries.selectExpr("*", "0 AS region"))
    items, n_items = checkpoint_and_count(items.selectExpr("*", "0 AS region"))
    n_query_block_pairs = n_queries * math.ceil(n_items / block_size)

    def split_table(table: pa.Table) -> list[pa.Table]:
        return [
            table.slice(offset, block_size)
            for offset in range(0, max(len(table), 1), block_size)
        ]

    def compare_blocks(group_queries: pa.Table, group_items: pa.Table) -> pa.Table:
        block_pairs = product(split_table(group_queries), split_table(group_items))
        return pa.concat_tables(starmap(ranking.compare, block_pairs))

    return search_regions(queries, items, ranking, n_query_block_pairs, compare_blocks)


def scan_items(queries: pa.Table, items: DataFrame, ranking: Ranking) -> DataFrame:
    """Score a small in-memory table of queries against each partition of the items."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_candidates = []
        for batch in batches:
            top_candidates = [
                ranking.keep_best(
                    pa.concat_tables([*top_candidates, ranking.compare(queries, batch)])
                )
            ]
        for table in top_candidates:
            yield from table.to_batches()

    return items.select("id", "vec").mapInArrow(scan_partition, CANDIDATES_SCHEMA)


def search_regions(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    n_query_block_pairs: int,
    compare: Kernel,
    max_unsplit_items: int = 0,
) -> DataFrame:
    """Apply ``compare`` to queries and items in the same ``region``, in blocks of bounded size.

    ``n_query_block_pairs`` estimates the number of (query, item block) pairs, each of which is
    shuffled as one row of top items. Regions with up to ``max_unsplit_items`` items keep them in
    one block, so each query is shuffled to such a region only once.
    """
    scale = max(BLOCKS_PER_GROUP, math.ceil(max_unsplit_items / BLOCK_ROWS.of(queries)))

    def find_top_items(group_queries: pa.Table, group_items: pa.Table) -> pa.Table:
        grouped = compare(group_queries, group_items).group_by(
            "query_id", use_threads=False
        )
        aggregated = grouped.aggregate([("item_id", "list"), ("score", "list")])
        return aggregated.rename_columns(["id", "items", "scores"])

    queries, items = split_into_blocks(queries, items, "region", "id", "id", scale)
    top_items = apply_to_groups(
        queries, items, ["region", "block"], find_top_items, TOP_ITEMS_SCHEMA
    )
    by_query = top_items.repartition(
        choose_tile_count(top_items, n_query_block_pairs, 4 * ranking.n), "id"
    )
    return by_query.sortWithinPartitions("id").mapInArrow(
        lambda batches: _merge_top_items(batches, ranking), CANDIDATES_SCHEMA
    )


def _merge_top_items(
    batches: Iterable[pa.RecordBatch], ranking: Ranking
) -> Iterator[pa.RecordBatch]:
    """Merge per-block results, sorted by query id, into each query's top candidates.

    The last query in a batch is buffered because its rows may continue in the next batch.
    """
    pending = []
    for batch in filter(len, batches):
        query_ids = np.repeat(
            batch["id"].to_numpy(), pc.list_value_length(batch["items"])
        )
        item_ids, scores = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("items", "scores")
        )
        candidates = pa.concat_tables(
            [*pending, ranking.candidates(query_ids, item_ids, scores)]
        )
        top_candidates = ranking.keep_best(candidates)
        is_last_query = top_candidates["query_id"].to_numpy() == query_ids[-1]
        pending = [top_candidates.filter(is_last_query)]
        yield from top_candidates.filter(~is_last_query).to_batches()
    for table in pending:
        yield from table.to_batches()
