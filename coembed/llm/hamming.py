"""Exact Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds
sum to d - m + 1. Two fingerprints within distance d are then within the threshold in at least one
partition (Qin et al., ICDE 2018). Thresholds are chosen per fingerprint by dynamic programming on
estimated candidate counts, so a fingerprint can skip a partition where it falls in a hot bucket.
The estimates affect only performance; no edge is missed if they are inaccurate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coembed.llm.arrays import find_equal_runs, concat_ranges
from coembed.llm.components import EDGES_SCHEMA, Edges, compact_edges
from coembed.llm.frames import map_partitions, store
from coembed.plans.blocks import assign_blocks
from coembed.plans.limits import GROUP_ROWS, shuffle_partitions

N_BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
# Maximum bits per histogram. Wider partitions combine several histograms, assuming independence.
HISTOGRAM_BITS = 13
# Maximum number of candidates or probes per intermediate array.
WORKING_ROWS = 1 << 18


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs, but a dense
    cluster produces only about one edge per member. Hot buckets are verified in bounded-size blocks
    across as many tasks as needed. ``n_parts`` defaults to the number of bit partitions with the
    lowest estimated cost for the row count.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must lie in 0..{N_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    n_rows = fingerprints.count()
    parts = group_bits(
        _bit_correlations(fingerprints, n_rows),
        n_parts or choose_num_partitions(n_rows, max_distance),
    )
    broadcast_plan = fingerprints.sparkSession.sparkContext.broadcast(
        (
            parts,
            _distance_tables(fingerprints, parts, max_distance),
            n_rows,
            max_distance,
        )
    )

    def generate_probes(batches):
        for batch in batches:
            for queries, buckets in ProbePlan(*broadcast_plan.value).probes(
                batch["fingerprint"].to_numpy()
            ):
                yield {"fingerprint": queries, "bucket": buckets}

    bucket_exprs = (
        f"(fingerprint & {_bit_mask(bits)}L) ^ {_salt(bits)}L" for bits in parts
    )
    entries, probes, n_tasks = assign_blocks(
        fingerprints.selectExpr(
            "*", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
        ),
        map_partitions(
            fingerprints, generate_probes, "fingerprint bigint, bucket bigint"
        ),
        "bucket",
        "fingerprint",
        "fingerprint",
    )
    combined = entries.selectExpr("*", "0 AS is_probe").union(
        probes.selectExpr("*", "1 AS is_probe")
    )
    partition_args = [n_tasks] if n_tasks > shuffle_partitions(combined) else []
    blocks = combined.repartition(*partition_args, "bucket", "block")
    limit = GROUP_ROWS.of(combined)
    edges = map_partitions(
        blocks.sortWithinPartitions("bucket", "block", "is_probe"),
        lambda batches: compact_edges(
            _verify(_rebatch_by_block(batches), max_distance), limit
        ),
        EDGES_SCHEMA,
    )
    return store(edges, "links")


def choose_num_partitions(n_rows: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for ``n_rows`` uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = np.array_split(range(max_distance + 1), n_parts)
        n_probes = sum(
            math.comb(width, n_flips)
            for budget in budgets
            for n_flips in range(len(budget))
        )
        return n_probes * (PROBE_COST + n_rows / 2 ** (N_BITS / n_parts))

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build near-equal-width partitions by greedily adding the most correlated unassigned bit."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(N_BITS))
    unassigned, parts = list(range(N_BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        part, width = [], len(unassigned) // n_remaining
        scores = abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1)
        while len(part) < width:
            part.append(unassigned.pop(int(scores.argmax())))
            scores = abs_correlations[np.ix_(unassigned, part)].sum(axis=1)
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[partition, row]`` satisfying the pigeonhole principle.

    ``costs[partition, t + 1, row]`` is the cost of threshold t, from -1 to the maximum distance.
    """
    n_parts, n_levels, n_rows = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        candidate_costs = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_levels)
        ]
        choices.append(np.stack([cost.argmin(axis=0) for cost in candidate_costs]))
        min_costs = np.stack([cost.min(axis=0) for cost in candidate_costs])
    levels = np.empty((n_parts, n_rows), int)
    remaining = np.full(n_rows, n_levels - 1)
    for part in range(n_parts - 1, 0, -1):
        levels[part] = choices[part - 1][remaining, np.arange(n_rows)]
        remaining -= levels[part]
    levels[0] = remaining
    return levels - 1


class ProbePlan(NamedTuple):
    """Bit partitions and, for each of their slices, row fractions by ``[distance, value]``."""

    parts: list[list[int]]
    tables: list[list[np.ndarray]]
    n_rows: int
    max_distance: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost for each partition, threshold (starting at -1) and fingerprint."""
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.parts), len(distances) + 1, len(fingerprints)))
        for part_costs, bits, tables in zip(costs, self.parts, self.tables):
            values = (
                _extract_bits(fingerprints, bit_slice)
                for bit_slice in _split_bits(bits)
            )
            pmf, *slice_pmfs = (table[:, value] for table, value in zip(tables, values))
            for slice_pmf in slice_pmfs:
                pmf = np.stack(
                    [(pmf[: d + 1] * slice_pmf[d::-1]).sum(axis=0) for d in distances]
                )
            n_probes = np.array([[math.comb(len(bits), d)] for d in distances], float)
            part_costs[1:] = np.cumsum(
                self.n_rows * pmf + PROBE_COST * n_probes, axis=0
            )
        return costs

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays pairing each fingerprint with every bucket within its thresholds."""
        for bits, thresholds in zip(
            self.parts, allocate_thresholds(self.costs(fingerprints))
        ):
            for n_flips in range(min(thresholds.max(initial=-1), len(bits)) + 1):
                flip_masks = np.array(
                    [_bit_mask(subset) for subset in combinations(bits, n_flips)],
                    np.int64,
                )
                queries = fingerprints[thresholds >= n_flips]
                for query_batch in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // WORKING_ROWS
                ):
                    buckets = (
                        (query_batch[:, None] & _bit_mask(bits))
                        ^ _salt(bits)
                        ^ flip_masks
                    )
                    yield np.repeat(query_batch, len(flip_masks)), buckets.ravel()


def _bit_mask(bits: Iterable[int]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _salt(bits: Sequence[int]) -> int:
    """Return a mask of the bits outside a partition, to separate bucket keys across partitions."""
    return ~_bit_mask(bits)


def _split_bits(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _sum_over_batches(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint batch and sum its length-``size`` output arrays."""

    def sum_partition(batches):
        total = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size),
        )
        yield {"cell": np.flatnonzero(total), "n": total[total > 0]}

    partial_sums = map_partitions(fingerprints, sum_partition, "cell bigint, n double")
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _bit_correlations(fingerprints: DataFrame, n_rows: int) -> np.ndarray:
    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(N_BITS) & 1).astype(float)
        return (bits.T @ bits).ravel()

    joint_probs = _sum_over_batches(
        fingerprints, count_cooccurrences, N_BITS**2
    ).reshape(N_BITS, N_BITS) / max(n_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _distance_tables(
    fingerprints: DataFrame, parts: list[list[int]], max_distance: int
) -> list[list[np.ndarray]]:
    bit_slices = [bit_slice for bits in parts for bit_slice in _split_bits(bits)]
    n_bins = 1 << HISTOGRAM_BITS

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.ravel(
            [
                np.bincount(_extract_bits(values, bits), minlength=n_bins)
                for bits in bit_slices
            ]
        )

    histograms = _sum_over_batches(
        fingerprints, build_histograms, len(bit_slices) * n_bins
    ).reshape(len(bit_slices), n_bins)
    tables = np.zeros((len(bit_slices), max_distance + 1, n_bins))
    tables[:, 0] = histograms / max(histograms[0].sum(), 1)
    for bit in range(HISTOGRAM_BITS):
        tables[:, 1:] += tables[:, :-1, np.arange(n_bins) ^ 1 << bit]
    table_iter = iter(tables)
    return [[next(table_iter) for _ in _split_bits(bits)] for bits in parts]


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input at block boundaries, yielding matrices with one row per input column."""
    column_names = "bucket", "block", "is_probe", "fingerprint"
    remainder = np.empty((len(column_names), 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [remainder, np.stack([batch[name].to_numpy() for name in column_names])]
        )
        complete_blocks, remainder = np.hsplit(
            buffer, [find_equal_runs(*buffer[:2])[0].max(initial=0)]
        )
        yield complete_blocks
    yield remainder


def _verify(blocks: Iterator[np.ndarray], max_distance: int) -> Iterator[Edges]:
    for buckets, block_ids, is_probe, fingerprints in blocks:
        starts, ends = find_equal_runs(buckets, block_ids)
        probe_indices = np.flatnonzero(is_probe)
        block_starts = np.repeat(starts, ends - starts)[probe_indices]
        # Within a block, index entries sort before probes.
        entry_counts = (
            probe_indices[np.searchsorted(probe_indices, block_starts)] - block_starts
        )
        for low, high in zip(*find_equal_runs(np.cumsum(entry_counts) // WORKING_ROWS)):
            queries = np.repeat(
                fingerprints[probe_indices[low:high]], entry_counts[low:high]
            )
            candidates = fingerprints[
                concat_ranges(block_starts[low:high], entry_counts[low:high])
            ]
            distances = np.bitwise_count((queries ^ candidates).view(np.uint64))
            is_edge = (distances <= max_distance) & (queries > candidates)
            yield queries[is_edge], candidates[is_edge]
