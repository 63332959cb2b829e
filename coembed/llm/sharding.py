"""Bin packing of row groups into shards using best-fit decreasing, without splitting any group.

Groups of equal size are interchangeable, so packing only needs a histogram of group sizes. Sizes
are rounded up to 12 significant bits, which caps the histogram at about 110,000 rows for any table.
Packing splits the groups, sorted by descending size, into runs that are each assigned to one shard.
All aggregation, sorting and indexing of groups and rows runs in Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from coembed.llm.balanced_tree import BalancedTree
from coembed.llm.frames import look_up, passthrough_columns, store
from coembed.plans.lookup import lookup_join
from coembed.plans.ordering import index_rows

SIZE_BITS = 12
# Relative size difference below which shards are considered balanced.
TOLERANCE = 0.001

# (size, group count) pairs, sorted by descending size.
Histogram = Sequence[tuple[int, int]]


class Run(NamedTuple):
    """Equal-sized groups assigned to one shard. A packing lists its runs by descending size."""

    size: int
    n_groups: int
    shard: int


def assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both zero-based and contiguous.

    Rows with the same ``group`` get consecutive slots in one shard, sorted by the ``order``
    columns. Pass either the shard ``capacity`` or ``n_shards``; the latter searches for the minimum
    sufficient capacity and then rebalances the shards. A group that exceeds the capacity gets its
    own shard. Ties between groups are broken by hash, so the result is reproducible.
    All columns are shuffled, so it is cheapest to pass a DataFrame of just keys and sizes.

    Any DataFrame is accepted, including an empty one. Duplicate rows each get a slot, null group
    keys form a single group, and a null or negative ``size`` is treated as 0. Existing ``shard``
    and ``slot`` columns are overwritten.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    members = store(
        df.select(
            struct(*passthrough_columns(df, ["shard", "slot"])).alias("row"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            xxhash64(group).alias("group"),
            struct(*order, monotonically_increasing_id()).alias("order"),
        ),
        "shard-members",
    )
    group_sizes = members.groupBy("group").agg(_round_up(F.sum("size")).alias("size"))
    ranked = index_rows(group_sizes, [desc("size"), "group"], "rank")
    histogram = sorted(
        map(tuple, ranked.groupBy("size").count().collect()), reverse=True
    )
    packing = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, n_shards)
    )
    if n_shards:
        packing = rebalance_shards(packing, n_shards)
    assignments = store(
        ranked.select("group", _shard_for_rank(packing, "rank").alias("shard")),
        "shard-homes",
    )

    indexed = index_rows(
        look_up(members, assignments, "group"), ["shard", "group", "order"], "place"
    )
    shard_offsets = store(
        indexed.groupBy("shard").agg(F.min("place").alias("origin")), "shard-origins"
    )
    return lookup_join(indexed, shard_offsets, "shard").selectExpr(
        "row.*", "shard", "place - origin AS slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot. ``path`` must not already exist."""
    sorted_df = df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Run]:
    """Assign each group, largest first, to the shard with the least free space that can hold it."""
    open_shards = BalancedTree()
    packing = []
    n_shards = 0
    for size, n_groups in histogram:
        while n_groups:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            # This shard remains the best fit as long as it can hold another group of this size.
            n_assigned = min(n_groups, max(1, free_space // size)) if size else n_groups
            packing.append(Run(size, n_assigned, shard))
            n_groups -= n_assigned
            open_shards.add((free_space - n_assigned * size, shard))
    return packing


def find_min_capacity(histogram: Histogram, n_shards: int) -> int:
    """Binary search for a near-minimal capacity at which best fit uses at most ``n_shards``."""
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = n_shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    mean_load = max(1, -(-remaining_size // remaining_shards))

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < n_shards for run in best_fit_decreasing(histogram, capacity)
        )

    # Divide by n_shards: excess capacity in the other shards adds up to a shortfall in the last.
    precision = max(1, int(TOLERANCE * mean_load / n_shards))
    low = mean_load - 1
    high = mean_load - 1 + precision
    while not is_feasible(high):
        low, high = high, high + 2 * (high - low)
    while high - low > precision:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle, high)
    return high


def rebalance_shards(packing: Sequence[Run], n_shards: int) -> list[Run]:
    """Move the smallest groups from the most to the least loaded shards while that reduces skew.

    Best fit leaves all unused capacity in its last shards, which causes noticeable skew when the
    groups are few or similar in size.
    """
    size_counts = [Counter() for _ in range(n_shards)]
    loads = np.zeros(n_shards, np.int64)
    for size, n_groups, shard in packing:
        size_counts[shard][size] += n_groups
        loads[shard] += size * n_groups
    is_candidate = np.ones(n_shards, bool)
    while (1 - TOLERANCE) * (loads * is_candidate).max() > loads.min():
        source, target = (loads * is_candidate).argmax(), loads.argmin()
        gap = int(loads[source] - loads[target])
        size = min(
            size for size, n_groups in size_counts[source].items() if size and n_groups
        )
        n_moved = min(size_counts[source][size], (gap + size - 1) // (2 * size))
        for shard, delta in (source, -n_moved), (target, n_moved):
            size_counts[shard][size] += delta
            loads[shard] += size * delta
        is_candidate[source] = n_moved > 0
    runs = (
        Run(size, n, shard)
        for shard, counts in enumerate(size_counts)
        for size, n in counts.items()
    )
    return sorted(runs, key=lambda run: -run.size)


def _round_up(size: Column) -> Column:
    step = F.pow(lit(2), greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, step)


def _shard_for_rank(packing: Sequence[Run], rank_col: str) -> Column:
    ends = np.cumsum([run.n_groups for run in packing])
    shards = np.array([run.shard for run in packing], np.int32)

    @arrow_udf("int")
    def get_shard(ranks: pa.Array) -> pa.Array:
        return pa.array(shards[np.searchsorted(ends, ranks.to_numpy(), side="right")])

    return get_shard(rank_col)
