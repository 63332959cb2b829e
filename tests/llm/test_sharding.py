"""Tests for the balanced tree, best-fit decreasing bin packing and shard assignment."""

import math
from bisect import bisect_left, insort
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from coembed.llm.balanced_tree import BalancedTree
from coembed.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    rebalance_shards,
    write_shards,
)
from coembed.sources.tables import create_small_dataframe


def assign_shards_brute_force(sizes, capacity):
    """Yield the best-fit shard for each size, largest first, using a linear scan of all shards."""
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (available, shard)
            for shard, available in enumerate(free_space)
            if available >= size
        ]
        available, shard = min(candidates, default=(capacity, len(free_space)))
        free_space[shard : shard + 1] = [available - size]
        yield shard


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def assign(spark, rows, n_partitions=1, **shard_options):
    df = create_small_dataframe(spark, rows, "name string, size bigint").repartition(
        n_partitions
    )
    return assign_shards(df, col("size"), col("name"), order=["size"], **shard_options)


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60))))
def test_tree_matches_sorted_list_and_stays_balanced(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in [(True, key) for key in range(50)] + operations:
        if is_insert:
            tree.add(key)
            insort(keys, key)
        else:
            index = bisect_left(keys, key)
            assert tree.pop_at_least(key) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_histogram_packing_matches_brute_force(sizes, capacity):
    packing = best_fit_decreasing(histogram(sizes), capacity)
    shards = [run.shard for run in packing for _ in range(run.n_groups)]
    assert shards == list(assign_shards_brute_force(sizes, capacity))


@settings(deadline=None)
@given(st.lists(st.integers(0, 200)) | st.lists(st.just(7)), st.integers(1, 6))
def test_fixed_shard_count_assigns_all_groups_with_skew_bounded_by_largest_group(
    sizes, n_shards
):
    packing = best_fit_decreasing(
        histogram(sizes), find_min_capacity(histogram(sizes), n_shards)
    )
    loads, assigned_sizes = [0] * n_shards, []
    for size, n_groups, shard in rebalance_shards(packing, n_shards):
        loads[shard] += size * n_groups
        assigned_sizes += [size] * n_groups
    assert assigned_sizes == sorted(sizes, reverse=True)
    assert max(loads) - min(loads) <= max(sizes, default=0)


@pytest.mark.usefixtures("large_plans")
def test_isolates_hot_key_and_balances_other_shards_regardless_of_partitioning(spark):
    rows = [("hot", 50)] * 100 + [(f"group {n % 120}", 1 + n % 7) for n in range(240)]
    first_df, second_df = (
        assign(spark, rows, n_partitions, n_shards=5) for n_partitions in (1, 7)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    *other_sizes, hot_size = sorted(
        size for _, size in first_df.groupBy("shard").sum("size").collect()
    )
    assert (hot_size, len(other_sizes)) == (5000, 4)
    assert max(other_sizes) - min(other_sizes) <= 8


def test_fixed_capacity_shards_are_written_in_slot_order(spark, tmp_path):
    rows = [("a", 7), ("b", 2), ("b", 4), (None, 4), (None, None), ("c", 3), ("c", -1)]
    write_shards(assign(spark, rows, capacity=10), str(tmp_path / "shards"))
    tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("shards/*/*.parquet"))
    ]
    assert [set(table["name"].to_pylist()) for table in tables] == [
        {"a", "c"},
        {"b", None},
    ]
    assert [table["slot"].to_pylist() for table in tables] == [[0, 1, 2], [0, 1, 2, 3]]


@pytest.mark.parametrize(
    "target", [{}, {"capacity": 0}, {"capacity": 5, "n_shards": 2}]
)
def test_requires_exactly_one_positive_capacity_or_shard_count(spark, target):
    with pytest.raises(ValueError, match="either"):
        assign(spark, [], **target)
