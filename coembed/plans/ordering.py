"""Global row numbers and running totals, computed without moving all data to a single partition."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from coembed.functions.names import quoted_columns
from coembed.plans.limits import TILE_BYTES, shuffle_partitions
from coembed.plans.lineage import checkpoint
from coembed.plans.lookup import salted_join
from coembed.plans.skew import HotKeys


def index_rows(
    df: DataFrame, order: Sequence[str | Column], name: str = "row_index", base: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``base``. The sort ``order`` must have no ties."""
    partitioned_df, offset_expr, _ = _range_partition_with_offsets(df, order, "1")
    return partitioned_df.selectExpr(
        *quoted_columns(df), f"{base} + {offset_expr} + _position AS {name}"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[str | Column], weight: str, name: str
) -> tuple[DataFrame, int]:
    """Add the sum of the integer ``weight`` over all preceding rows; also return the grand total."""
    partitioned_df, offset_expr, total = _range_partition_with_offsets(
        df, order, weight
    )
    local_sum_expr = (
        f"sum({weight}) OVER (PARTITION BY _range ORDER BY _position) - {weight}"
    )
    return (
        partitioned_df.selectExpr(
            *quoted_columns(df), f"{offset_expr} + {local_sum_expr} AS {name}"
        ),
        total,
    )


def top_per_group(df: DataFrame, group_key: str, order: str, n: int) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {group_key} ORDER BY {order}) AS place"
    )
    return df.selectExpr("*", row_number_expr).filter(f"place <= {n}")


def with_average_ranks(
    df: DataFrame,
    group_key: str,
    value_exprs: Mapping[str, str],
    hot_keys: HotKeys,
    n_rows: int = 0,
) -> DataFrame:
    """Add the rank of each named expression within its group; ties get their average rank.

    Groups in ``hot_keys`` are ranked with a distributed sort, and each other group in one task. If
    ``n_rows`` is given, groups are spread over enough tasks to keep each within ``TILE_BYTES``.
    """
    # A task sorts its rows once per expression and holds all the sort buffers at the same time.
    bytes_per_row = len(value_exprs) * 8 * (len(df.columns) + 2 * len(value_exprs) + 4)
    n_tasks = math.ceil(n_rows * bytes_per_row / TILE_BYTES.of(df))

    def rank_with_windows(input_df: DataFrame) -> DataFrame:
        if n_tasks > shuffle_partitions(input_df):
            input_df = input_df.repartition(n_tasks, group_key)
        windows = {
            name: f"OVER (PARTITION BY {group_key} ORDER BY {expr})"
            for name, expr in value_exprs.items()
        }
        rank_exprs = (
            f"(rank() {window} + count(1) {window}) / 2 AS {alias}"
            for alias, window in windows.items()
        )
        return input_df.selectExpr("*", *rank_exprs)

    if not hot_keys:
        return rank_with_windows(df)
    marked_df = hot_keys.mark(df, group_key, "_n_parts")
    skewed_df = checkpoint(marked_df.filter("_n_parts > 1").drop("_n_parts"))
    ranked_df = skewed_df
    for name, value_expr in value_exprs.items():
        key_expr = f"struct({group_key} AS owner, {value_expr} AS value) AS _level"
        values_df = skewed_df.selectExpr(key_expr)
        rank_lookup_df = _rank_distinct_values(values_df).toDF("_level", name)
        hot_values = HotKeys.find(values_df, ["_level"])
        ranked_df = salted_join(
            ranked_df.selectExpr("*", key_expr),
            rank_lookup_df,
            "_level",
            "inner",
            hot_values,
        )
        ranked_df = ranked_df.drop("_level")
    return rank_with_windows(
        marked_df.filter("_n_parts = 1").drop("_n_parts")
    ).unionByName(ranked_df)


def _rank_distinct_values(values_df: DataFrame) -> DataFrame:
    """Return the within-group average rank of each distinct ``_level``, a (hot key, value) struct."""
    counts_df, _ = with_exclusive_prefix_sum(
        values_df.groupBy("_level").count(), ["_level"], "count", "before"
    )
    counts_df = counts_df.selectExpr("*", "_level.owner")
    offsets_df = broadcast(
        counts_df.groupBy("owner").agg(F.expr("min(before) AS origin"))
    )
    return counts_df.join(offsets_df, "owner").selectExpr(
        "_level", "before - origin + (count + 1) / 2"
    )


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[str | Column], weight: str
) -> tuple[DataFrame, str, int]:
    """Range-partition and sort ``df``.

    Return the result, a SQL expression for the weight of all preceding partitions, and the total weight.
    """
    # Range boundaries come from a sample, so checkpoint to fix them before they are used twice.
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**33 - 1} AS _position",
        )
    )
    weights = dict(
        partitioned_df.groupBy("_range").agg(F.expr(f"sum({weight})")).collect()
    )
    ordered_weights = (
        weights.get(partition_id, 0)
        for partition_id in range(max(weights, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_weights, initial=0)
    return (
        partitioned_df,
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]",
        total,
    )
