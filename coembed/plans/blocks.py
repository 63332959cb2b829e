"""Many-to-many joins and cogroups that split skewed keys into blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import draws
from coembed.functions.names import quoted_columns
from coembed.plans.limits import BLOCK_ROWS, shuffle_partitions
from coembed.plans.lineage import checkpoint, run_with_metrics
from coembed.plans.lookup import lookup_join, measure_size

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Above this many blocks, each task processes several sequentially.
MAX_BLOCK_TASKS = 50_000


def split_into_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    scale: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`assign_blocks` and, if needed, repartition by ``key`` and ``block``."""
    left, right, n_tasks = assign_blocks(left, right, key, left_id, right_id, scale)
    if n_tasks <= 1:
        return left, right
    # Blocks need far more compute than their input size suggests. An explicit partition count
    # prevents adaptive query execution (AQE) from coalescing them into one task.
    n_tasks = max(n_tasks, shuffle_partitions(left))
    return left.repartition(n_tasks, key, "block"), right.repartition(
        n_tasks, key, "block"
    )


def assign_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    scale: int = 1,
) -> tuple[DataFrame, DataFrame, int]:
    """Add a ``block`` column to both tables, forming a composite join key with ``key``.

    A left and a right row with the same key match in exactly one block, and a block holds at most
    about ``scale * BLOCK_ROWS`` rows per side. Skewed keys are salted by ``left_id`` and
    ``right_id``, which must be unique within a key, and each salt bucket is replicated for every
    bucket on the other side. Also returns a suggested task count based on the number of pairs.
    """
    block_size = scale * BLOCK_ROWS.of(left)
    is_split = "left_parts > 1 OR right_parts > 1"
    splits, metrics = run_with_metrics(
        left.selectExpr(key, "true AS on_left")
        .unionByName(right.selectExpr(key, "false AS on_left"))
        .groupBy(key)
        .agg(
            expr(f"greatest(1, ceil(count_if(on_left) / {block_size})) AS left_parts"),
            expr(
                f"greatest(1, ceil(count_if(NOT on_left) / {block_size})) AS right_parts"
            ),
            expr("double(count_if(on_left)) * count_if(NOT on_left) AS n_pairs"),
        ),
        lambda key_stats: checkpoint(key_stats.filter(is_split).drop("n_pairs")),
        n_splits=f"count_if({is_split})",
        n_pairs="sum(n_pairs)",
    )
    splits_size = measure_size(splits) if metrics["n_splits"] else None
    n_tasks = min(math.ceil(2 * metrics["n_pairs"] / block_size**2), MAX_BLOCK_TASKS)

    def add_block_column(
        df: DataFrame, row_id: str, side: str, other_side: str
    ) -> DataFrame:
        if splits_size is None:
            return df.selectExpr("*", f"bigint({key}) AS block")
        return (
            lookup_join(df, splits, key, "left", splits_size, distinct_by=[key, row_id])
            .fillna(1, ["left_parts", "right_parts"])
            .selectExpr(
                "*",
                f"{draws.slot('block', f'{side}_parts', row_id)} AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
            .selectExpr(
                *quoted_columns(df), "left_part * right_parts + right_part AS block"
            )
        )

    return (
        add_block_column(left, left_id, "left", "right"),
        add_block_column(right, right_id, "right", "left"),
        n_tasks,
    )


def apply_to_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Cogroup both tables by ``keys`` and apply ``kernel``. Group sizes must be bounded."""
    # Re-alias the columns to avoid an ambiguous self-join error when the tables share lineage.
    right = right.toDF(*right.columns)
    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(kernel, schema)
    )


def apply_by_key(
    df: DataFrame,
    key: str,
    n_buckets: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash rows by ``key`` into ``n_buckets`` buckets and apply ``kernel`` to each bucket.

    Processing many small groups in one call is far cheaper than one call per key.
    """
    bucketed = df.selectExpr("*", f"{draws.slot('share', n_buckets, key)} AS share")
    return (
        bucketed.repartitionById(n_buckets, "share")
        .groupBy("share")
        .applyInArrow(kernel, schema)
    )
