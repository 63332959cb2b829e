"""Range partitioning by id: bucket assignment, load balancing and id remapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from coembed.functions.scalars import in_id_range, range_bucket
from coembed.plans.lookup import attach_pairs
from coembed.plans.ordering import index_rows, with_exclusive_prefix_sum

# Round total counts to this many decimals so that summation order cannot affect ties.
MASS_DECIMALS = 6


def bucket_ids(
    df: DataFrame, vocab_size: int, n_buckets: int, key: str = "id"
) -> DataFrame:
    """Add a ``bucket`` column from equal-width ranges of 1..``vocab_size``; null if outside."""
    if n_buckets < 1:
        raise ValueError(f"buckets must be at least 1, not {n_buckets}")
    bucket_expr = range_bucket(f"{key} - 1", vocab_size, n_buckets)
    return df.selectExpr(
        "*", f"IF({in_id_range(key, vocab_size)}, {bucket_expr}, NULL) AS bucket"
    )


def bucket_pairs(cells: DataFrame, vocab_size: int, n_buckets: int) -> DataFrame:
    """Add a ``bucket`` column by word id, to co-locate each matrix row with its parameters."""
    return bucket_ids(cells, vocab_size, n_buckets, key="i")


def compare_range_schemes(
    cells: DataFrame, vocab_size: int, n_buckets: int
) -> DataFrame:
    """Compare how ``equal_width`` and ``equal_load`` ranges distribute cells with ids in 1..V."""
    cells_per_word, n_cells = with_exclusive_prefix_sum(
        cells.filter(
            f"{in_id_range('i', vocab_size)} AND {in_id_range('j', vocab_size)}"
        )
        .groupBy("i")
        .agg(expr("count(1) AS n_cells")),
        order=["i"],
        weight="n_cells",
        name="cells_before",
    )
    load_bucket = range_bucket("cells_before", n_cells, n_buckets)
    stack_expr = f"stack(2, 'equal_width', bucket, 'equal_load', {load_bucket}) AS (scheme, bucket)"
    return (
        bucket_pairs(cells_per_word, vocab_size, n_buckets)
        .selectExpr("i", "n_cells", stack_expr)
        .groupBy("scheme", "bucket")
        .agg(
            expr("min(i) AS first_id"),
            expr("max(i) AS last_id"),
            expr("count(1) AS n_words"),
            expr("sum(n_cells) AS n_cells"),
        )
    )


def frequency_ranks(cells: DataFrame) -> DataFrame:
    """Map each ``id`` in ``cells`` to a ``new_id`` in 1..V, by descending total count, then id."""
    frequencies = (
        cells.selectExpr("explode(array(i, j)) AS id", "x")
        .groupBy("id")
        .agg(expr(f"round(sum(x), {MASS_DECIMALS}) AS mass"))
    )
    return index_rows(frequencies, [desc("mass"), "id"], "new_id", base=1)


def renumber_cells(cells: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``new_i`` and ``new_j`` by joining to an ``(id, new_id)`` mapping."""
    return attach_pairs(cells, mapping, ["new_id AS new_i"], ["new_id AS new_j"])
