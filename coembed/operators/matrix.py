"""Sparse matrix operations on ``(i, j, val)``. Entries match by index; explicit zeros are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import vectors
from coembed.functions.scalars import is_finite
from coembed.plans.blocks import split_into_blocks

IS_VALID_ENTRY = f"i >= 0 AND j >= 0 AND {is_finite('val')}"


def entries_to_matrix(entries: DataFrame) -> DataFrame:
    """Sum raw entries by ``(i, j)``, dropping those with an invalid index or non-finite value."""
    return _sum_per_cell(entries.filter(IS_VALID_ENTRY))


def matrix_shape(matrix: DataFrame) -> DataFrame:
    """Return one row with the shape inferred from the indices and the number of stored entries."""
    return matrix.selectExpr(
        "coalesce(max(i) + 1, 0) AS n_rows",
        "coalesce(max(j) + 1, 0) AS n_cols",
        "count(1) AS n_stored",
    )


def matrix_transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.selectExpr("j AS i", "i AS j", "val")


def matrix_add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two matrices. Inputs may be raw entries, which are aggregated in the same shuffle."""
    return entries_to_matrix(left.unionByName(right))


def matrix_elementwise(
    left: DataFrame, right: DataFrame, op: str = "product"
) -> DataFrame:
    """Compute the element-wise ``"product"`` or ``"sum"`` of two matrices."""
    if op == "sum":
        return matrix_add(left, right)
    if op != "product":
        raise ValueError(f"op must be 'product' or 'sum', not {op!r}")
    joined = left.join(right.selectExpr("i", "j", "val AS factor"), ["i", "j"])
    return joined.selectExpr("i", "j", "val * factor AS val")


def matrix_multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices. Inner indices present on only one side contribute nothing.

    Skewed join keys (a dense left column matching a dense right row) are split into blocks across
    tasks, and products are partially aggregated before the shuffle.
    """
    left, right = split_into_blocks(
        left.selectExpr("i", "j AS k", "val"),
        right.selectExpr("i AS k", "j", "val AS factor"),
        key="k",
        left_id="i",
        right_id="j",
    )
    products = left.join(right.hint("merge"), ["k", "block"])
    return _sum_per_cell(products.selectExpr("i", "j", "val * factor AS val"))


def rows_to_cells(df: DataFrame) -> DataFrame:
    """Convert vectors ``(id, vec)`` to a sparse matrix, dropping null and non-finite elements."""
    return (
        df.selectExpr("id AS i", "posexplode(vec) AS (j, val)")
        .selectExpr("i", "bigint(j) AS j", "double(val) AS val")
        .filter(is_finite("val"))
    )


def cells_to_rows(entries: DataFrame, n_cols: int) -> DataFrame:
    """Convert a matrix or raw entries to one dense ``vec`` of length ``n_cols`` per ``i``."""
    entries = entries.filter(f"{IS_VALID_ENTRY} AND j < {n_cols}")
    if n_cols <= vectors.UNROLL_LIMIT:
        sums_expr = vectors.build_vector(n_cols, lambda k: f"sum(IF(j = {k}, val, 0D))")
        return entries.groupBy("i").agg(expr(f"{sums_expr} AS vec"))
    dense_expr = vectors.build_vector(n_cols, lambda k: f"coalesce(stored[{k}], 0D)")
    return (
        _sum_per_cell(entries)
        .groupBy("i")
        .agg(expr("map_from_entries(collect_list(struct(j, val))) AS stored"))
        .selectExpr("i", f"{dense_expr} AS vec")
    )


def _sum_per_cell(entries: DataFrame) -> DataFrame:
    return entries.groupBy("i", "j").agg(expr("sum(val) AS val"))
