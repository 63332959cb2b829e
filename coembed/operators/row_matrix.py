"""Linear algebra on tall-and-skinny tables of dense vectors ``(id, vec)``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from coembed.functions import vectors
from coembed.functions.batches import to_matrix, to_vectors
from coembed.plans.lookup import lookup_join


class Moments(NamedTuple):
    """Count, mean, Gram matrix and covariance matrix of a table of vectors."""

    n: int
    mean: np.ndarray
    gram: np.ndarray
    covariance: np.ndarray


def filter_valid_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Keep vectors with exactly ``dim`` finite components and cast them to doubles."""
    valid_df = df.filter(vectors.is_valid_vector("vec", dim))
    return valid_df.selectExpr("id", "CAST(vec AS array<double>) AS vec")


def normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize each vector. Zero vectors cannot be normalized and are dropped."""
    return df.filter(vectors.is_nonzero("vec")).selectExpr(
        "id", f"{vectors.l2_normalize('vec')} AS vec"
    )


def compute_matrix_shape(df: DataFrame, base: int = 1) -> DataFrame:
    """Return one row with the matrix shape and stored element count. Row ids start at ``base``."""
    return df.filter(f"id >= {base} AND vec IS NOT NULL").selectExpr(
        f"coalesce(max(id) - {base} + 1, 0) AS n_rows",
        "bigint(coalesce(max(size(vec)), 0)) AS n_cols",
        "coalesce(sum(size(vec)), 0) AS n_stored",
    )


def vector_elementwise(df: DataFrame, left: str, right: str) -> DataFrame:
    """Compute the element-wise ``vec_product`` and ``vec_sum`` of two array columns.

    Missing, non-finite or different-length vectors produce nulls, with the reason in ``status``.
    Vectors are never padded or truncated.
    """
    status_expr = f"""CASE
        WHEN {left} IS NULL OR {right} IS NULL THEN 'missing'
        WHEN size({left}) != size({right}) THEN 'length_mismatch'
        WHEN {vectors.all_finite(left)} AND {vectors.all_finite(right)} THEN 'ok'
        ELSE 'not_finite' END"""
    return df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "id",
        "status",
        f"IF(status = 'ok', {vectors.elementwise(left, right, '*')}, NULL) AS vec_product",
        f"IF(status = 'ok', {vectors.elementwise(left, right, '+')}, NULL) AS vec_sum",
    )


def compute_context_means(
    weighted_cells: DataFrame, embeddings: DataFrame, dim: int
) -> DataFrame:
    """Compute the ``f``-weighted mean of each word's context vectors, per component ``k``."""
    # Sum long vectors in chunks to keep the generated code small.
    chunk_size = min(dim, vectors.UNROLL_LIMIT)
    sums_expr = vectors.build_vector(
        chunk_size, lambda k: f"sum(f * get(vec, first_k + {k}))"
    )
    contexts = embeddings.selectExpr("id AS j", "vec")
    return (
        lookup_join(
            weighted_cells.select("i", "j", "f"), contexts, "j", distinct_by=["i", "j"]
        )
        .selectExpr("*", f"explode(sequence(0, {dim - 1}, {chunk_size})) AS first_k")
        .groupBy("i", "first_k")
        .agg(
            expr(f"{sums_expr} AS sums"),
            expr("sum(f) AS weight"),
            expr("count(1) AS n"),
        )
        .selectExpr("*", "posexplode(sums) AS (offset, total)")
        .selectExpr(
            "i", "first_k + offset AS k", "total / weight AS val", "n AS n_contexts"
        )
        .filter(f"k < {dim}")
    )


def multiply_by_matrix(
    df: DataFrame,
    matrix: np.ndarray,
    before: np.ndarray | float = 0.0,
    after: np.ndarray | float = 0.0,
) -> DataFrame:
    """Replace each ``vec`` with ``(vec + before) @ matrix + after`` for a small dense matrix."""

    @arrow_udf("array<double>")
    def apply_affine(batch: pa.Array) -> pa.Array:
        return to_vectors((to_matrix(batch, len(matrix)) + before) @ matrix + after)

    return df.withColumn("vec", apply_affine("vec"))


def compute_gram_matrix(df: DataFrame, dim: int) -> DataFrame:
    """Compute the Gram matrix (``gram``) and population ``covariance`` of the vectors.

    Returns one row per component pair ``k1, k2``, including the vector count ``n`` and the
    ``mean`` of component ``k1``. Each partition is first centered on its own mean, so the
    covariance is numerically stable for vectors far from the origin.
    """

    def deviation_expr(mean_column: str) -> str:
        window = "OVER (PARTITION BY k1, k2)"
        return f"({mean_column} - sum(n * {mean_column}) {window} / sum(n) {window})"

    return (
        df.select("vec")
        .mapInArrow(
            lambda batches: _compute_partition_moments(batches, dim),
            "k1 int, k2 int, n bigint, mean1 double, mean2 double, gram double, scatter double",
        )
        .selectExpr(
            "*", f"n * {deviation_expr('mean1')} * {deviation_expr('mean2')} AS drift"
        )
        .groupBy("k1", "k2")
        .agg(
            expr("sum(gram) AS gram"),
            expr("sum(scatter + drift) / sum(n) AS covariance"),
            expr("sum(n) AS n"),
            expr("sum(n * mean1) / sum(n) AS mean"),
        )
    )


def collect_moments(df: DataFrame, dim: int) -> Moments:
    """Collect :func:`compute_gram_matrix` into NumPy arrays. Empty input gives all zeros."""
    n = 0
    mean = np.zeros(dim)
    gram = np.zeros((dim, dim))
    covariance = np.zeros((dim, dim))
    for row in compute_gram_matrix(df, dim).collect():
        n, mean[row.k1] = row.n, row.mean
        gram[row.k1, row.k2], covariance[row.k1, row.k2] = row.gram, row.covariance
    return Moments(n, mean, gram, covariance)


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Merge per-batch moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = 0
    mean = np.zeros(dim)
    gram = np.zeros((dim, dim))
    scatter = np.zeros((dim, dim))
    for batch in filter(len, batches):
        block = to_matrix(batch["vec"], dim)
        block_mean = block.mean(axis=0)
        block_weight = len(block) / (n + len(block))
        centered = block - block_mean
        delta = block_mean - mean
        gram += block.T @ block
        scatter += centered.T @ centered + n * block_weight * np.outer(delta, delta)
        n = n + len(block)
        mean = mean + block_weight * delta
    if n:
        k1, k2 = np.indices((dim, dim), dtype=np.int32).reshape(2, -1)
        columns = dict(
            k1=k1, k2=k2, n=np.full(dim * dim, n), mean1=mean[k1], mean2=mean[k2]
        )
        yield pa.record_batch(
            {**columns, "gram": gram.ravel(), "scatter": scatter.ravel()}
        )
