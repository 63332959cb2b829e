"""Operations on the dense word-context matrix.

The full V x V matrix is never materialized. Row sums are derived from the moments of the context
parameters, and individual rows are computed on demand. A pair without a stored cell has no log
term in its residual and a weight of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import draws, vectors
from coembed.functions.scalars import double
from coembed.operators.audits import require_square
from coembed.operators.entries import sum_cells, weighted_cells
from coembed.operators.objective import (
    CONTEXT_SIDE,
    WORD_SIDE,
    compute_pair_costs,
    with_score_and_cost,
)
from coembed.operators.row_matrix import collect_moments
from coembed.plans.lineage import checkpoint
from coembed.plans.lookup import lookup_join, checkpoint_and_measure
from coembed.plans.ordering import top_per_group
from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS, Settings

# Requested rows are bucketed into bands of approximately this size.
BAND_ROWS = 256


def broadcast_vector(vector: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Replicate a ``(j, val)`` vector as one matrix row for each id in ``row_ids``."""
    return _densify_rows(row_ids.selectExpr("id AS i"), vector).select("i", "j", "val")


def residual_rows(
    triples: DataFrame,
    model: DataFrame,
    word_ids: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return dense rows of dot products, residuals and weighted residuals for ``word_ids``."""
    return _score_rows(triples, model, word_ids, settings).selectExpr(
        "i",
        "j",
        "x IS NOT NULL AS has_cell",
        "dot_product",
        "coalesce(r, score) AS r",
        "coalesce(g, 0D) AS weighted_r",
    )


def top_unseen_contexts(
    triples: DataFrame,
    model: DataFrame,
    word_ids: DataFrame,
    n: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ``n`` unseen contexts by score for each word, excluding the word itself."""
    unseen = _score_rows(triples, model, word_ids, settings).filter(
        "x IS NULL AND i != j"
    )
    top_contexts = top_per_group(
        unseen.select("i", "j", "score"), "i", "score DESC, j", n
    )
    return top_contexts.select("i", "place", "j", "score")


def residual_row_sums(
    cells: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each word's dot products, residuals, squared residuals and weighted residuals.

    A word's score is linear in the context parameters, so its mean and variance over all contexts
    can be derived from their mean and covariance. The sums are then corrected for the log terms of
    the word's stored cells. Runtime scales with the number of words plus the number of cells.
    """
    dim, model = settings.dim, checkpoint(model.select("id", *WORD_SIDE, *CONTEXT_SIDE))
    _, context_moments, scored_cells = run_concurrently(
        model.sparkSession,
        lambda: require_square(model, dim),
        lambda: collect_moments(
            model.selectExpr("array_append(wc, bc) AS vec"), dim + 1
        ),
        lambda: compute_pair_costs(cells, model, settings),
    )
    sparse_sums = scored_cells.groupBy("i").agg(
        expr("count(1) AS n_cells"),
        expr("sum(neg_log_x) AS r_change"),
        expr("sum(neg_log_x * (r + score)) AS r_sq_change"),
        expr("sum(g) AS weighted_sum"),
    )
    covariance = f"array({', '.join(map(vectors.literal, context_moments.covariance))})"
    cov_product = (
        f"transform({covariance}, _row -> {vectors.dot('_row', 'slope', dim + 1)})"
    )
    n = f"{context_moments.n}L"
    return (
        model.selectExpr(
            "id AS i",
            "b",
            "array_append(w, 1D) AS slope",
            f"{vectors.dot('w', vectors.literal(context_moments.mean[:dim]), dim)} AS dot_mean",
        )
        .selectExpr("*", f"{cov_product} AS spread")
        .selectExpr(
            "i",
            "dot_mean",
            f"dot_mean + b + {double(context_moments.mean[dim])} AS score_mean",
            f"{vectors.dot('slope', 'spread', dim + 1)} AS score_variance",
        )
        .join(sparse_sums, "i", "left")
        .selectExpr(
            "i",
            f"{n} AS n_pairs",
            "coalesce(n_cells, 0) AS n_cells",
            f"{n} * dot_mean AS dot_sum",
            f"{n} * score_mean + coalesce(r_change, 0) AS r_sum",
            f"{n} * (score_mean * score_mean + score_variance) + coalesce(r_sq_change, 0)"
            " AS r_sq_sum",
            "coalesce(weighted_sum, 0) AS weighted_sum",
        )
    )


def _score_rows(
    triples: DataFrame, model: DataFrame, word_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Score the ``word_ids`` in the model against all contexts; ``x`` is null for unseen pairs."""
    words = model.join(word_ids, "id", "left_semi").selectExpr("id AS i", *WORD_SIDE)
    dense_rows = _densify_rows(
        words, model.selectExpr("id AS j", *CONTEXT_SIDE), triples
    )
    return with_score_and_cost(weighted_cells(dense_rows, settings), settings.dim)


def _densify_rows(
    rows: DataFrame, columns: DataFrame, triples: DataFrame | None = None
) -> DataFrame:
    """Cross join rows ``i`` with columns ``j``, adding each pair's total from ``triples`` if given.

    The stored cells for each band of rows are joined to the columns first. The dense output, by
    far the largest table here, is then generated within those partitions and is never shuffled.
    """
    rows, size = checkpoint_and_measure(rows)
    n_bands = max(1, math.ceil(size.n_rows / BAND_ROWS))
    band_expr = f"{draws.slot('band', n_bands, 'i')} AS band"
    columns = columns.selectExpr("*", f"explode(sequence(0, {n_bands - 1})) AS band")
    if n_bands > 1:
        columns = columns.repartition("band", "j")
    if triples is None:
        return lookup_join(columns, rows.selectExpr("*", band_expr), "band", size=size)
    totals = (
        sum_cells(lookup_join(triples, rows.select("i"), "i", size=size))
        .selectExpr("*", band_expr)
        .groupBy("band", "j")
        .agg(expr("map_from_entries(collect_list(struct(i, x))) AS totals"))
    )
    columns = columns.join(totals, ["band", "j"], "left")
    entries = lookup_join(columns, rows.selectExpr("*", band_expr), "band", size=size)
    return entries.selectExpr("*", "totals[i] AS x")
