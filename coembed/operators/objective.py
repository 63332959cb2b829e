"""Weighted least-squares objective over co-occurrence counts.

A pair's score ``dot(w_i, wc_j) + b_i + bc_j`` predicts its log count. A cell with count ``x`` and
weight ``f`` has residual ``r = score - ln(x)`` and cost ``f * r**2 / 2``, whose gradient with
respect to the score is ``g = f * r``. Unobserved pairs have zero weight, so only stored cells
are scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from coembed.functions import vectors
from coembed.functions.names import quoted_columns
from coembed.operators.entries import weighted_cells
from coembed.plans.lookup import attach_pairs, checkpoint_and_measure
from coembed.settings import DEFAULTS, Settings

WORD_SIDE = ("w", "b")
CONTEXT_SIDE = ("wc", "bc")


def with_parameters(
    pairs: DataFrame, model: DataFrame, how: str = "inner", repeats: bool = False
) -> DataFrame:
    """Join each pair to its word (``w``, ``b``) and context (``wc``, ``bc``) parameters."""
    return attach_pairs(pairs, model, WORD_SIDE, CONTEXT_SIDE, how, repeats)


def with_score(pairs: DataFrame, dim: int) -> DataFrame:
    """Add ``dot_product`` and ``score`` to pairs already joined to their parameters."""
    return pairs.selectExpr(
        "*", f"{vectors.dot('w', 'wc', dim)} AS dot_product"
    ).selectExpr("*", "dot_product + b + bc AS score")


def with_score_and_cost(cells: DataFrame, dim: int) -> DataFrame:
    """Add the score, ``r``, ``g`` and ``cost`` to weighted cells joined to their parameters."""
    return with_cost(with_score(cells, dim))


def with_cost(cells: DataFrame) -> DataFrame:
    """Add the residual ``r``, gradient ``g`` and ``cost`` to scored, weighted cells."""
    residuals = cells.selectExpr("*", "score + neg_log_x AS r")
    return residuals.selectExpr("*", "f * r AS g", "0.5D * (f * r) * r AS cost")


def score_pairs(
    pairs: DataFrame, model: DataFrame, dim: int = DEFAULTS.dim, repeats: bool = False
) -> DataFrame:
    """Add a ``score`` to each pair, dropping pairs with an id missing from the model."""
    scored = with_score(with_parameters(pairs, model, repeats=repeats), dim)
    return scored.selectExpr(*quoted_columns(pairs), "score")


def compute_pair_costs(
    cells: DataFrame,
    model: DataFrame,
    settings: Settings = DEFAULTS,
    how: str = "inner",
) -> DataFrame:
    """Add each cell's weight, parameters and the columns from :func:`with_score_and_cost`.

    Cells with an id missing from the model are dropped, or get a null cost with ``how="left"``.
    """
    return with_score_and_cost(
        weighted_cells(with_parameters(cells, model, how), settings), settings.dim
    )


def compute_costs_per_model(
    cells: DataFrame, models: Sequence[DataFrame], settings: Settings
) -> DataFrame:
    """Add a ``costs`` array with each cell's cost under a few models, using one shared lookup."""
    model_indices = range(len(models))
    renamed = (
        model.selectExpr(
            "id", *(f"{name} AS {name}_{n}" for name in WORD_SIDE + CONTEXT_SIDE)
        )
        for n, model in enumerate(models)
    )
    joined_models, size = checkpoint_and_measure(
        reduce(lambda left, right: left.join(right, "id"), renamed)
    )
    side_columns = (
        [f"{name}_{n}" for n in model_indices for name in side]
        for side in (WORD_SIDE, CONTEXT_SIDE)
    )
    score_exprs = (
        f"{vectors.dot(f'w_{n}', f'wc_{n}', settings.dim)} + b_{n} + bc_{n}"
        for n in model_indices
    )
    cost_exprs = ", ".join(
        f"0.5D * f * pow({score} + neg_log_x, 2)" for score in score_exprs
    )
    weighted = weighted_cells(
        attach_pairs(cells, joined_models, *side_columns, size=size), settings
    )
    return weighted.selectExpr(*quoted_columns(cells), f"array({cost_exprs}) AS costs")


def compute_total_cost(
    cells: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the scored and unscored cell counts and the total cost."""
    return compute_pair_costs(cells, model, settings, "left").selectExpr(
        "count(b + bc) AS n_scored",
        "count(1) - count(b + bc) AS n_unscored",
        "coalesce(sum(cost), 0D) AS cost",
    )
