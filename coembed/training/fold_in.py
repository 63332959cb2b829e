"""Fit parameters for new words while keeping the existing model frozen."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions.batches import padded_groups, to_matrix, to_vectors
from coembed.operators.adagrad import apply_gradients
from coembed.operators.entries import IS_VALID_TRIPLE, weighted_cells
from coembed.operators.parameters import (
    MODEL_COLUMNS,
    PARAMETERS,
    STATE_COLUMNS,
    warm_start,
)
from coembed.plans.blocks import apply_by_key
from coembed.plans.lineage import checkpoint, checkpoint_and_count, checkpoint_iteration
from coembed.plans.lookup import lookup_join
from coembed.plans.skew import HotKeys
from coembed.plans.tiling import choose_tile_count
from coembed.settings import Settings
from coembed.sources.tables import MODEL_SCHEMA
from coembed.training.trainer import Trainer


def fold_in(
    triples: DataFrame, model: DataFrame, ids: DataFrame, settings: Settings
) -> DataFrame:
    """Fit rows for the ``ids`` missing from ``model``, using co-occurrences with known words.

    Parameters start at zero and get ``settings.iterations`` updates under the standard rule. With
    known words frozen, new words are independent, so all iterations for a word run in one task.
    Only hot keys, which have too many cells for one task, need a distributed pass per iteration.
    """
    if settings.rule != "standard":
        raise ValueError(
            f"new words are folded in under the standard rule, not {settings.rule!r}"
        )
    new_ids = checkpoint(ids.join(model, "id", "left_anti"))
    edges, n_edges = checkpoint_and_count(_build_edges(triples, model, new_ids))
    hot_keys = HotKeys.find(edges, ["id"], n_rows=n_edges)
    edges, new_ids = hot_keys.mark(edges, "id", "parts"), hot_keys.mark(
        new_ids, "id", "parts"
    )

    def initialize(condition: str) -> DataFrame:
        zeros = f"array_repeat(0D, {settings.dim}) AS vec"
        return warm_start(
            new_ids.filter(condition).selectExpr("id", zeros), settings.dim
        )

    fitted = _fit_in_tasks(
        edges.filter("parts = 1"), n_edges, initialize("parts = 1"), settings
    )
    if not hot_keys:
        return fitted
    hot_fitted = _fit_in_passes(
        edges.filter("parts > 1"), model, initialize("parts > 1"), settings
    )
    return fitted.union(hot_fitted)


def _build_edges(triples: DataFrame, model: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Build edges from a new ``id`` to a known ``other``, with the known word's vector and bias."""
    edges = triples.filter(IS_VALID_TRIPLE).selectExpr(
        "stack(2, i, j, true, j, i, false) AS (id, other, is_word)", "x"
    )
    cells = (
        lookup_join(edges, new_ids, "id")
        .groupBy("id", "other", "is_word")
        .agg(expr("sum(x) AS x"))
    )
    known_params = model.selectExpr("id AS other", *PARAMETERS)
    return lookup_join(
        cells, known_params, "other", distinct_by=["id", "other"]
    ).selectExpr(
        *cells.columns, "IF(is_word, wc, w) AS vec", "IF(is_word, bc, b) AS bias"
    )


def _fit_in_tasks(
    edges: DataFrame, n_edges: int, init_model: DataFrame, settings: Settings
) -> DataFrame:
    weighted = weighted_cells(edges, settings).selectExpr(
        "id", "is_word", "vec", "f", "bias + neg_log_x AS offset"
    )
    n_buckets = choose_tile_count(edges, n_edges, settings.dim)
    fitted = apply_by_key(
        weighted,
        "id",
        n_buckets,
        lambda t: _run_gradient_descent(t, settings),
        MODEL_SCHEMA,
    )
    return (
        init_model.alias("start")
        .join(fitted.alias("learned"), "id", "left")
        .selectExpr(
            "id",
            *(
                f"coalesce(learned.{name}, start.{name}) AS {name}"
                for name in STATE_COLUMNS
            ),
        )
    )


def _fit_in_passes(
    edges: DataFrame, frozen_model: DataFrame, init_model: DataFrame, settings: Settings
) -> DataFrame:
    cells = edges.selectExpr(
        "IF(is_word, id, other) AS i", "IF(is_word, other, id) AS j", "x"
    )
    fitted = init_model
    with Trainer(cells, settings) as trainer:
        for _ in range(settings.iterations):
            gradients = trainer.gradients(
                frozen_model.select(*MODEL_COLUMNS).union(fitted)
            )
            fitted = checkpoint_iteration(apply_gradients(fitted, gradients, settings))
    return fitted


def _run_gradient_descent(edges: pa.Table, settings: Settings) -> pa.Table:
    """Run all AdaGrad iterations locally for a group of IDs, given all of their edges."""
    dim = settings.dim
    ids, id_idx = np.unique(edges["id"].to_numpy(), return_inverse=True)
    # Row 2n holds the n-th ID's word vector followed by its bias; row 2n + 1 is its context side.
    side_idx = 2 * id_idx + ~edges["is_word"].to_numpy()
    params = np.zeros((2 * len(ids), dim + 1))
    accumulators = np.ones((2 * len(ids), dim + 1))
    features = np.c_[to_matrix(edges["vec"], dim), np.ones(len(edges))]
    weights = edges["f"].to_numpy()
    offsets = edges["offset"].to_numpy()
    for rows, mask in padded_groups(side_idx, dim + 1):
        param_idx = side_idx[rows[:, 0]]
        batch_features = features[rows]
        f, offset = weights[rows] * mask, offsets[rows]
        for _ in range(settings.iterations):
            grad = np.vecmat(
                f * (np.matvec(batch_features, params[param_idx]) + offset),
                batch_features,
            )
            accumulators[param_idx] += grad * grad
            params[param_idx] -= settings.eta * grad / np.sqrt(accumulators[param_idx])
    columns = {"id": ids}
    for suffix, state in (("", params), ("_acc", accumulators)):
        for vector_col, bias_col, side in (
            ("w", "b", state[0::2]),
            ("wc", "bc", state[1::2]),
        ):
            columns[vector_col + suffix] = to_vectors(side[:, :dim])
            columns[bias_col + suffix] = side[:, dim]
    return pa.table(columns)
