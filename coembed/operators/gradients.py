"""Gradients of the cost with respect to the parameters, per cell and aggregated by id.

A cell with the score derivative ``g`` contributes ``g * wc_j`` to ``w_i``, ``g * w_i`` to ``wc_j``,
and ``g`` to both ``b_i`` and ``bc_j``.

A *gradient sums* table has one row per ``id`` that occurs in a cell. It holds the counts
``word_cells`` and ``context_cells`` and the word-side cost ``word_cost``. For each parameter ``p``
it holds the gradient sum ``p_grad`` and, optionally, the sum of squared gradients ``p_squares``.
These values are undefined for a side (word or context) on which the id has no cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coembed.functions import vectors
from coembed.functions.batches import (
    RunningSums,
    coalesce_batches,
    padded_groups,
    find_indices,
    to_matrix,
    to_vectors,
)
from coembed.functions.scalars import double
from coembed.plans.blocks import apply_by_key
from coembed.plans.homes import ColocatedTiles
from coembed.plans.tiling import Tiles

# For each side of a cell: (name, vector column, bias column, opposite side's vector column).
SIDES = (("word", "w", "b", "wc"), ("context", "wc", "bc", "w"))


def cell_steps(scored_cells: DataFrame, eta: float) -> DataFrame:
    """Return the gradients for each cell and component ``k``, scaled by the learning rate."""
    return scored_cells.selectExpr(
        "i", "j", "wc", f"{double(eta)} * g AS bias_step", "posexplode(w) AS (k, w_k)"
    ).selectExpr(
        "i",
        "j",
        "k",
        "bias_step * wc[k] AS word_step",
        "bias_step * w_k AS context_step",
        "bias_step",
    )


def gradient_sums(
    scored_cells: DataFrame, dim: int, squares: bool = False
) -> DataFrame:
    """Aggregate word and context gradients by id in a single shuffle.

    ``scored_cells`` must include the columns ``w``, ``wc``, ``g`` and ``cost``.
    """
    agg_exprs = ["sum(IF(word_g IS NULL, NULL, cost)) AS word_cost"]
    for side, vector, bias, other_vector in SIDES:
        g = f"{side}_g"
        agg_exprs += [
            f"count({g}) AS {side}_cells",
            f"{vectors.weighted_sum(g, other_vector, dim)} AS {vector}_grad",
            f"sum({g}) AS {bias}_grad",
        ]
        if squares:
            agg_exprs += [
                f"{vectors.weighted_sum(g, other_vector, dim, power=2)} AS {vector}_squares",
                f"sum({g} * {g}) AS {bias}_squares",
            ]
    return (
        scored_cells.selectExpr(
            "*", "stack(2, i, g, NULL, j, NULL, g) AS (id, word_g, context_g)"
        )
        .groupBy("id")
        .agg(*map(F.expr, agg_exprs))
    )


def streamed_gradient_sums(
    scored_cells: DataFrame, n_partitions: int, dim: int, squares: bool = False
) -> DataFrame:
    """Compute :func:`gradient_sums` for partitions with too many ids for a hash aggregate.

    Each task keeps only its context sums in memory, in a plain array. Word sums are emitted batch
    by batch, so the cells should be sorted by word. Any other order shuffles more rows.
    """
    components = (f"{v}[{k}] AS {v}_{k}" for _, v, _, _ in SIDES for k in range(dim))
    terms = scored_cells.selectExpr(
        "bigint(i) AS i", "bigint(j) AS j", "g", "cost", *components
    )
    sum_fields = [f"{name} double" for name in _sum_column_names(dim, squares)]
    partial_sums = terms.mapInArrow(
        lambda batches: _sum_stream(batches, dim, squares),
        ", ".join(
            ["side tinyint", "n_cells bigint", *sum_fields, "cost double", "id bigint"]
        ),
    )
    # Repartition first, or Spark's map-side aggregation would still hash every id in a task.
    return (
        partial_sums.repartition(n_partitions, "id")
        .groupBy("id")
        .agg(*_build_sum_aggregates(dim, squares))
    )


def colocated_gradient_sums(
    tiles: ColocatedTiles, scored_cells: DataFrame, dim: int, squares: bool = False
) -> DataFrame:
    """Compute :func:`gradient_sums` co-partitioned with the model by each id's owning ``tile``."""
    w, wc = (
        ", ".join(f"{vector}[{k}]" for k in range(dim)) for _, vector, _, _ in SIDES
    )
    feature_cols = [f"seen_{k}" for k in range(dim)]
    stack_expr = f"stack(2, 0, i, cost, {wc}, 1, j, NULL, {w}) AS (side, id, cost, {', '.join(feature_cols)})"
    terms = [*(f"(g * {name})" for name in feature_cols), "g"]
    if squares:
        terms += [f"{term} * {term}" for term in terms]
    sum_exprs = (
        f"sum({term}) AS {name}"
        for term, name in zip(terms, _sum_column_names(dim, squares))
    )
    partial_sums = (
        scored_cells.selectExpr("tile", "g", stack_expr)
        .groupBy("tile", "side", "id")
        .agg(*map(F.expr, ["count(g) AS n_cells", *sum_exprs, "sum(cost) AS cost"]))
        .select(
            "tile", "side", "n_cells", *_sum_column_names(dim, squares), "cost", "id"
        )
    )
    return (
        tiles.at_home(partial_sums)
        .groupBy("id", "tile")
        .agg(*_build_sum_aggregates(dim, squares))
    )


def step_sums(sums: DataFrame, eta: float) -> DataFrame:
    """Unpivot gradient sums to one row per id, side and component, scaled by the learning rate.

    ``sums`` must include the squared-gradient columns, which are scaled by the squared rate.
    """
    stack_args = ", ".join(
        f"'{side}', {side}_cells, {vector}_grad, {vector}_squares, {bias}_grad, {bias}_squares"
        for side, vector, bias, _ in SIDES
    )
    rate = double(eta)
    squared_rate = double(eta * eta)
    return (
        sums.selectExpr(
            "id",
            f"stack(2, {stack_args}) AS (side, n_cells, vec, vec_sq, bias, bias_sq)",
        )
        .filter("n_cells > 0")
        .selectExpr("*", "posexplode(vec) AS (k, vec_k)")
        .selectExpr(
            "id",
            "side",
            "k",
            "n_cells",
            f"{rate} * vec_k AS vec_sum",
            f"{squared_rate} * vec_sq[k] AS vec_sq_sum",
            f"{rate} * bias AS bias_sum",
            f"{squared_rate} * bias_sq AS bias_sq_sum",
        )
    )


def wide_gradient_sums(
    tiles: Tiles, cells: DataFrame, model: DataFrame, dim: int, squares: bool = False
) -> DataFrame:
    """Compute gradient sums for high-dimensional vectors directly from tiled, weighted cells.

    Using one aggregate per component is slow at high dimensions, so each tile is aggregated with
    batched matrix products instead. This gives each id one partial sum per tile it occurs in.
    """
    common_cols = ["id", *tiles.carried_by(model)]
    words = model.selectExpr(
        "id AS i", *common_cols, "true AS is_word", "w AS vec", "b AS bias"
    )
    contexts = model.selectExpr(
        "id AS j", *common_cols, "false AS is_word", "wc AS vec", "bc AS bias"
    )
    partial_sums = tiles.apply(
        cells.select("tile", "i", "j", "f", "neg_log_x"),
        tiles.address(words, "i")
        .drop("i")
        .unionByName(tiles.address(contexts, "j").drop("j")),
        lambda tile, parameters: _sum_tile(tile, parameters, dim, squares),
        "id bigint, is_word boolean, sums array<double>",
    )
    fields = [
        "id bigint",
        "word_cells bigint",
        "context_cells bigint",
        "word_cost double",
    ]
    for kind in _sum_kinds(squares):
        fields += [
            f"{v}_{kind} array<double>, {b}_{kind} double" for _, v, b, _ in SIDES
        ]
    return apply_by_key(
        partial_sums,
        "id",
        tiles.n_tiles,
        lambda rows: _merge_partial_sums(rows, dim, squares),
        ", ".join(fields),
    )


def _sum_kinds(squares: bool) -> tuple[str, ...]:
    return ("grad", "squares") if squares else ("grad",)


def _sum_column_names(dim: int, squares: bool) -> list[str]:
    """Return one side's column names for each sum kind and component, with the bias last."""
    return [f"{kind}_{k}" for kind in _sum_kinds(squares) for k in range(dim + 1)]


def _build_sum_aggregates(dim: int, squares: bool) -> list[Column]:
    """Build the aggregates that merge an id's word and context partial sums into one row."""
    agg_exprs = ["sum(cost) AS word_cost"]
    for side_idx, (side, vector, bias, _) in enumerate(SIDES):
        agg_exprs.append(f"sum(IF(side = {side_idx}, n_cells, 0)) AS {side}_cells")
        for kind in _sum_kinds(squares):
            sum_exprs = [
                f"sum(IF(side = {side_idx}, {kind}_{k}, NULL))" for k in range(dim + 1)
            ]
            agg_exprs.append(f"array({', '.join(sum_exprs[:dim])}) AS {vector}_{kind}")
            agg_exprs.append(f"{sum_exprs[dim]} AS {bias}_{kind}")
    return [F.expr(expr) for expr in agg_exprs]


def _sum_stream(
    batches: Iterable[pa.RecordBatch], dim: int, squares: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial gradient sums by id and ``side``, an index into ``SIDES``."""
    sum_cols = _sum_column_names(dim, squares)

    @np.errstate(over="ignore", invalid="ignore")
    def aggregate_side(
        cells: pa.Table, group_idx: np.ndarray, other_vector: str
    ) -> np.ndarray:
        g = cells["g"].to_numpy()
        terms = [*(g * cells[f"{other_vector}_{k}"].to_numpy() for k in range(dim)), g]
        if squares:
            terms += [term * term for term in terms]
        return np.column_stack(
            [np.bincount(group_idx), *(np.bincount(group_idx, term) for term in terms)]
        )

    def build_batch(
        side: int, ids: np.ndarray, sums: np.ndarray, costs: pa.Array
    ) -> pa.RecordBatch:
        counts = {
            "side": np.full(len(ids), side, np.int8),
            "n_cells": sums[:, 0].astype(np.int64),
        }
        return pa.record_batch(
            counts | dict(zip(sum_cols, sums.T[1:]), cost=costs, id=ids)
        )

    context_sums = RunningSums(1 + len(sum_cols))
    for cells in coalesce_batches(batch.drop_null() for batch in batches):
        ids, group_idx = np.unique(cells["i"].to_numpy(), return_inverse=True)
        costs = pa.array(np.bincount(group_idx, cells["cost"].to_numpy()))
        yield build_batch(0, ids, aggregate_side(cells, group_idx, "wc"), costs)
        ids, group_idx = np.unique(cells["j"].to_numpy(), return_inverse=True)
        context_sums.add(ids, aggregate_side(cells, group_idx, "w"))
    for ids, sums in context_sums.pieces():
        yield build_batch(1, ids, sums, pa.nulls(len(ids), pa.float64()))


def _merge_partial_sums(partial_sums: pa.Table, dim: int, squares: bool) -> pa.Table:
    """Merge the partial sums from :func:`_sum_tile` into one row of gradient sums per id."""
    ids, group_idx = np.unique(partial_sums["id"].to_numpy(), return_inverse=True)
    partial_matrix = to_matrix(
        partial_sums["sums"], 2 + (dim + 1) * len(_sum_kinds(squares))
    )
    totals = np.zeros((len(SIDES), len(ids), partial_matrix.shape[1]))
    np.add.at(
        totals, (np.where(partial_sums["is_word"], 0, 1), group_idx), partial_matrix
    )
    columns = {"id": ids, "word_cost": totals[0, :, 1]}
    for (side, vector, bias, _), sums in zip(SIDES, totals):
        columns[f"{side}_cells"] = sums[:, 0].astype(np.int64)
        for kind, values in zip(
            _sum_kinds(squares), np.hsplit(sums[:, 2:], len(_sum_kinds(squares)))
        ):
            columns[f"{vector}_{kind}"] = to_vectors(values[:, :dim])
            columns[f"{bias}_{kind}"] = values[:, dim]
    return pa.table(columns)


def _sum_tile(
    cells: pa.Table, parameters: pa.Table, dim: int, squares: bool
) -> pa.Table:
    """Compute partial gradient sums for one tile.

    ``sums`` holds the cell count, cost, gradient sums and, optionally, squared-gradient sums.
    """
    words = parameters.filter(parameters["is_word"])
    contexts = parameters.filter(pc.invert(parameters["is_word"]))
    word_idx = find_indices(cells["i"], words["id"])
    context_idx = find_indices(cells["j"], contexts["id"])
    is_known = (word_idx >= 0) & (context_idx >= 0)
    weights, neg_log_x = (
        cells[name].to_numpy()[is_known] for name in ("f", "neg_log_x")
    )

    def aggregate_side(
        target: pa.Table, target_idx: np.ndarray, other: pa.Table, other_idx: np.ndarray
    ):
        coefficients = np.c_[to_matrix(target["vec"], dim), target["bias"].to_numpy()]
        features = np.c_[to_matrix(other["vec"], dim), np.ones(len(other))]
        offsets = other["bias"].to_numpy()[other_idx] + neg_log_x
        sums = np.zeros((len(target), 2 + (dim + 1) * len(_sum_kinds(squares))))
        for rows, valid_mask in padded_groups(target_idx, dim + 1):
            group_idx = target_idx[rows[:, 0]]
            batch_features = features[other_idx[rows]]
            r = np.matvec(batch_features, coefficients[group_idx]) + offsets[rows]
            g = weights[rows] * valid_mask * r
            totals = [
                valid_mask.sum(axis=1),
                0.5 * np.vecdot(g, r),
                np.vecmat(g, batch_features),
            ]
            if squares:
                totals.append(np.vecmat(g * g, batch_features * batch_features))
            sums[group_idx] = np.column_stack(totals)
        partial_sums = target.select(["id", "is_word"]).append_column(
            "sums", to_vectors(sums)
        )
        return partial_sums.filter(sums[:, 0] > 0)

    word_idx = word_idx[is_known]
    context_idx = context_idx[is_known]
    return pa.concat_tables(
        [
            aggregate_side(words, word_idx, contexts, context_idx),
            aggregate_side(contexts, context_idx, words, word_idx),
        ]
    )
