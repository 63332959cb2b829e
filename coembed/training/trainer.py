"""Full-batch AdaGrad training."""

from __future__ import annotations

import copy
import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from coembed.functions import vectors
from coembed.operators.adagrad import apply_gradients, needs_squared_gradients
from coembed.operators.entries import IS_VALID_TRIPLE, weighted_cells
from coembed.operators.gradients import (
    gradient_sums,
    colocated_gradient_sums,
    streamed_gradient_sums,
    wide_gradient_sums,
)
from coembed.operators.objective import CONTEXT_SIDE, WORD_SIDE, with_score_and_cost
from coembed.operators.parameters import (
    BIASES,
    PARAMETERS,
    VECTORS,
    init_model,
    init_vector_expr,
)
from coembed.plans.homes import ColocatedTiles, tiles_for_batches
from coembed.plans.lineage import (
    checkpoint,
    checkpoint_preserving_partitioning,
    checkpoint_iteration,
    run_with_metrics,
)
from coembed.plans.tiling import tile_by_grid
from coembed.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

# Up to this dimension, summing gradients is faster with one aggregate per vector component.
MAX_NARROW_DIM = 10
# Per-id metric columns that a step outputs alongside the updated model state.
STEP_METRICS = ("word_cells", "context_cells", "word_cost")


class DivergenceError(ArithmeticError):
    """Raised when the training cost becomes NaN or infinite."""


@dataclass(frozen=True)
class TrainingRun:
    """A trained model, its per-iteration costs, and the cells if the run built them."""

    model: DataFrame
    costs: list[float]
    cells: DataFrame | None = None

    def cost_history(self) -> DataFrame:
        """Return the costs as an ``(iteration, cost)`` DataFrame, numbered from 1."""
        costs_expr = f"CAST({vectors.literal(self.costs)} AS array<double>)"
        return self.model.sparkSession.sql(
            f"SELECT pos + 1 AS iteration, col AS cost FROM posexplode({costs_expr})"
        )

    def beside_random_start(self, settings: Settings) -> DataFrame:
        """Return each id's word-side cell count, initial vectors (``w0``, ``wc0``) and parameters."""
        init_exprs = (
            f"{init_vector_expr(name, settings)} AS {name}0" for name in ("w", "wc")
        )
        return self.model.selectExpr(
            "id", "word_cells AS n_cells", *init_exprs, *PARAMETERS
        )

    def with_word_totals(self, settings: Settings) -> DataFrame:
        """Return :meth:`beside_random_start` plus ``x_sum``, each id's word-side sum of ``x``."""
        totals = self.cells.groupBy("i").sum("x").toDF("id", "x_sum")
        joined = self.beside_random_start(settings).join(totals, "id", "left")
        return joined.selectExpr(
            "id", "n_cells", "nvl(x_sum, 0D) AS x_sum", "w0", "wc0", *PARAMETERS
        )


def report_cost(iteration: int, cost: float) -> float:
    """Log and return an iteration's cost. Raise :class:`DivergenceError` if it is not finite."""
    log.info("iteration %d: cost %.4f", iteration, cost)
    if not math.isfinite(cost):
        raise DivergenceError(f"the cost is {cost} in iteration {iteration}")
    return cost


class Trainer:
    """Iterative trainer over tiled, cached cells. Use as a context manager to release the cache.

    Each iteration distributes the model to the tiles, pre-aggregates gradients within each tile,
    shuffles the partial sums by id and checkpoints the updated model. Only the total cost is
    collected to the driver. Cells whose ids are missing from the model are ignored.
    """

    def __init__(
        self,
        cells: DataFrame,
        settings: Settings = DEFAULTS,
        n_cells: int | None = None,
        lot: str | None = None,
        batches: int = 1,
    ):
        """Checkpoint and validate ``cells``; pass ``n_cells`` to skip this for a materialized table.

        ``lot`` is a SQL expression that assigns each cell a bucket id, for :meth:`of_lots`.
        ``batches`` is the number of steps the buckets are split across, and affects the tile layout.
        """
        cells = cells.select("i", "j", "x")
        if n_cells is None:
            cells, metrics = run_with_metrics(
                cells, checkpoint, n="count(1)", fit=f"count_if({IS_VALID_TRIPLE})"
            )
            n_cells = metrics["n"]
            if n_invalid := n_cells - metrics["fit"]:
                raise ValueError(
                    f"{n_invalid} cells lack an id or a proper count; use sum_cells"
                )
        if lot:
            cells = cells.selectExpr("*", f"{lot} AS lot")
        self.settings = settings
        add_weights = partial(weighted_cells, settings=settings)
        is_narrow = settings.dim <= MAX_NARROW_DIM
        if is_narrow and batches > 1:
            self.tiles = tiles_for_batches(
                cells, n_cells, settings.dim, batches, add_weights
            )
        else:
            self.tiles = tile_by_grid(
                cells, n_cells, settings.dim, add_weights, is_narrow, may_merge=True
            )
        self.cells = self.tiles.cells

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.tiles.close()

    def only(self, condition: str) -> Trainer:
        """Return a trainer with cells filtered by a SQL ``condition``, reusing the same tiles."""
        view = copy.copy(self)
        view.cells = self.cells.filter(condition)
        return view

    def of_lots(self, buckets: Iterable[int]) -> Trainer:
        """Return a trainer for the cells in ``buckets`` that transfers only their ids' parameters."""
        view = copy.copy(self)
        view.tiles = self.tiles.of_lots(buckets)
        view.cells = view.tiles.cells
        return view

    def using(self, settings: Settings) -> Trainer:
        """Return a trainer for a separate run with different settings, reusing the same tiles."""
        view = copy.copy(self)
        view.settings = settings
        if (settings.x_max, settings.alpha) != (
            self.settings.x_max,
            self.settings.alpha,
        ):
            view.cells = weighted_cells(self.cells, settings)
        return view

    def ids(self) -> DataFrame:
        """Return the distinct word and context ids in the cells."""
        return self.cells.selectExpr("explode(array(i, j)) AS id").distinct()

    def routed(self, model: DataFrame) -> DataFrame:
        """Checkpoint ``model`` with per-id routing columns, which every :meth:`step` preserves."""
        if self.tiles.carried_by(model):
            return model
        return self._checkpoint(self.tiles.with_routes(model))

    def unrouted(self, model: DataFrame) -> DataFrame:
        """Drop the routing columns added by :meth:`routed`, for use outside this trainer."""
        return model.drop(*self.tiles.carried_by(model))

    def fitted(self, model: DataFrame) -> DataFrame:
        """Join the cells to their parameters in ``model`` and add the score, residual and cost."""
        if isinstance(self.tiles, ColocatedTiles):
            return self._fitted_at_homes(self.routed(model))
        dim = self.settings.dim
        route_cols = self.tiles.carried_by(model)
        cells, param_exprs = self.cells, []
        for join_key, (vector, bias) in (("i", WORD_SIDE), ("j", CONTEXT_SIDE)):
            payload_exprs, vector_expr = [vector], vector
            if dim <= MAX_NARROW_DIM:
                # Short vectors take less space as scalar columns, both in transit and in the join.
                payload_exprs = [f"{vector}[{k}] AS {vector}_{k}" for k in range(dim)]
                vector_expr = f"array({', '.join(f'{vector}_{k}' for k in range(dim))}) AS {vector}"
            side_params = model.selectExpr(
                f"id AS {join_key}", vector, bias, *route_cols
            )
            cells = self.tiles.join(
                cells, side_params, join_key, [*payload_exprs, bias]
            )
            param_exprs += [vector_expr, bias]
        return with_score_and_cost(
            cells.selectExpr(*self.cells.columns, *param_exprs), dim
        )

    def cost(self, model: DataFrame) -> float:
        """Compute the total cost of ``model``."""
        return self.fitted(model).selectExpr("coalesce(sum(cost), 0D)").collect()[0][0]

    def gradients(self, model: DataFrame) -> DataFrame:
        """Compute the gradient sums of ``model`` required by the update rule."""
        dim = self.settings.dim
        needs_squares = needs_squared_gradients(self.settings)
        if dim > MAX_NARROW_DIM:
            return wide_gradient_sums(self.tiles, self.cells, model, dim, needs_squares)
        if isinstance(self.tiles, ColocatedTiles):
            return colocated_gradient_sums(
                self.tiles, self.fitted(model), dim, needs_squares
            )
        if self.tiles.merged_key:
            return streamed_gradient_sums(
                self.fitted(model), self.tiles.n_tiles, dim, needs_squares
            )
        return gradient_sums(self.fitted(model), dim, needs_squares)

    def stored_gradients(self, model: DataFrame) -> DataFrame:
        """Checkpoint the :meth:`gradients` of ``model`` for reuse across runs that start from it."""
        return self._checkpoint(self.gradients(model))

    def step[T](
        self,
        model: DataFrame,
        materialize: Callable[[DataFrame], T] | None = None,
        sums: DataFrame | None = None,
    ) -> tuple[T, float]:
        """Update ``model`` once. Return the materialized new model and the pre-update cost.

        The new model includes the ``STEP_METRICS`` columns. Pass ``sums`` to reuse precomputed
        :meth:`gradients` of ``model``.
        """
        metric_exprs = [f"coalesce({name}, 0) AS {name}" for name in STEP_METRICS]
        route_cols = self.tiles.carried_by(model)
        sums = self.gradients(model) if sums is None else sums
        updated_model = apply_gradients(
            model, sums, self.settings, metric_exprs, route_cols
        )
        materialized, metrics = run_with_metrics(
            updated_model, materialize or self._checkpoint, cost="sum(word_cost)"
        )
        return materialized, metrics["cost"]

    def fit(
        self,
        model: DataFrame,
        watch: Callable[[DataFrame], Any] | None = None,
        first_sums: DataFrame | None = None,
    ) -> TrainingRun:
        """Run all iterations from ``model``, calling ``watch`` with the model before each one.

        Pass ``first_sums`` to reuse the :meth:`stored_gradients` of ``model`` in the first iteration.
        """
        model, costs = self.routed(model), []
        for iteration in range(1, self.settings.iterations + 1):
            if watch:
                watch(self.unrouted(model))
            model, cost = self.step(model, sums=first_sums if iteration == 1 else None)
            costs.append(report_cost(iteration, cost))
        return TrainingRun(self.unrouted(model), costs)

    def _fitted_at_homes(self, model: DataFrame) -> DataFrame:
        dim = self.settings.dim
        route_cols = self.tiles.carried_by(model)
        component_exprs = (
            f"{name}[{k}] AS {name}_{k}" for name in VECTORS for k in range(dim)
        )
        flat_model = model.selectExpr("id", *component_exprs, *BIASES, *route_cols)
        word_cols, context_cols = (
            [f"{name}_{k}" for k in range(dim)] for name in VECTORS
        )
        cells = self.tiles.join_both(
            self.cells, flat_model, [*zip(word_cols, context_cols), BIASES]
        )
        vector_exprs = (
            f"array({', '.join(word_cols)}) AS w",
            f"array({', '.join(context_cols)}) AS wc",
        )
        return with_score_and_cost(
            cells.selectExpr(*self.cells.columns, *vector_exprs, *BIASES), dim
        )

    def _checkpoint(self, model: DataFrame) -> DataFrame:
        """Checkpoint a model so its next update avoids a shuffle, except in small runs."""
        if isinstance(self.tiles, ColocatedTiles):
            return checkpoint_preserving_partitioning(model, self.tiles.n_tiles)
        is_large = (
            self.tiles.n_tiles >= model.sparkSession.sparkContext.defaultParallelism
        )
        return checkpoint_iteration(model, self.tiles.n_tiles if is_large else None)


def train(
    cells: DataFrame, settings: Settings = DEFAULTS, start: DataFrame | None = None
) -> TrainingRun:
    """Fit vectors and biases to ``cells``, reporting the cost before each update.

    ``start`` is a valid model to warm-start from. By default, each id in ``cells`` is randomly
    initialized.
    """
    with Trainer(cells, settings) as trainer:
        return trainer.fit(
            init_model(trainer.ids(), settings) if start is None else start
        )
