"""Alternative training schedules: early stopping on convergence and random mini-batches."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

from coembed.functions import draws
from coembed.settings import Settings
from coembed.training.trainer import Trainer, TrainingRun, report_cost

# Each batch is built from this many buckets, so every epoch splits the cells differently.
# Spark only prunes cached blocks for IN lists of up to ten values.
BUCKETS_PER_BATCH = 10


def train_until_converged(
    cells: DataFrame, initial_model: DataFrame, settings: Settings, min_gain: float
) -> tuple[TrainingRun, bool]:
    """Train until the relative cost reduction of an update is at most ``min_gain``.

    Runs at most ``settings.iterations`` iterations. The last one only evaluates the cost, so the
    returned model matches the last reported cost. Also returns whether the run converged.
    """
    with Trainer(cells, settings) as trainer:
        model, costs = trainer.routed(initial_model), []
        while True:
            is_last = len(costs) + 1 == settings.iterations
            updated_model, cost = (
                (model, trainer.cost(model)) if is_last else trainer.step(model)
            )
            converged = bool(costs) and cost >= (1 - min_gain) * costs[-1]
            costs.append(report_cost(len(costs) + 1, cost))
            if converged or is_last:
                return TrainingRun(trainer.unrouted(model), costs), converged
            model = updated_model


def train_minibatch(
    cells: DataFrame, initial_model: DataFrame, settings: Settings, batches: int
) -> TrainingRun:
    """Train for ``settings.iterations`` epochs, with one update per random mini-batch of cells.

    Cells are assigned to random buckets once, and each epoch regroups the buckets into batches.
    The reported costs are computed over all cells after each epoch.
    """
    bucket_expr = cell_bucket_expr(settings.seed, batches)
    with Trainer(cells, settings, lot=bucket_expr, batches=batches) as trainer:
        model, costs = trainer.routed(initial_model), []
        for epoch in range(1, settings.iterations + 1):
            for buckets in assign_buckets_to_batches(settings.seed, epoch, batches):
                model, _ = trainer.of_lots(buckets).step(model)
            costs.append(report_cost(epoch, trainer.cost(model)))
        return TrainingRun(trainer.unrouted(model), costs)


def cell_bucket_expr(seed: int, batches: int) -> str:
    """Return the SQL expression that assigns the cell ``(i, j)`` to a bucket."""
    return draws.slot(f"lots of seed {seed}", batches * BUCKETS_PER_BATCH, "i", "j")


def assign_buckets_to_batches(seed: int, epoch: int, batches: int) -> list[list[int]]:
    """Return the bucket ids of each batch for the given epoch."""
    buckets = list(range(batches * BUCKETS_PER_BATCH))
    random.Random(f"pass {epoch} of seed {seed}").shuffle(buckets)
    return [buckets[batch::batches] for batch in range(batches)]
