"""Concurrent training experiments that share an initial model and cell partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS, UPDATE_RULES, Settings
from coembed.sources.tables import create_small_dataframe
from coembed.training.trainer import Trainer


def compare_update_rules(
    cells: DataFrame, init_model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cost for each update rule after 0 to ``settings.iterations`` updates.

    Non-finite costs are reported as null. ``diverged`` is true where the cost is null or exceeds
    the run's initial cost.
    """

    def record_costs(trainer: Trainer) -> list[tuple]:
        model, costs = init_model, []
        for _ in range(settings.iterations):
            model, cost = trainer.step(model, sums=None if costs else init_grads)
            costs.append(cost)
        costs.append(trainer.cost(model))
        return [
            (
                (trainer.settings.rule, n_updates, cost, cost > costs[0])
                if math.isfinite(cost)
                else (trainer.settings.rule, n_updates, None, True)
            )
            for n_updates, cost in enumerate(costs)
        ]

    spark = cells.sparkSession
    with Trainer(cells, settings) as shared:
        init_model = shared.routed(init_model)
        # All rules have the same initial gradients, so reuse the sums computed for the lagged rule.
        init_grads = shared.using(replace(settings, rule="lagged")).stored_gradients(
            init_model
        )
        runs = (
            partial(record_costs, shared.using(replace(settings, rule=rule)))
            for rule in UPDATE_RULES
        )
        rows = [row for run in run_concurrently(spark, *runs) for row in run]
    return create_small_dataframe(
        spark, rows, "rule string, n_updates int, cost double, diverged boolean"
    )


def search_settings(
    cells: DataFrame, init_model: DataFrame, trials: Sequence[Settings], is_holdout: str
) -> DataFrame:
    """Train one model per trial and compare validation RMSE on cells matching ``is_holdout``.

    The RMSE is unweighted because weights differ between trials, so weighted errors would not be
    comparable. ``best`` marks the first trial with the lowest RMSE.
    """

    def get_grad_key(trial: Settings) -> Settings:
        return replace(trial, eta=DEFAULTS.eta, iterations=1)

    def evaluate_trial(trial: Settings) -> float | None:
        model = (
            train.using(trial)
            .fit(init_model, first_sums=init_grads[get_grad_key(trial)])
            .model
        )
        return (
            holdout.using(trial)
            .fitted(model)
            .selectExpr("sqrt(avg(r * r))")
            .collect()[0][0]
        )

    spark = cells.sparkSession
    split_expr = (
        f"CASE WHEN NOT ({is_holdout}) THEN 0 WHEN {is_holdout} THEN 1 ELSE 2 END"
    )
    with Trainer(cells, trials[0], lot=split_expr) as shared:
        init_model, train, holdout = (
            shared.routed(init_model),
            shared.of_lots([0]),
            shared.of_lots([1]),
        )
        # Trials that differ only in learning rate or iteration count share their initial gradients.
        grad_keys = list(dict.fromkeys(map(get_grad_key, trials)))
        grad_jobs = (
            partial(train.using(key).stored_gradients, init_model) for key in grad_keys
        )
        init_grads = dict(zip(grad_keys, run_concurrently(spark, *grad_jobs)))
        errors = run_concurrently(
            spark, *(partial(evaluate_trial, trial) for trial in trials)
        )
    min_error = min((error for error in errors if error is not None), default=math.nan)
    best_idx = errors.index(min_error) if min_error in errors else None
    rows = [
        (
            idx + 1,
            float(t.eta),
            float(t.x_max),
            float(t.alpha),
            errors[idx],
            idx == best_idx,
        )
        for idx, t in enumerate(trials)
    ]
    schema = "trial int, eta double, x_max double, alpha double, heldout_rmse double, best boolean"
    return create_small_dataframe(spark, rows, schema)
