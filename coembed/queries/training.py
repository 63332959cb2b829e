"""End-to-end training runs. Each run logs its costs during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coembed.jobs import train as jobs
from coembed.operators.entries import as_triples, symmetrize_cells, sum_cells
from coembed.operators.objective import score_pairs
from coembed.operators.parameters import (
    PARAMETERS,
    explode_components,
    id_range,
    init_model,
    init_vector_expr,
    warm_start,
)
from coembed.plans.lineage import resolve_output_folder
from coembed.queries.inputs import WIDE_DIM, Inputs
from coembed.settings import DEFAULTS, Settings
from coembed.training import baseline, experiments, schedules
from coembed.training.fold_in import fold_in
from coembed.training.least_squares import Ridge, fit_least_squares
from coembed.training.restartable import train_restartable
from coembed.training.trainer import train

# Selects the 10% holdout set: cells where i + j is divisible by 10. This keeps (i, j) and (j, i),
# which have similar counts, in the same split to avoid leakage.
HELD_OUT = "(pmod(i, 10) + pmod(j, 10)) IN (0, 10)"

# A fit fails if it has not met its stopping criterion after this many passes.
MAX_PASSES = 60

TRIALS = (
    DEFAULTS,
    Settings(eta=0.01),
    Settings(eta=0.2),
    Settings(x_max=10.0),
    Settings(alpha=1.0),
)


def train_from_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the full vocabulary from uniform vectors; return initial and final values per word."""
    inputs = Inputs(spark, data_dir)
    settings = Settings(start="uniform")
    output = resolve_output_folder(spark, output, "run")
    run = jobs.train_from_table(inputs.triples(), inputs.ids(), output, settings)
    return run.beside_random_start(settings)


def train_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every id in 1..V, including retired ids, so that the result is a matrix without gaps.

    Both vectors of an id share one standard-normal initialization. Cells outside 1..V are ignored.
    """
    inputs = Inputs(spark, data_dir)
    settings = Settings(tied=True)
    initial_model = init_model(id_range(spark, inputs.vocab_size()), settings)
    return train(inputs.cells(), settings, initial_model).beside_random_start(settings)


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost before each of three full-batch iterations from standard-normal vectors."""
    return train(Inputs(spark, data_dir).cells()).cost_history()


def resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved model for three more iterations, and save and return the new state."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "run")
    return explode_components(
        jobs.resume_training(inputs.triples(), inputs.saved(), output).model
    )


def train_mirrored_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved model on symmetrized counts: each applies to both (i, j) and (j, i)."""
    inputs = Inputs(spark, data_dir)
    run = train(symmetrize_cells(inputs.triples()), start=inputs.model())
    jobs.save_run(run, resolve_output_folder(spark, output, "run"))
    return explode_components(run.model, PARAMETERS)


def train_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run six iterations, restarting from a checkpoint after the third; return the cost history."""
    inputs = Inputs(spark, data_dir)
    settings = Settings(iterations=6)
    output = resolve_output_folder(spark, output, "run")
    train_restartable(inputs.cells(), inputs.model(), output, settings, stop_after=3)
    return train_restartable(
        inputs.cells(), inputs.model(), output, settings
    ).cost_history()


def train_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved model with early stopping and return the cost history.

    Training stops once an iteration reduces the cost by 5% or less, or after 30 iterations.
    """
    inputs = Inputs(spark, data_dir)
    run, converged = schedules.train_until_converged(
        inputs.cells(), inputs.model(), Settings(iterations=30), min_gain=0.05
    )
    jobs.save_run(run, resolve_output_folder(spark, output, "run"))
    is_last = f"iteration = {len(run.costs)}"
    return run.cost_history().selectExpr("*", f"{converged} AND {is_last} AS converged")


def train_minibatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved model for two epochs of five random mini-batches each."""
    inputs = Inputs(spark, data_dir)
    settings = Settings(iterations=2)
    run = schedules.train_minibatch(inputs.cells(), inputs.model(), settings, batches=5)
    jobs.save_run(run, resolve_output_folder(spark, output, "run"))
    return run.model.select("id", *PARAMETERS)


def train_wide_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the wide vectors on the counts."""
    inputs = Inputs(spark, data_dir)
    initial_model = warm_start(inputs.wide_vectors(), WIDE_DIM)
    return explode_components(
        train(inputs.cells(), Settings(dim=WIDE_DIM), initial_model).model, PARAMETERS
    )


def train_item_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn part and supplier embeddings from the order quantities of each pair.

    Parts use the word side of the model and suppliers the context side. The sides share no
    parameters, so a part and a supplier with the same id do not collide.
    """
    lineitem_df = Inputs(spark, data_dir).table("lineitem")
    run = train(
        sum_cells(
            as_triples(lineitem_df.select("l_partkey", "l_suppkey", "l_quantity"))
        )
    )
    jobs.save_run(run, resolve_output_folder(spark, output, "run"))
    unpivot_expr = f"""stack(2,
        'part', id, word_cells, {init_vector_expr("w")}, w, b,
        'supplier', id, context_cells, {init_vector_expr("wc")}, wc, bc
    ) AS (side, id, n_cells, vec0, vec, bias)"""
    return run.model.selectExpr(unpivot_expr).filter("n_cells > 0")


def fold_in_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the words missing from the saved model for ten iterations; all others stay frozen."""
    inputs = Inputs(spark, data_dir)
    new_words_df = fold_in(
        inputs.triples(), inputs.model(), inputs.ids(), Settings(iterations=10)
    )
    return explode_components(new_words_df, PARAMETERS)


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias-only model in five sweeps, as a baseline for the vector models."""
    inputs = Inputs(spark, data_dir)
    return baseline.fit_bias_baseline(inputs.cells(), inputs.ids(), sweeps=5)


def compare_update_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare costs over three updates of the saved model under each rule, and flag divergence."""
    inputs = Inputs(spark, data_dir)
    return experiments.compare_update_rules(inputs.cells(), inputs.model())


def search_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five learning rate and weighting configurations by their RMSE on held-out cells."""
    inputs = Inputs(spark, data_dir)
    return experiments.search_settings(inputs.cells(), inputs.model(), TRIALS, HELD_OUT)


def learn_wide_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train 64-dimensional vectors from scratch until the cost is 10% of the constant model's."""
    inputs = Inputs(spark, data_dir)
    settings = Settings(dim=64, iterations=MAX_PASSES)
    run = fit_least_squares(
        inputs.cells(),
        inputs.ids(),
        settings,
        Ridge(strength=0.5, decay=0.7),
        good_enough=0.1,
    )
    jobs.save_run(run, resolve_output_folder(spark, output, "run"))
    return run.model.select("id", *PARAMETERS)


def predict_heldout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train to convergence on 90% of the cells, then predict the held-out cells' log counts."""
    inputs = Inputs(spark, data_dir)
    cells_df = inputs.cells()
    train_df = cells_df.filter(f"NOT {HELD_OUT}")
    settings = Settings(iterations=MAX_PASSES)
    run = fit_least_squares(train_df, inputs.ids(), settings, min_gain=0.03)
    return score_pairs(cells_df.filter(HELD_OUT), run.model)
