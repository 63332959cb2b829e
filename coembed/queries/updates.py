"""Queries that compute gradients and apply a single update to the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coembed.operators import adagrad, gradients
from coembed.operators.parameters import explode_components
from coembed.queries.inputs import Inputs
from coembed.settings import DEFAULTS, Settings

LAGGED = Settings(rule="lagged")


def cell_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's gradient steps for its two vectors and its biases, per component."""
    return gradients.cell_steps(Inputs(spark, data_dir).fitted(), DEFAULTS.eta)


def gradient_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gradient steps and their squares per id, separately as a word and as a context."""
    sums_df = gradients.gradient_sums(
        Inputs(spark, data_dir).fitted(), DEFAULTS.dim, squares=True
    )
    return gradients.step_sums(sums_df, DEFAULTS.eta)


def adagrad_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state after one update on all cells under the standard rule."""
    inputs = Inputs(spark, data_dir)
    return explode_components(adagrad.adagrad_step(inputs.cells(), inputs.model()))


def adagrad_step_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model state after one full-batch update with the lagged rule."""
    inputs = Inputs(spark, data_dir)
    return explode_components(
        adagrad.adagrad_step(inputs.cells(), inputs.model(), LAGGED)
    )


def apply_pair_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model state after one lagged update using the gradients of a custom loss."""
    inputs = Inputs(spark, data_dir)
    gradients_df = inputs.table("pair_gradients")
    return explode_components(
        adagrad.apply_pair_gradients(gradients_df, inputs.model(), LAGGED)
    )
