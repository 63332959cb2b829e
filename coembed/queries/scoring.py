"""Queries that score pairs with the saved model and evaluate its fit to the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.operators import dense, diagnostics, objective
from coembed.queries.inputs import Inputs

WORST_CELLS = 100
COUNT_BANDS = (0, 1, 10, 100, 1000)


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted log count and number of distinct requests for each requested pair."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs.table("pair_requests")
    pairs_df = requests_df.groupBy("i", "j").agg(
        expr("count(DISTINCT request_id) AS n_requests")
    )
    return objective.score_pairs(pairs_df, inputs.model())


def pair_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's score, residual, weighted residual and cost."""
    return (
        Inputs(spark, data_dir)
        .fitted()
        .select("i", "j", "x", "score", "r", "g", "cost")
    )


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cost over all cells and count the cells that cannot be scored."""
    inputs = Inputs(spark, data_dir)
    return objective.compute_total_cost(inputs.cells(), inputs.model())


def estimate_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total cost from a sample of the cells."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.estimate_total_cost(inputs.cells(), inputs.model())


def cost_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total cost, weighted mean residual and highest-cost context."""
    return diagnostics.cost_by_word(Inputs(spark, data_dir).fitted())


def evaluate_context_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's ranking of each word's contexts with a frequency baseline."""
    return diagnostics.context_ranking(Inputs(spark, data_dir).fitted())


def worst_fit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-cost cells, joined to their vocabulary words."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.worst_fit_cells(
        inputs.fitted(), inputs.vocabulary(), WORST_CELLS
    )


def fit_by_count_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residuals and cost by count band, to compare rare and frequent pairs."""
    return diagnostics.fit_by_count_band(Inputs(spark, data_dir).fitted(), COUNT_BANDS)


def residual_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense rows of the product and residual matrices for the query words."""
    inputs = Inputs(spark, data_dir)
    return dense.residual_rows(inputs.triples(), inputs.model(), inputs.asked_ids())


def dense_residual_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residuals of all word-context pairs and sum them per word."""
    inputs = Inputs(spark, data_dir)
    return dense.residual_row_sums(inputs.cells(), inputs.model())
