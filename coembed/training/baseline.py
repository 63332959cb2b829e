"""A bias-only baseline model with two biases per ID that capture word frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.operators.entries import filter_cells_by_ids
from coembed.plans.lineage import checkpoint
from coembed.settings import DEFAULTS, Settings
from coembed.training.trainer import Trainer


def fit_bias_baseline(
    cells: DataFrame, ids: DataFrame, sweeps: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit only ``b`` and ``bc`` for ``ids``, returning them with the residual ``word_cost``.

    Uses alternating least squares with biases initialized to 0. Each sweep solves for the word
    biases with the context biases fixed, then vice versa, so the cost never increases. A bias
    without cells stays 0.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    with Trainer(filter_cells_by_ids(cells, ids), settings) as trainer:
        tiles = trainer.tiles
        with_bc = tiles.cells.selectExpr("*", "0D AS bc")
        for sweep in range(1, sweeps + 1):
            b = _solve_bias(with_bc, "i", "b", given="bc")
            with_b = tiles.join(
                tiles.cells, checkpoint(b) if sweep == sweeps else b, "i"
            )
            bc = checkpoint(_solve_bias(with_b, "j", "bc", given="b"))
            with_bc = tiles.join(tiles.cells, bc, "j")
        words = (
            tiles.join(with_b, bc, "j")
            .groupBy(expr("i AS id"))
            .agg(
                expr("first(b) AS b"),
                expr("sum(0.5D * f * pow(b + bc + neg_log_x, 2)) AS word_cost"),
            )
        )
        fitted = ids.join(words, "id", "left").join(
            bc.selectExpr("j AS id", "bc"), "id", "left"
        )
        return checkpoint(fitted.select("id", "b", "bc", "word_cost").fillna(0.0))


def _solve_bias(cells: DataFrame, key: str, alias: str, given: str) -> DataFrame:
    return cells.groupBy(key).agg(
        expr(f"sum(f * (-neg_log_x - {given})) / sum(f) AS {alias}")
    )
