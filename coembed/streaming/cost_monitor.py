"""Monitor the cost of a frozen model on a stream of counts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.operators.entries import daily_cells, weighted_cells
from coembed.operators.objective import score_pairs, with_cost
from coembed.plans.lineage import checkpoint
from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS, Settings
from coembed.sources.tables import CELLS_SCHEMA
from coembed.sources.upserts import UpsertTable
from coembed.streaming.job import StreamJob


class CostMonitor(StreamJob):
    """Reports the cost of the cumulative counts as of each arrival day.

    The cost is updated incrementally: for each cell in a batch, the cost of its new total is added
    and the cost of its previous total is subtracted. Batch boundaries are arbitrary, but batches
    must be ordered by ``arrived_at``; a batch with data before a cell's latest stored day fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        self.model, self.settings = model, settings
        self._cells = UpsertTable(
            self.manifest,
            "cells",
            f"{CELLS_SCHEMA}, day date",
            keys=("i", "j"),
            merges={"x": "sum", "day": "max"},
        )
        self._days = UpsertTable(
            self.manifest,
            "days",
            "day date, n_new_cells bigint, cost_change double",
            keys=["day"],
            merges={"n_new_cells": "sum", "cost_change": "sum"},
        )

    def read(self) -> DataFrame:
        """Return the cumulative and new cell counts and cumulative cost per ``arrival_day``."""
        return self._days.read().selectExpr(
            "day AS arrival_day",
            "sum(n_new_cells) OVER (ORDER BY day) AS n_cells",
            "n_new_cells",
            "sum(cost_change) OVER (ORDER BY day) AS cost",
        )

    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        totals = checkpoint(self._running_totals(checkpoint(daily_cells(batch))))
        cell_deltas = totals.filter("is_latest").selectExpr(
            "i", "j", "added AS x", "day"
        )
        cell_changes, day_changes = run_concurrently(
            batch.sparkSession,
            lambda: self._cells.upsert(cell_deltas),
            lambda: self._days.upsert(self._daily_changes(totals)),
        )
        return cell_changes | day_changes

    def _running_totals(self, batch_cells: DataFrame) -> DataFrame:
        """Compute the running ``total``, ``previous`` total and batch delta per cell and day."""
        stored = self._cells.read(only=batch_cells).selectExpr("*", "true AS is_stored")
        cell_window = "PARTITION BY i, j ORDER BY day, is_stored DESC"
        order_error = "raise_error('batches must come in order of arrived_at')"
        running_window = f"OVER ({cell_window} ROWS UNBOUNDED PRECEDING)"
        return (
            batch_cells.selectExpr("*", "false AS is_stored")
            .unionByName(stored)
            .selectExpr(
                "*",
                f"sum(x) {running_window} AS total",
                f"sum(IF(is_stored, NULL, x)) {running_window} AS added",
                f"lead(is_stored) OVER ({cell_window}) IS NULL AS is_latest",
            )
            .selectExpr("*", f"lag(total) OVER ({cell_window}) AS previous")
            .filter(
                f"IF(is_stored AND previous IS NOT NULL, {order_error}, NOT is_stored)"
            )
            .select("i", "j", "day", "total", "previous", "added", "is_latest")
        )

    def _daily_changes(self, totals: DataFrame) -> DataFrame:
        """Compute the number of new cells and the cost delta for each day in a batch."""
        signed_totals = (
            score_pairs(totals, self.model, self.settings.dim)
            .selectExpr("day", "score", "stack(2, 1, total, -1, previous) AS (sign, x)")
            .filter("x IS NOT NULL")
        )
        return (
            with_cost(weighted_cells(signed_totals, self.settings))
            .groupBy("day")
            .agg(
                expr("sum(sign) AS n_new_cells"),
                expr("sum(sign * cost) AS cost_change"),
            )
        )
