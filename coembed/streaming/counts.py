"""Running totals of streamed counts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.operators.entries import IS_VALID_TRIPLE, weighted_cells
from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS, Settings
from coembed.sources.tables import CELLS_SCHEMA
from coembed.sources.triples import (
    QUARANTINE_SCHEMA,
    filter_invalid_lines,
    classify_lines,
    filter_valid_lines,
)
from coembed.sources.upserts import UpsertTable
from coembed.streaming.job import StreamJob


class TripleFileTotals(StreamJob):
    """Maintains cell totals and weights from a stream of text lines; see ``read_lines_stream``."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder)
        self.settings = settings
        self._cells = UpsertTable(
            self.manifest,
            "cells",
            f"{CELLS_SCHEMA}, n_lines bigint",
            keys=("i", "j"),
            merges={"x": "sum", "n_lines": "sum"},
        )
        self._quarantine = UpsertTable(
            self.manifest, "quarantine", QUARANTINE_SCHEMA, ["file_id"]
        )

    def read(self) -> DataFrame:
        """Return each cell's total ``x``, its ``n_lines``, and the weight ``f`` of that total."""
        return weighted_cells(self._cells.read(), self.settings).drop("neg_log_x")

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw lines with their source file and rejection reason."""
        return self._quarantine.read()

    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        lines = classify_lines(batch)
        agg_exprs = expr("sum(x) AS x"), expr("count(1) AS n_lines")
        cell_changes, quarantine_changes = run_concurrently(
            batch.sparkSession,
            lambda: self._cells.upsert(
                filter_valid_lines(lines).groupBy("i", "j").agg(*agg_exprs)
            ),
            lambda: self._quarantine.upsert(filter_invalid_lines(lines)),
        )
        return cell_changes | quarantine_changes


class DailyWordCounts(StreamJob):
    """Aggregates counts by word and event date from a stream of typed triples.

    The event date comes from ``counted_at``, falling back to ``arrived_at`` if null. Rows arriving
    more than ``late_after_hours`` after ``counted_at`` count as late but still update the totals.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 24):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self._days = UpsertTable(
            self.manifest,
            "days",
            "count_day date, i bigint, n_rows bigint, n_late bigint, x_sum double",
            keys=("count_day", "i"),
            merges={"n_rows": "sum", "n_late": "sum", "x_sum": "sum"},
        )

    def read(self) -> DataFrame:
        """Return ``n_rows``, ``n_late`` and ``x_sum`` for each ``count_day`` and word."""
        return self._days.read()

    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        is_late = f"arrived_at > counted_at + INTERVAL {self.late_after_hours} HOURS"
        return self._days.upsert(
            batch.filter(IS_VALID_TRIPLE)
            .groupBy(
                expr("to_date(coalesce(counted_at, arrived_at)) AS count_day"), "i"
            )
            .agg(
                expr("count(1) AS n_rows"),
                expr(f"count_if({is_late}) AS n_late"),
                expr("sum(x) AS x_sum"),
            )
        )
