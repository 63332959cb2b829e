"""Incremental model training on a stream of counts."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coembed.operators.adagrad import adagrad_step
from coembed.operators.entries import daily_cells, sum_cells
from coembed.settings import DEFAULTS, Settings
from coembed.sources.tables import CELLS_SCHEMA, MODEL_SCHEMA
from coembed.streaming.job import StreamJob

log = logging.getLogger(__name__)


class DailyTraining(StreamJob):
    """Updates a model once per calendar day of ``arrived_at``, using only that day's cells.

    Batch boundaries are arbitrary, but batches must be in arrival order. A day's counts are
    buffered until data for a later day arrives or :meth:`flush` is called. After each day, the
    model and the ``trained_through`` high-water mark are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        self._start, self.settings = start, settings

    @property
    def trained_through(self) -> str | None:
        """The last day that the model has learned from, as an ISO date."""
        return self.manifest.state.get("trained_through")

    def read(self) -> DataFrame:
        """Return the latest model, including its AdaGrad accumulators."""
        name = self.manifest.state.get("model")
        return self.manifest.read(MODEL_SCHEMA, name) if name else self._start

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch partitioned by day, then train on all pending days but the latest."""
        super().absorb(batch, batch_id)
        for day in sorted(self._waiting)[:-1]:
            self._learn(day)

    def flush(self) -> None:
        """Train on all pending days. Call only once the stream is stopped and the day has ended."""
        for day in sorted(self._waiting):
            self._learn(day)

    @property
    def _waiting(self) -> dict[str, list[str]]:
        """The names of the cell tables pending training, keyed by day."""
        return self.manifest.state.get("waiting", {})

    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        partitions = self.manifest.write_partitions(
            "arrivals", daily_cells(batch), "day"
        )
        if closed_days := [
            day for day in partitions if day <= (self.trained_through or "")
        ]:
            raise ValueError(
                f"counts arrived for {closed_days}, which the model has learned from"
            )
        updates = {
            day: [*self._waiting.get(day, []), name] for day, name in partitions.items()
        }
        return {"waiting": self._waiting | updates}

    def _learn(self, day: str) -> None:
        pending = dict(self._waiting)
        tables = pending.pop(day)
        cells = self.manifest.read(CELLS_SCHEMA, *tables)
        if len(tables) > 1:
            cells = sum_cells(cells)
        model_table = self.manifest.write(
            "model", adagrad_step(cells, self.read(), self.settings)
        )
        self.manifest.commit(model=model_table, trained_through=day, waiting=pending)
        log.info("learned from the counts of %s", day)
