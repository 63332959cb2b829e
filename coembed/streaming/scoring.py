"""Score a stream of word pair requests."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from coembed.operators.objective import with_parameters, with_score
from coembed.plans.lineage import checkpoint, run_with_metrics
from coembed.settings import DEFAULTS
from coembed.sources.upserts import UpsertTable
from coembed.streaming.job import StreamJob

STATUS_EXPR = """CASE
    WHEN i IS NULL OR j IS NULL THEN 'null_id'
    WHEN score IS NULL THEN 'unknown_id'
    ELSE 'scored' END"""


class PairScorer(StreamJob):
    """Stores one result per ``request_id``, even with duplicate or late deliveries."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrame,
        dim: int = DEFAULTS.dim,
    ):
        super().__init__(spark, folder)
        self.model, self.dim = model, dim
        self._answers = UpsertTable(
            self.manifest,
            "answers",
            "request_id bigint, i bigint, j bigint, status string, score double",
            keys=["request_id"],
        )

    def read(self) -> DataFrame:
        """Return each request's ``status`` and, when the status is ``scored``, its ``score``."""
        return self._answers.read()

    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        requests, bounds = run_with_metrics(
            batch.select("request_id", "i", "j").dropDuplicates(["request_id"]),
            checkpoint,
            first="min(request_id)",
            last="max(request_id)",
        )
        # Results are stored sorted by request_id, so the range filter skips most older data.
        existing = self.read().filter(
            f"request_id BETWEEN {bounds['first']} AND {bounds['last']}"
        )
        pending = requests.join(
            existing.select("request_id"), "request_id", "left_anti"
        )
        scored = with_score(
            with_parameters(pending, self.model, "left", repeats=True), self.dim
        )
        results = scored.selectExpr(
            *pending.columns, f"{STATUS_EXPR} AS status", "score"
        )
        return self._answers.upsert(results)
