"""Incremental loading of daily count deliveries into the stored training table."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from coembed.operators.entries import daily_cells, weighted_cells
from coembed.plans.lineage import new_temp_folder
from coembed.settings import DEFAULTS, Settings
from coembed.sources.manifest import Manifest
from coembed.sources.tables import CELLS_SCHEMA
from coembed.sources.upserts import UpsertTable

log = logging.getLogger(__name__)


class IncrementalCounts:
    """Cell totals stored in ``folder``, with a record of the days already merged.

    A delivery is all triples whose ``arrived_at`` falls on one calendar day; pass only complete
    days. Its cells and its date are committed atomically, so it is counted exactly once, even if
    the job is interrupted or the day is resubmitted.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.settings = settings
        self._manifest = Manifest(spark, folder)
        self._cells = UpsertTable(
            self._manifest,
            "cells",
            f"{CELLS_SCHEMA}, n_deliveries bigint, first_day date, last_day date",
            keys=("i", "j"),
            merges={
                "x": "sum",
                "n_deliveries": "sum",
                "first_day": "min",
                "last_day": "max",
            },
        )

    @property
    def merged_days(self) -> list[str]:
        """The days merged so far, as ISO dates."""
        return self._manifest.state.get("days", [])

    def pending(self, triples: DataFrame) -> DataFrame:
        """Filter out already merged days, using range predicates that allow data skipping."""
        merged_dates = set(map(date.fromisoformat, self.merged_days))
        next_dates = {day + timedelta(days=1) for day in merged_dates}
        for start, end in zip(
            sorted(merged_dates - next_dates), sorted(next_dates - merged_dates)
        ):
            triples = triples.filter(f"arrived_at < '{start}' OR arrived_at >= '{end}'")
        return triples.filter("arrived_at IS NOT NULL")

    def merge(self, triples: DataFrame, at_most: int | None = None) -> list[str]:
        """Upsert the pending deliveries, oldest first, and return their dates."""
        spark = self._manifest.spark
        # Partition all pending days in one pass to avoid scanning the triples once per day.
        pending_cells = daily_cells(self.pending(triples))
        staging = Manifest(spark, new_temp_folder(spark, "deliveries"))
        deliveries = list(
            staging.write_partitions("cells", pending_cells, "day").items()
        )[:at_most]
        for day, partition_name in deliveries:
            delivery = staging.read(CELLS_SCHEMA, partition_name).selectExpr(
                "*",
                "1L AS n_deliveries",
                f"DATE'{day}' AS first_day",
                f"DATE'{day}' AS last_day",
            )
            self._manifest.commit(
                **self._cells.upsert(delivery), days=[*self.merged_days, day]
            )
            log.info("merged the delivery of %s", day)
        return [day for day, _ in deliveries]

    def read(self) -> DataFrame:
        """Return each cell's total count, its weight ``f``, and its delivery statistics."""
        return weighted_cells(self._cells.read(), self.settings).select(
            "i", "j", "x", "f", "n_deliveries", "first_day", "last_day"
        )
