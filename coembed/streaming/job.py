"""Base class for streaming jobs that apply each micro-batch to stored state exactly once.

State is kept in tables rather than in Spark's state store. It must be readable by other jobs,
and it cannot expire because arbitrarily late data must still be processed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coembed.sources.manifest import Manifest


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in the same directory.

    After a failure, Spark replays the last batch with the same batch ID. The ID is committed
    atomically with the batch's changes, so batches that were already committed are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = Manifest(spark, folder)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``writeStream.trigger``."""
        writer = stream.writeStream.foreachBatch(self.absorb)
        writer = writer.option(
            "checkpointLocation", self.manifest.folder.path("_offsets")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data currently available in ``stream``, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        return self

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if already committed."""
        if batch_id > self.manifest.state.get("batch", -1):
            self.manifest.commit(**self._write_changes(batch), batch=batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's latest committed result."""

    @abstractmethod
    def _write_changes(self, batch: DataFrame) -> dict[str, Any]:
        """Write a batch's output tables and return the state changes to commit."""
