"""Builds a Spark session tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    # Clean up each iteration's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations generate identical code. These two options let them reuse the JIT-compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loops build and run many short plans. These two options avoid capturing a stack trace per
    # expression and rendering a verbose plan description after every stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(
    name: str = "coembed", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and all other settings to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_OPTIONS | dict(options or {})
    )
    return builder.getOrCreate()
