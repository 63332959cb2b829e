"""Reliable checkpointing of intermediate results.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``, so results
that later stages depend on survive executor loss.
"""

from __future__ import annotations

import logging
import re
import tempfile
import threading
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coembed.functions.names import quoted_columns

log = logging.getLogger(__name__)

CHECKPOINT_OPTION = "spark.checkpoint.dir"
# Set this to true if a ``file:`` directory is a network mount available on every cluster node.
MOUNTED_OPTION = "spark.coembed.checkpointDirIsMounted"
# Matches master URLs whose executors run on the driver's host.
ONE_MACHINE = r"local|spark://(localhost|127\.)"
MAX_ESTIMATE_DIGITS = 800
ADAPTIVE_OPTION = "spark.sql.adaptive.enabled"
PARTITIONS_OPTION = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_planning_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. It must be configured except in local mode."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_OPTION, None) or active_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_OPTION} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="coembed-")
    is_mounted = spark.conf.get(MOUNTED_OPTION, None) == "true"
    if shared_dir.startswith("file:") and not (
        is_mounted or re.match(ONE_MACHINE, sc.master)
    ):
        raise ValueError(
            f"{shared_dir} is on one machine; name a shared one or set {MOUNTED_OPTION}"
        )
    if not active_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if set; otherwise log and return a new temporary path."""
    if not output:
        output = new_temp_folder(spark, purpose)
        log.warning(
            "no output was named, so it goes among the intermediate results: %s", output
        )
    return output


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and return it with its lineage truncated."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but have Spark delete this query's shuffle files afterwards.

    They would otherwise remain until garbage collection and accumulate across iterations.
    """
    return checkpoint(_plan_with_options(frame, {SHUFFLE_CLEANUP_OPTION: "true"}))


def save(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. ``path`` must not already exist."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*quoted_columns(frame))
    )


def run_with_metrics[T](
    frame: DataFrame, action: Callable[[DataFrame], T], **metric_exprs: str
) -> tuple[T, dict[str, Any]]:
    """Run ``action(frame)`` and collect sum or count metrics on ``frame`` in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    Every metric is 0 for empty input.
    """
    observation = Observation()
    metrics = [
        F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in metric_exprs.items()
    ]
    return action(frame.observe(observation, *metrics)), observation.get


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed_df, metrics = run_with_metrics(frame, checkpoint, n_rows="count(1)")
    return checkpointed_df, metrics["n_rows"]


def checkpoint_iteration(
    frame: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, for a DataFrame that is replaced on every iteration of a loop.

    A checkpoint retains the optimizer's size estimate, and each self-join multiplies the number of
    digits in that estimate until planning stalls. Every few iterations the data is therefore
    written as Parquet instead, which is slower but resets the estimate to the actual size.

    If ``n_partitions`` is set, shuffles use that many partitions and adaptive execution is disabled
    so the checkpoint retains its partitioning. The next iteration then joins it without a shuffle.
    """
    if n_partitions:
        frame = _plan_with_partitions(frame, n_partitions)
    if _has_bounded_size_estimate(frame):
        return checkpoint(frame)
    return save(frame, new_temp_folder(frame.sparkSession, "step"))


def checkpoint_preserving_partitioning(
    frame: DataFrame, n_partitions: int
) -> DataFrame:
    """Like :func:`checkpoint_iteration`, but preserve the partitioning on every iteration.

    A Parquet round trip would lose it, so every few iterations the data is cached instead, which
    also resets the size estimate to the actual size.
    """
    planned_df = _plan_with_partitions(frame, n_partitions)
    if _has_bounded_size_estimate(planned_df):
        return checkpoint(planned_df)
    cached_df = frame.persist()
    try:
        cached_df.write.format("noop").mode("append").save()
        return checkpoint(_plan_with_partitions(cached_df, n_partitions))
    finally:
        cached_df.unpersist()


def _has_bounded_size_estimate(frame: DataFrame) -> bool:
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes < 10**MAX_ESTIMATE_DIGITS


def _plan_with_partitions(frame: DataFrame, n_partitions: int) -> DataFrame:
    return _plan_with_options(
        frame, {ADAPTIVE_OPTION: "false", PARTITIONS_OPTION: str(n_partitions)}
    )


def _plan_with_options(frame: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Build the physical plan of ``frame`` under ``options``, then restore the session config."""
    conf = frame.sparkSession.conf
    with _planning_lock:
        original_options = {option: conf.get(option) for option in options}
        try:
            for option, value in options.items():
                conf.set(option, value)
            planned_df = frame.select("*")
            planned_df._jdf.queryExecution().executedPlan()
        finally:
            for option, value in original_options.items():
                conf.set(option, value)
    return planned_df
