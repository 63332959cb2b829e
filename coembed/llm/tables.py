"""Readers for corpus tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coembed.sources.folders import Folder

# Text processing is CPU-intensive. A table below this size per core may be a single row group,
# which would leave all but one core idle, and is cheap to repartition.
SMALL_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use every core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, data_dir).size("documents.parquet")
        < n_cores * SMALL_BYTES_PER_CORE
    ):
        return docs.repartition(n_cores)
    return docs
