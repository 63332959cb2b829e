"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

CELLS_SCHEMA = "i bigint, j bigint, x double"
MODEL_SCHEMA = (
    "id bigint, w array<double>, wc array<double>, b double, bc double,"
    " w_acc array<double>, wc_acc array<double>, b_acc double, bc_acc double"
)

SCHEMAS = {
    "cooccurrences": f"{CELLS_SCHEMA}, counted_at timestamp_ntz, arrived_at timestamp_ntz",
    "triple_lines": "file_id bigint, line_no bigint, raw_line string",
    "vocabulary": "word_id bigint, word string",
    "model_state": MODEL_SCHEMA,
    "word_vectors": "id bigint, vec array<float>",
    "word_probes": "probe_id bigint, a_id bigint, b_id bigint, c_id bigint",
    "pair_requests": "request_id bigint, i bigint, j bigint, requested_at timestamp_ntz",
    "pair_gradients": "i bigint, j bigint, g float",
    "left_cells": "i bigint, j bigint, val double",
    "right_cells": "i bigint, j bigint, val double",
    "factor_cells": "i bigint, j bigint, val double",
    "lineitem": "l_partkey bigint, l_suppkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path``, oldest first, using the schema of table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader.

    ``maxFileAge`` is raised because Spark skips files over a week old by default.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Convert Python tuples to an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
