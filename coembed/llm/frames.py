"""Helpers for applying vectorized kernels to text columns and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coembed.functions.names import quote_identifier
from coembed.plans.lineage import new_temp_folder, save
from coembed.plans.lookup import salted_join
from coembed.plans.skew import HotKeys

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Columns]

# Bytes of text per kernel call. A kernel's intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20
# Identifies a document across shuffles. Rows share a key only if both id and text are equal.
ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash bigint, text_hash bigint"
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(
        coalesce(col(quote_identifier(name)).cast("string"), lit(""))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and sanitized ``text`` of each document."""
    return docs.select(*_row_key_columns(), sanitize_text()).toDF(*ROW_KEY, "text")


def row_keys(chunk: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the ``ROW_KEY`` columns for the given rows of a chunk."""
    return {name: chunk[name].take(row_indices) for name in ROW_KEY}


def passthrough_columns(frame: DataFrame, output_columns: Iterable[str]) -> list[str]:
    """Return the quoted names of the input columns not replaced by an output column."""
    excluded = {name.lower() for name in output_columns}
    return [
        quote_identifier(name) for name in frame.columns if name.lower() not in excluded
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def annotate(
    docs: DataFrame, kernel: Kernel, schema: str, side_input: DataFrame | None = None
) -> DataFrame:
    """Add the columns computed by ``kernel``, which maps chunks with a ``text`` column row for row.

    The other columns of ``docs`` stay in the JVM. ``side_input`` must have at most one row per
    ``ROW_KEY``. Its ``found`` column is left-joined and also passed to the kernel, so it is null
    for unmatched documents.
    """
    output_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_type)
    passthrough = passthrough_columns(docs, output_type.names)
    inputs = [sanitize_text().alias("text")]
    if side_input is not None:
        *join_keys, found_name = temp_names = [
            temp_column_name() for _ in range(len(ROW_KEY) + 1)
        ]
        join_condition = [
            doc_key == col(key) for doc_key, key in zip(_row_key_columns(), join_keys)
        ]
        docs = docs.join(
            side_input.select(*ROW_KEY, "found").toDF(*temp_names),
            join_condition,
            "left",
        )
        inputs.append(col(found_name).alias("found"))

    @arrow_udf(output_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield to_batch(kernel(chunk), arrow_schema).to_struct_array()

    # The generator blocks predicate pushdown, so the kernel runs once however its output is used.
    return docs.select(*passthrough, inline(array(compute(struct(*inputs)))))


def map_partitions(
    frame: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches and cast the output to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_batch(columns, arrow_schema) for columns in partition_fn(batches))

    return frame.mapInArrow(run, schema)


def map_texts(frame: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each chunk of ``frame``. The ``text`` column must not contain nulls."""
    return map_partitions(
        frame, lambda batches: map(kernel, iter_chunks(batches)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``n_bytes`` of text. A longer text gets its own chunk."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = n_bytes + (cumulative_bytes[start - 1] if start else 0)
            end = max(
                start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
            )
            yield batch[start:end]
            start = end


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""

    def cast_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.record_batch([cast_column(field) for field in schema], schema=schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each action's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_OPTION)
    spark.conf.set(SHUFFLE_CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_OPTION, previous_value)


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so that it survives executor loss."""
    with releasing_shuffles(frame.sparkSession):
        return save(frame, new_temp_folder(frame.sparkSession, purpose))


def look_up(
    frame: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a corpus-scale lookup table with one row per ``key``, salting hot keys."""
    return salted_join(frame, lookup_df, key, how, HotKeys.find(frame, [key]))


def _row_key_columns() -> list[Column]:
    return [xxhash64("doc_id"), xxhash64(sanitize_text())]
