"""Queries that initialize, maintain and publish a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coembed.jobs import publish
from coembed.operators.parameters import (
    PARAMETERS,
    explode_components,
    init_matrices,
    init_model,
)
from coembed.plans.lineage import resolve_output_folder
from coembed.queries.counts import SHARDS
from coembed.queries.inputs import Inputs
from coembed.settings import Settings


def init_uniform_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each vocabulary id with uniform vectors, zero biases and unit accumulators."""
    return explode_components(
        init_model(Inputs(spark, data_dir).ids(), Settings(start="uniform"))
    )


def init_normal_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a model as two standard-normal matrices with 0-based rows, and zero biases."""
    return explode_components(
        init_matrices(Inputs(spark, data_dir).ids()), ["row_index", *PARAMETERS]
    )


def upsert_model_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved model with the vocabulary; each id is kept, added, reset or removed."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "merged-model")
    return publish.upsert_model_vocabulary(inputs.saved(), inputs.ids(), output)


def bucket_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved model as four shards of equal-width id ranges; return each id's shard."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "model-shards")
    sharded_df = publish.shard_model(
        inputs.saved(), inputs.vocab_size(), SHARDS, output
    )
    return sharded_df.select("id", "bucket")


def export_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each word's final embedding, as a table and as text."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "word-vectors")
    return publish.export_word_vectors(inputs.model(), inputs.vocabulary(), output)
