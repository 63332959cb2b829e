"""Similarity search, clustering and projection queries on trained vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coembed.functions import vectors
from coembed.operators import clustering, dense, projections, similarity
from coembed.operators.row_matrix import normalize_vectors
from coembed.queries.inputs import WIDE_DIM, Inputs
from coembed.settings import DEFAULTS

LIST_LENGTH = 10
ANALOGY_ANSWERS = 3
WORD_CLASSES = 50


def nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each query word by cosine similarity."""
    inputs = Inputs(spark, data_dir)
    vectors_df = inputs.wide_vectors()
    return similarity.find_nearest_words(
        vectors_df, inputs.asked_ids(), WIDE_DIM, LIST_LENGTH
    )


def word_analogies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answers to each analogy probe "a is to b as c is to what?"."""
    inputs = Inputs(spark, data_dir)
    probes_df = inputs.table("word_probes")
    return similarity.solve_word_analogies(
        inputs.wide_vectors(), probes_df, WIDE_DIM, ANALOGY_ANSWERS
    )


def top_unseen_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query word, find the ten highest-scoring contexts it never co-occurred with."""
    inputs = Inputs(spark, data_dir)
    query_ids_df = inputs.asked_ids()
    return dense.top_unseen_contexts(
        inputs.triples(), inputs.model(), query_ids_df, LIST_LENGTH
    )


def approx_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbors of every word."""
    return similarity.find_approx_nearest_words(
        Inputs(spark, data_dir).wide_vectors(), WIDE_DIM, LIST_LENGTH
    )


def approx_top_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top ten contexts by score for every word in the saved model."""
    return similarity.find_top_contexts(
        Inputs(spark, data_dir).model(), DEFAULTS.dim, LIST_LENGTH
    )


def cluster_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words into fifty clusters by running k-means on the normalized wide vectors."""
    normalized_df = normalize_vectors(Inputs(spark, data_dir).wide_vectors())
    return clustering.word_classes(normalized_df, WIDE_DIM, WORD_CLASSES)


def reduce_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the wide vectors to four dimensions with PCA, for plotting or model initialization."""
    vectors_df = Inputs(spark, data_dir).wide_vectors()
    return projections.principal_components(vectors_df, WIDE_DIM, DEFAULTS.dim)


def align_vector_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the wide vectors into the saved model's space and report each word's alignment error."""
    inputs = Inputs(spark, data_dir)
    target_df = inputs.model().selectExpr(
        "id", f"{vectors.elementwise('w', 'wc', '+')} AS vec"
    )
    return projections.align_vectors(
        inputs.wide_vectors(), WIDE_DIM, target_df, DEFAULTS.dim
    )
