"""Linear algebra queries on the stored sparse matrices and vector tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from coembed.functions.scalars import is_finite
from coembed.operators import dense, matrix, row_matrix
from coembed.operators.entries import filter_cells_by_ids, weighted_cells
from coembed.operators.spectrum import leading_singular_values
from coembed.plans import ordering
from coembed.queries.inputs import WIDE_DIM, Inputs
from coembed.settings import DEFAULTS
from coembed.sources.tables import create_small_dataframe

SPARSE_TABLES = ("left_cells", "right_cells", "factor_cells")
# The number of columns of the matrix in factor_cells.
FACTOR_COLUMNS = 16


def entries_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the left table's raw entries to a cleaned sparse matrix with one row per cell."""
    return Inputs(spark, data_dir).matrix("left_cells")


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows, columns and stored values of each stored matrix."""
    inputs = Inputs(spark, data_dir)
    shapes = {name: matrix.matrix_shape(inputs.matrix(name)) for name in SPARSE_TABLES}
    shapes["word_vectors"] = row_matrix.compute_matrix_shape(
        inputs.table("word_vectors")
    )
    labeled_dfs = (
        shape_df.selectExpr(f"'{name}' AS table_name", "*")
        for name, shape_df in shapes.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the left matrix."""
    return matrix.matrix_transpose(Inputs(spark, data_dir).matrix("left_cells"))


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the left and right matrices."""
    inputs = Inputs(spark, data_dir)
    return matrix.matrix_add(inputs.table("left_cells"), inputs.table("right_cells"))


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise product of the left and right matrices."""
    inputs = Inputs(spark, data_dir)
    return matrix.matrix_elementwise(
        inputs.matrix("left_cells"), inputs.matrix("right_cells")
    )


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of the left and right matrices."""
    inputs = Inputs(spark, data_dir)
    return matrix.matrix_multiply(
        inputs.matrix("left_cells"), inputs.matrix("right_cells")
    )


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word vector's length and a consecutive 0-based row index, assigned in id order."""
    vectors_df = Inputs(spark, data_dir).table("word_vectors")
    indexed_df = ordering.index_rows(
        vectors_df.selectExpr("id", "array_size(vec) AS n_components"), ["id"]
    )
    return indexed_df.select("id", "row_index", "n_components")


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the word vectors into matrix cells, keeping only finite elements."""
    return matrix.rows_to_cells(Inputs(spark, data_dir).table("word_vectors"))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the narrow word feature matrix to one dense vector per word."""
    return matrix.cells_to_rows(
        Inputs(spark, data_dir).table("factor_cells"), FACTOR_COLUMNS
    )


def broadcast_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the finite context biases as one matrix row per query word."""
    inputs = Inputs(spark, data_dir)
    biases_df = (
        inputs.saved().filter(is_finite("bc")).selectExpr("id AS j", "bc AS val")
    )
    return dense.broadcast_vector(biases_df, inputs.asked_ids())


def vector_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the element-wise product and sum of each saved id's two vectors, or an error status."""
    return row_matrix.vector_elementwise(Inputs(spark, data_dir).saved(), "w", "wc")


def context_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean of the wide vectors of each word's contexts, one row per component."""
    inputs = Inputs(spark, data_dir)
    return row_matrix.compute_context_means(
        weighted_cells(inputs.cells()), inputs.wide_vectors(), WIDE_DIM
    )


def vector_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram and covariance matrices of the wide vectors to reveal redundant components."""
    gram_df = row_matrix.compute_gram_matrix(
        Inputs(spark, data_dir).wide_vectors(), WIDE_DIM
    )
    return gram_df.select("k1", "k2", "gram", "covariance")


def log_count_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-count matrix's top four singular values and its squared Frobenius norm."""
    inputs = Inputs(spark, data_dir)
    log_counts_df = filter_cells_by_ids(inputs.cells(), inputs.ids()).selectExpr(
        "i", "j", "ln(x) AS val"
    )
    singular_values, total_squares = leading_singular_values(
        log_counts_df, DEFAULTS.dim, seed=DEFAULTS.seed
    )
    rows = [
        (rank, value, total_squares)
        for rank, value in enumerate(singular_values, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "place int, singular_value double, total_squares double"
    )
