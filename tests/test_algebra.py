"""Tests for matrix algebra and id ranges on synthetic inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql.functions import spark_partition_id

from coembed.operators import audits, dense, id_ranges, matrix, row_matrix
from coembed.operators.parameters import id_range, init_model
from coembed.plans.blocks import split_into_blocks
from coembed.plans.limits import BLOCK_ROWS
from coembed.sources.tables import CELLS_SCHEMA, create_small_dataframe
from tests.datasets import INT64_MAX
from tests.support import collect_sorted_rows

MATRIX_SCHEMA = "i bigint, j bigint, val double"
ROWS = "id bigint, vec array<double>"

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
raw_entries = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-3, 3).map(float)),
    max_size=30,
)


def to_dense_array(cells):
    array = np.zeros((5, 5))
    for i, j, value in cells:
        array[i, j] += value
    return array


@few_examples
@given(raw_entries, raw_entries)
def test_sparse_algebra_matches_dense_algebra(spark, left, right):
    a, b = (
        matrix.entries_to_matrix(create_small_dataframe(spark, rows, MATRIX_SCHEMA))
        for rows in (left, right)
    )
    x, y = to_dense_array(left), to_dense_array(right)
    for result, expected in [
        (matrix.matrix_multiply(a, matrix.matrix_transpose(b)), x @ y.T),
        (matrix.matrix_elementwise(a, b), x * y),
        (matrix.matrix_elementwise(a, b, op="sum"), x + y),
    ]:
        assert_allclose(to_dense_array(result.collect()), expected)


@pytest.mark.usefixtures("either_plan")
def test_multiplies_matrix_by_itself(spark):
    cells = [(i, j, float(i - 2 * j)) for i in range(5) for j in range(5)]
    matrix_df = create_small_dataframe(spark, cells, MATRIX_SCHEMA)
    product = matrix.matrix_multiply(matrix_df, matrix_df).collect()
    assert len(product) == 25
    assert_allclose(
        to_dense_array(product), to_dense_array(cells) @ to_dense_array(cells)
    )


@pytest.mark.parametrize(("n_keys", "per_key"), [(1, 200), (100, 20)])
def test_large_product_is_partitioned_into_small_blocks(
    spark, options, n_keys, per_key
):
    options({BLOCK_ROWS.option: 20})
    df = spark.range(n_keys * per_key)
    join_inputs = (
        df.selectExpr(f"id % {n_keys} AS k", f"id AS {name}") for name in "ij"
    )
    left, right = split_into_blocks(*join_inputs, "k", "i", "j")
    pairs = left.join(right.hint("merge"), ["k", "block"])
    assert collect_sorted_rows(
        pairs.selectExpr("count(1)", "count(DISTINCT i, j)")
    ) == [(40_000, 40_000)]
    assert (
        max(row["count"] for row in pairs.groupBy("k", "block").count().collect())
        < 3 * 20 * 20
    )
    partition_counts = pairs.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_counts) < 40_000 / 8


@pytest.mark.parametrize("width", [3, 40])
def test_rows_to_cells_round_trip(spark, width):
    values = np.random.default_rng(4).integers(0, 4, (6, width)).astype(float)
    rows = list(enumerate(values.tolist()))
    cells = matrix.rows_to_cells(create_small_dataframe(spark, rows, ROWS)).filter(
        "val != 0"
    )
    assert collect_sorted_rows(matrix.cells_to_rows(cells, width)) == rows


def test_covariance_is_numerically_stable_with_large_mean(spark):
    values = (
        np.random.default_rng(5).normal(size=(25_000, 3)).cumsum(axis=0) / 100 + 1e7
    )
    vectors = create_small_dataframe(
        spark, list(enumerate(values.tolist())), ROWS
    ).coalesce(2)
    moments = row_matrix.collect_moments(vectors, 3)
    assert moments.n == len(values)
    assert_allclose(moments.mean, values.mean(axis=0), rtol=1e-12)
    assert_allclose(moments.covariance, np.cov(values.T, bias=True), atol=1e-6)


def test_context_means_when_dim_is_not_a_multiple_of_chunk_size(spark):
    vectors = create_small_dataframe(
        spark, [(1, [1.0] * 20), (2, list(map(float, range(20))))], ROWS
    )
    weighted = create_small_dataframe(
        spark, [(5, 1, 0.75), (5, 2, 0.25)], "i bigint, j bigint, f double"
    )
    means = collect_sorted_rows(row_matrix.compute_context_means(weighted, vectors, 20))
    assert means == [(5, k, 0.75 + 0.25 * k, 2) for k in range(20)]


@pytest.mark.usefixtures("either_plan")
def test_residual_rows_are_complete_across_bands(spark):
    n = dense.BAND_ROWS + 44
    counts = create_small_dataframe(
        spark, [(i, i % 7 + 1, 2.0) for i in range(1, n + 1)], CELLS_SCHEMA
    )
    residuals = dense.residual_rows(
        counts, init_model(id_range(spark, n)), id_range(spark, n + 5)
    )
    agg_exprs = [
        "count(1)",
        "count(DISTINCT i, j)",
        "every(has_cell = (j = i % 7 + 1))",
    ]
    assert collect_sorted_rows(residuals.selectExpr(*agg_exprs)) == [
        (n * n, n * n, True)
    ]


@pytest.mark.parametrize(
    ("vocab_size", "expected"),
    [
        (10, {0: None, 1: 0, 3: 0, 4: 1, 5: 1, 6: 2, 8: 2, 9: 3, 10: 3, 11: None}),
        (32_000, {8_000: 0, 8_001: 1, 24_000: 2, 24_001: 3}),
        (INT64_MAX, {-INT64_MAX - 1: None, 2**62: 1, 2**62 + 1: 2, INT64_MAX: 3}),
    ],
)
def test_range_buckets_are_exact(spark, vocab_size, expected):
    ids = create_small_dataframe(spark, [(key,) for key in expected], "id bigint")
    assert dict(id_ranges.bucket_ids(ids, vocab_size, 4).collect()) == expected


def test_finds_id_gaps_in_large_sparse_range(spark):
    ids = [2, 3, 3, 65_535, 65_536, 65_538, 2**40, 2**40 + 1, 2**62, -5, None]
    gaps = audits.id_gaps(
        create_small_dataframe(spark, [(n,) for n in ids], "id bigint"), INT64_MAX
    )
    gap_ranges = [
        (1, 1),
        (4, 65_534),
        (65_537, 65_537),
        (65_539, 2**40 - 1),
        (2**40 + 2, 2**62 - 1),
    ]
    assert collect_sorted_rows(gaps) == [
        (a, b, b - a + 1) for a, b in [*gap_ranges, (2**62 + 1, INT64_MAX)]
    ]
