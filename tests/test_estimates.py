"""Tests that compare sampling, sketches and approximate search against exact results."""

import logging
import math
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from coembed.operators import diagnostics, entries, objective, similarity
from coembed.operators.approximate import SearchSettings
from coembed.operators.spectrum import leading_singular_values
from coembed.plans import limits
from coembed.queries import algebra, counts, lookups, scoring
from coembed.queries.common_sql import IN_VOCABULARY, VALID_TRIPLES, WIDE_VECTORS
from coembed.queries.inputs import Inputs
from coembed.sources.tables import create_small_dataframe
from tests import plain_model
from tests.support import run_sql, collect_sorted_rows

VECTOR_SCHEMA = "id bigint, vec array<double>"


def compute_recall(neighbours, ids, scores, decimals):
    """Validate ``(id, rank, neighbour_id, score)`` rows and return their recall.

    ``scores`` is the exact pairwise score matrix, with -inf marking excluded pairs.
    """
    k = min(10, np.isfinite(scores[0]).sum())
    top_k = np.array(collect_sorted_rows(neighbours)).reshape(len(ids), k, 4)
    assert (top_k[:, :, 0].T == ids).all()
    assert (top_k[:, :, 1] == np.arange(1, k + 1)).all()
    true_scores = np.take_along_axis(
        scores, np.searchsorted(ids, top_k[:, :, 2]), axis=1
    )
    assert_allclose(top_k[:, :, 3], true_scores, atol=1e-12)
    score_drops = -np.diff(top_k[:, :, 3].round(decimals))
    id_diffs = np.diff(top_k[:, :, 2])
    assert ((score_drops > 0) | ((score_drops == 0) & (id_diffs > 0))).all()
    return (true_scores >= np.sort(scores)[:, [-k]] - 1e-9).mean()


def pairwise_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - np.diag(np.full(len(unit_vectors), np.inf))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("large_plans")
    return request.getfixturevalue(request.param)


def test_approx_related_words_has_high_recall_at_10(spark, folder):
    nonzero_sql = f"WITH {WIDE_VECTORS} FROM wide WHERE list_dot_product(vec, vec) > 0"
    ids, vectors = map(
        np.array, zip(*collect_sorted_rows(run_sql(folder, nonzero_sql)))
    )
    assert (
        compute_recall(
            lookups.approx_related_words(spark, folder),
            ids,
            pairwise_cosine_similarities(vectors),
            9,
        )
        > 0.94
    )


def test_approx_top_contexts_has_high_recall_at_10(spark, folder):
    model = plain_model.load_model(folder)
    ids = np.array(sorted(model))
    w, wc, b, bc = (
        np.array([model[n][name] for n in ids]) for name in plain_model.PARAMETERS
    )
    scores = w @ wc.T + b[:, None] + bc
    assert (
        compute_recall(lookups.approx_top_contexts(spark, folder), ids, scores, 14)
        > 0.94
    )


@pytest.mark.parametrize("n_words", [3, 1500])
def test_search_has_high_recall_on_unclustered_vectors(spark, n_words):
    vectors = np.random.default_rng(2).normal(size=(n_words, 24))
    words = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    neighbours = similarity.find_approx_nearest_words(words, 24, 10)
    assert (
        compute_recall(
            neighbours, np.arange(n_words), pairwise_cosine_similarities(vectors), 9
        )
        > 0.94
    )


def test_fraction_of_pairs_compared_decreases_with_table_size(spark, caplog):
    caplog.set_level(logging.INFO, "coembed")
    for n_words in (1500, 6000):
        vectors = np.random.default_rng(3).normal(size=(n_words, 12))
        rows = list(enumerate(vectors.tolist()))
        neighbours = similarity.find_approx_nearest_words(
            create_small_dataframe(spark, rows, VECTOR_SCHEMA), 12, 10
        )
        assert (
            compute_recall(
                neighbours, np.arange(n_words), pairwise_cosine_similarities(vectors), 9
            )
            > 0.94
        )
    small_table_fraction, large_table_fraction = (
        record.args[0] for record in caplog.records if "compared" in record.message
    )
    assert large_table_fraction < 0.7 * small_table_fraction


@pytest.mark.parametrize("n", [10, 120])
def test_pruning_by_best_region_score_threshold_preserves_neighbours(spark, options, n):
    # Integer components produce many ties, and n=120 exceeds the size of every region.
    vectors = np.random.default_rng(6).integers(-2, 3, size=(600, 6)).astype(float)
    words = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    results = []
    for n_regions in (0, len(vectors)):
        options(
            {limits.BLOCK_ROWS.option: 100, limits.ONE_PASS_REGIONS.option: n_regions}
        )
        results.append(
            collect_sorted_rows(similarity.find_approx_nearest_words(words, 6, n))
        )
    assert len(results[0]) == n * vectors.any(axis=1).sum()
    assert results[0] == results[1]


def test_search_covers_items_across_multiple_indexes(spark):
    vectors = np.random.default_rng(4).normal(size=(500, 6))
    words = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    neighbours = similarity.find_approx_nearest_words(
        words, 6, 10, SearchSettings(index_items=200)
    )
    assert (
        compute_recall(
            neighbours, np.arange(500), pairwise_cosine_similarities(vectors), 9
        )
        > 0.94
    )


@pytest.mark.parametrize(
    "job",
    [
        lookups.approx_related_words,
        lookups.approx_top_contexts,
        counts.approx_count_quantiles,
        counts.approx_distinct_contexts,
        counts.sample_entries,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_spectrum_matches_dense_svd(spark, folder):
    cells = plain_model.load_cells(folder, IN_VOCABULARY)
    log_counts = np.zeros(np.max(list(cells), axis=0) + 1)
    log_counts[tuple(np.array(list(cells)).T)] = np.log(list(cells.values()))
    ranks, singular_values, squared_norms = zip(
        *collect_sorted_rows(algebra.log_count_spectrum(spark, folder))
    )
    assert ranks == (1, 2, 3, 4)
    assert_allclose(singular_values, np.linalg.svdvals(log_counts)[:4], rtol=0.005)
    assert_allclose(squared_norms, (log_counts**2).sum())


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ([(1, 7, 3.0), (2, 8, -3.0), (3, 9, 0.01)], [3, 3, 0.01, 0]),
        ([(1, 1, 0.0)], [0, 0, 0, 0]),
    ],
)
def test_spectrum_handles_repeated_values_and_rank_deficiency(spark, cells, expected):
    matrix = create_small_dataframe(spark, cells, "i bigint, j bigint, val double")
    assert_allclose(leading_singular_values(matrix, 4).values, expected, rtol=1e-6)


def test_cost_estimate_is_accurate_and_deterministic(spark, small_dir):
    n_scored, _, cost = scoring.total_cost(spark, small_dir).first()
    estimate = scoring.estimate_total_cost(spark, small_dir).first()
    assert estimate.n_cells == n_scored
    assert estimate.n_sampled <= 10_000 < n_scored
    assert estimate.cost_estimate == pytest.approx(cost, rel=0.04)
    assert scoring.estimate_total_cost(spark, small_dir).first() == pytest.approx(
        estimate
    )


def test_cost_estimate_is_accurate_when_rare_word_dominates_cost(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    rare_id = inputs.fitted().groupBy("i").count().orderBy("count", "i").first().i
    model = inputs.model().selectExpr(
        "id", "w", "wc", f"IF(id = {rare_id}, 1000D, b) AS b", "bc"
    )
    estimate = (
        diagnostics.estimate_total_cost(inputs.cells(), model).first().cost_estimate
    )
    assert estimate == pytest.approx(
        objective.compute_total_cost(inputs.cells(), model).first().cost, 0.04
    )


def test_cost_estimate_is_exact_for_small_inputs(spark, awkward_dir, empty_dir):
    n_scored, _, cost = scoring.total_cost(spark, awkward_dir).first()
    estimate = scoring.estimate_total_cost(spark, awkward_dir).first()
    assert estimate == pytest.approx((n_scored, n_scored, cost))
    assert collect_sorted_rows(scoring.estimate_total_cost(spark, empty_dir)) == [
        (0, 0, 0.0)
    ]


def test_quantiles_are_cell_totals_within_rank_error_bounds(spark, folder):
    totals = np.array(list(plain_model.load_cells(folder).values()))
    rows = collect_sorted_rows(counts.approx_count_quantiles(spark, folder))
    assert [row[0] for row in rows] == [50, 75, 90, 95, 99]
    for percent, quantile, n_cells, n_capped in rows:
        assert (n_cells, n_capped) == (len(totals), (totals > 100).sum())
        assert quantile in totals
        assert (totals < quantile).sum() <= (percent / 100 + 0.001) * n_cells + 1
        assert (totals <= quantile).sum() >= (percent / 100 - 0.001) * n_cells - 1


def test_approx_distinct_contexts_is_within_tolerance(spark, folder):
    exact_sql = f"WITH {VALID_TRIPLES} SELECT i, count(*), count(DISTINCT j) FROM usable GROUP BY i"
    estimates = collect_sorted_rows(counts.approx_distinct_contexts(spark, folder))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.05, abs=1)


def test_sample_is_deterministic_and_about_one_percent_of_rows(spark, small_dir):
    def collect_sample():
        return Counter(map(repr, counts.sample_entries(spark, small_dir).collect()))

    population = Counter(
        map(repr, Inputs(spark, small_dir).triples().select("i", "j", "x").collect())
    )
    sample = collect_sample()
    assert sample <= population
    assert abs(sample.total() - population.total() / 100) < 4 * math.sqrt(
        0.0099 * population.total()
    )
    assert collect_sample() == sample


def test_sample_is_within_bounds_when_partitions_share_file_names(spark, tmp_path):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "IF(id % 4 = 0, 1, id) AS i",
        "id % 1000 AS j",
        "id % 125D AS x",
        "id div 1000 AS hour",
    )
    df.write.partitionBy("hour").parquet(f"{tmp_path}/here/cooccurrences.parquet")
    sample = collect_sorted_rows(counts.sample_entries(spark, f"{tmp_path}/here"))
    hot_key_rows = [row for row in sample if row[0] == 1]
    high_count_rows = [row for row in sample if row[2] > 100]
    for sampled_rows, n_rows in (
        (sample, 200_000),
        (hot_key_rows, 50_000),
        (high_count_rows, 38_400),
    ):
        assert (
            abs(len(sampled_rows) - n_rows / 100) <= 5 * math.sqrt(0.0099 * n_rows) + 1
        )
    assert len({file_row_index for _, file_row_index, _ in sample}) > 700
    (tmp_path / "another name").symlink_to(tmp_path / "here")
    assert (
        collect_sorted_rows(counts.sample_entries(spark, f"{tmp_path}/another name"))
        == sample
    )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates = spark.range(10_000).selectExpr("id", "1 AS i", "2 AS j", "3D AS x")
    for key_columns in ([], ["id"]):
        assert (
            2_300
            < entries.sample_entries(duplicates, 0.25, by=key_columns).count()
            < 2_700
        )
    with pytest.raises(ValueError, match="fraction"):
        entries.sample_entries(duplicates, 1.5)
