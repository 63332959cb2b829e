"""Tests for scores, costs, gradients and updates on a model small enough to verify by hand."""

import copy

import numpy as np
import pytest
from numpy.testing import assert_allclose

from coembed import Settings, Trainer, train
from coembed.operators import adagrad, entries, gradients, objective
from coembed.plans.limits import TILE_BYTES
from coembed.sources.tables import CELLS_SCHEMA, MODEL_SCHEMA, create_small_dataframe
from tests import plain_model
from tests.support import assert_same_table, collect_sorted_rows

# A symmetric pair, asymmetric cells, a diagonal cell, and counts below 1, at x_max and above it.
CELLS = {(1, 2): 10.0, (1, 3): 100.0, (2, 1): 10.0, (2, 3): 0.5, (3, 3): 250.0}
# Id 4 does not appear in any cell.
VECTORS = {1: [0.1, 0.2], 2: [0.3, 0.4], 3: [0.5, 0.6], 4: [0.7, 0.8]}


@pytest.fixture
def cells(spark):
    return create_small_dataframe(
        spark, [(i, j, x) for (i, j), x in CELLS.items()], CELLS_SCHEMA
    )


@pytest.fixture
def model(spark):
    rows = [
        (n, w, w[::-1], 0.0, 0.0, [1.0] * 2, [1.0] * 2, 1.0, 1.0)
        for n, w in VECTORS.items()
    ]
    return create_small_dataframe(spark, rows, MODEL_SCHEMA)


def test_pair_costs_match_expected_values(cells, model):
    pair_costs = objective.compute_pair_costs(cells, model, Settings(dim=2))
    assert_allclose(
        collect_sorted_rows(
            pair_costs.select("i", "j", "score", "neg_log_x", "f", "r", "g", "cost")
        ),
        [
            (1, 2, 0.10, -2.302585, 0.177828, -2.202585, -0.391681, 0.431356),
            (1, 3, 0.16, -4.605170, 1.000000, -4.445170, -4.445170, 9.879769),
            (2, 1, 0.10, -2.302585, 0.177828, -2.202585, -0.391681, 0.431356),
            (2, 3, 0.38, 0.693147, 0.018803, 1.073147, 0.020178, 0.010827),
            (3, 3, 0.60, -5.521461, 1.000000, -4.921461, -4.921461, 12.110389),
        ],
        atol=1e-6,
    )


def test_lagged_adagrad_step_matches_expected_values(cells, model):
    updated = collect_sorted_rows(
        adagrad.adagrad_step(cells, model, Settings(dim=2, rule="lagged"))
    )
    assert_allclose(
        [np.hstack(row[:5]) for row in updated],
        [
            (1, 0.241189, 0.317004, 0.205875, 0.107834, 0.241843, 0.019584),
            (2, 0.303311, 0.401454, 0.401958, 0.303917, 0.018575, 0.019584),
            (3, 0.647644, 0.723037, 0.744960, 0.691692, 0.246073, 0.467323),
            (4, 0.7, 0.8, 0.8, 0.7, 0, 0),
        ],
        atol=1e-6,
    )
    assert_allclose(
        [np.hstack(row[5:]) for row in updated],
        [
            (1.017845, 1.012384, 1.000035, 1.000061, 1.049782, 1.000384),
            (1.000016, 1.000004, 1.000004, 1.000015, 1.000385, 1.000384),
            (1.021799, 1.015138, 1.015632, 1.023775, 1.060552, 1.109952),
            (1, 1, 1, 1, 1, 1),
        ],
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("rule", "costs"),
    [
        ("lagged", [22.863696, 14.176416, 8.050289, 4.090615]),
        ("standard", [22.863696, 21.075692, 19.776023, 18.704751]),
    ],
)
def test_cost_history(cells, model, rule, costs):
    history = train(
        cells, Settings(dim=2, rule=rule, iterations=4), model
    ).cost_history()
    assert history.dtypes == [("iteration", "int"), ("cost", "double")]
    assert_allclose(
        collect_sorted_rows(history), list(enumerate(costs, start=1)), atol=1e-6
    )


def test_chained_training_runs_match_one_long_run(cells, model):
    expected = plain_model.train(plain_model.index_by_id(model.toArrow()), CELLS, 18)
    for _ in range(6):
        model = train(cells, Settings(dim=2), model).model
    plain_model.assert_same_model(model, expected)


def test_gradient_sums_match_finite_differences(cells, model):
    pair_costs = objective.compute_pair_costs(cells, model, Settings(dim=2))
    initial_model = plain_model.index_by_id(model.toArrow())

    def compute_perturbed_cost(word_id, name, delta):
        perturbed_model = copy.deepcopy(initial_model)
        perturbed_model[word_id][name] += delta
        return plain_model.cost(perturbed_model, CELLS)

    for row in gradients.gradient_sums(pair_costs, 2).collect():
        for name in plain_model.PARAMETERS:
            deltas = 1e-6 * np.eye(2) if name.startswith("w") else [1e-6]
            cost_diffs = [
                compute_perturbed_cost(row.id, name, h)
                - compute_perturbed_cost(row.id, name, -h)
                for h in deltas
            ]
            assert_allclose(row[f"{name}_grad"], np.array(cost_diffs) / 2e-6, atol=1e-6)


def test_apply_pair_gradients_matches_reference_step(cells, model):
    settings = Settings(dim=2)
    pair_gradients = objective.compute_pair_costs(cells, model, settings).select(
        "i", "j", "g"
    )
    expected = plain_model.step(plain_model.index_by_id(model.toArrow()), CELLS)
    updated = adagrad.apply_pair_gradients(pair_gradients, model, settings)
    plain_model.assert_same_model(updated, expected, model.columns)


@pytest.mark.usefixtures("either_plan")
def test_scoring_preserves_extra_columns(spark, model):
    df = create_small_dataframe(
        spark, [(1, 3, "7", "a")], "`the word` int, `a.b` int, n string, m string"
    )
    assert collect_sorted_rows(entries.as_triples(df)) == [(1, 3, 7.0)]
    pairs = df.toDF("i", "j", "sent by", "a.b")
    assert collect_sorted_rows(objective.score_pairs(pairs, model, 2)) == [
        (1, 3, "7", "a", pytest.approx(0.16))
    ]


def test_weights_increase_with_count_and_are_capped_at_one(spark):
    counts = create_small_dataframe(
        spark, [(1, 1, x) for x in (1e-300, 2.5, 10.0, 1e300)], CELLS_SCHEMA
    )
    weighted = entries.weighted_cells(counts, Settings(x_max=10, alpha=0.5))
    assert_allclose(
        collect_sorted_rows(weighted.select("f")), [[1e-301**0.5], [0.5], [1], [1]]
    )


def test_int_ids_join_to_bigint_model_ids(cells, model, options):
    options({TILE_BYTES.option: 100})
    with Trainer(cells.selectExpr("int(i)", "int(j)", "x"), Settings(dim=2)) as trainer:
        assert trainer.tiles.n_tiles > 1
        assert trainer.cost(model) == pytest.approx(22.863696)


@pytest.mark.parametrize(
    "bad",
    [
        {"dim": 0},
        {"eta": -1},
        {"x_max": float("nan")},
        {"alpha": -1},
        {"rule": "?"},
        {"start": ""},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)


@pytest.mark.parametrize("n_cells", [0, 300_000])
def test_streamed_gradient_sums_match_aggregation_across_batches(spark, n_cells):
    pair_costs = spark.range(n_cells, numPartitions=1).selectExpr(
        "id div 1000 AS i",
        "id % (1 + id div 1000) * 7 % 300 AS j",
        "array(sin(id), 1D) AS w",
        "array(2D, cos(id)) AS wc",
        "sin(3 * id) AS g",
        "double(id % 5) AS cost",
    )
    expected = gradients.gradient_sums(pair_costs, 2, squares=True)
    streamed = gradients.streamed_gradient_sums(pair_costs, 3, 2, squares=True)
    assert_same_table(streamed.select(expected.columns), expected.toArrow())
