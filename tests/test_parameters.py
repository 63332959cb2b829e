"""Tests for random initialization and for upserting the vocabulary into a saved model."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from coembed import Settings
from coembed.jobs.publish import upsert_model_vocabulary
from coembed.operators.audits import ShapeError, require_square
from coembed.operators.parameters import (
    STATE_COLUMNS,
    id_range,
    init_model,
    filter_valid_rows,
)
from coembed.queries import models
from coembed.queries.inputs import Inputs
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "law"),
    [
        (models.init_uniform_model, float),
        (models.init_normal_matrices, NormalDist().cdf),
    ],
)
def test_initial_vectors_are_iid_from_expected_distribution(spark, small_dir, job, law):
    initial_model = (
        job(spark, small_dir)
        .toArrow()
        .sort_by([("id", "ascending"), ("k", "ascending")])
    )
    n = len(initial_model)
    assert n == 4 * Inputs(spark, small_dir).ids().count()
    for name in ("w", "wc"):
        cdf_values = np.sort([law(value) for value in initial_model[name].to_pylist()])
        assert np.abs(cdf_values - np.arange(n) / n).max() < 2 / math.sqrt(n)
    components = np.hstack(
        [initial_model[name].to_numpy().reshape(-1, 4) for name in ("w", "wc")]
    )
    assert np.abs(np.corrcoef(components.T) - np.eye(8)).max() < 8 / math.sqrt(n)
    for name in set(initial_model.column_names) & set(STATE_COLUMNS) - {"w", "wc"}:
        assert initial_model[name].unique().to_pylist() == [
            1.0 if name.endswith("_acc") else 0.0
        ]


def test_matrix_row_indices_are_contiguous_in_id_order(spark, awkward_dir):
    rows = collect_sorted_rows(
        models.init_normal_matrices(spark, awkward_dir).filter("k = 0")
    )
    assert [row[2] for row in rows] == list(range(32))


def test_initialization_depends_on_seed_not_partitioning(spark):
    ids = id_range(spark, 50)
    initial_rows = collect_sorted_rows(init_model(ids))
    assert [row[0] for row in initial_rows] == list(range(1, 51))
    assert collect_sorted_rows(init_model(ids.repartition(7))) == initial_rows
    assert collect_sorted_rows(init_model(ids, Settings(seed=9))) != initial_rows
    assert all(
        row.w == row.wc for row in init_model(ids, Settings(tied=True)).collect()
    )


def test_vocabulary_upsert_keeps_adds_resets_and_removes_rows(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    merged = collect_sorted_rows(
        models.upsert_model_vocabulary(spark, awkward_dir, f"{tmp_path}/first")
    )
    saved_state = {row[0]: row[1:] for row in collect_sorted_rows(inputs.saved())}
    ids_by_action = {
        action: [row[0] for row in merged if row[1] == action]
        for _, action, *_ in merged
    }
    assert ids_by_action["removed"] == [0, 9, 20, 21]
    assert ids_by_action["added"] == [2, 7, 8, 31, 32, 33, 34, 35]
    assert ids_by_action["reset"] == list(range(22, 31))
    initial_state = {
        row[0]: row[1:] for row in collect_sorted_rows(init_model(inputs.ids()))
    }
    for key, action, *values in merged:
        expected = {"kept": saved_state.get(key), "removed": (None,) * 8}.get(
            action, initial_state.get(key)
        )
        assert tuple(values) == expected

    written = spark.read.parquet(f"{tmp_path}/first")
    assert collect_sorted_rows(
        filter_valid_rows(written).select("id")
    ) == collect_sorted_rows(inputs.ids())
    second_upsert = upsert_model_vocabulary(written, inputs.ids(), f"{tmp_path}/second")
    assert collect_sorted_rows(
        second_upsert.filter("action = 'kept'").drop("action")
    ) == collect_sorted_rows(written)


def test_rejects_model_with_wrong_shape(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    assert require_square(inputs.model(), 4) == 19
    with pytest.raises(ShapeError, match="products"):
        require_square(inputs.saved(), 4)
    with pytest.raises(ShapeError, match=r"not \(35, 35\)"):
        require_square(inputs.model(), 4, vocab_size=35)
