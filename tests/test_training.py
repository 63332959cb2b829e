"""Tests for training, validated against the reference implementation or by goodness of fit."""

import logging
import math

import pytest
from numpy.testing import assert_allclose

from coembed import DivergenceError, Settings, Trainer, train
from coembed.operators.parameters import STATE_COLUMNS, init_model
from coembed.queries import training
from coembed.queries.common_sql import IN_VOCABULARY
from coembed.queries.inputs import Inputs
from coembed.sources.tables import create_small_dataframe
from coembed.training import experiments, schedules
from coembed.training.fold_in import fold_in
from coembed.training.restartable import train_restartable
from tests import datasets, plain_model
from tests.support import assert_same_table, run_sql, collect_sorted_rows


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_train_from_table_matches_reference(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "coembed"):
        result = training.train_from_table(spark, awkward_dir, str(tmp_path))
    rows = result.collect()
    cells = plain_model.load_cells(awkward_dir, IN_VOCABULARY)
    initial = {row.id: plain_model.initial_state(row.w0, row.wc0) for row in rows}
    expected = plain_model.train(initial, cells)
    assert [(key,) for key in sorted(initial)] == collect_sorted_rows(
        Inputs(spark, awkward_dir).ids()
    )
    assert all(0 <= value < 1 for row in rows for value in row.w0 + row.wc0)
    assert all(row.n_cells == sum(i == row.id for i, _ in cells) for row in rows)
    plain_model.assert_same_model(result, expected)
    plain_model.assert_same_model(
        spark.read.parquet(f"{tmp_path}/model"), expected, STATE_COLUMNS
    )
    assert (
        f"iteration 1: cost {plain_model.cost(initial, cells):.4f}" in caplog.messages
    )
    invalid_filter = f"(isfinite(x) AND x > 0 AND {IN_VOCABULARY}) IS NOT TRUE"
    n_invalid = len(run_sql(awkward_dir, f"FROM cooccurrences WHERE {invalid_filter}"))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == n_invalid > 0


def test_train_id_range_includes_retired_ids(spark, awkward_dir):
    result = training.train_id_range(spark, awkward_dir)
    initial = {
        row.id: plain_model.initial_state(row.w0, row.w0) for row in result.collect()
    }
    assert sorted(initial) == list(range(1, 36))
    expected = plain_model.train(initial, plain_model.load_cells(awkward_dir))
    plain_model.assert_same_model(result, expected)


def test_cost_history_decreases_from_seeded_initialization(spark, awkward_dir):
    cells = plain_model.load_cells(awkward_dir)
    ids = create_small_dataframe(
        spark, list({(key,) for pair in cells for key in pair}), "id bigint"
    )
    initial = plain_model.index_by_id(init_model(ids).toArrow())
    costs = [
        plain_model.cost(plain_model.train(initial, cells, n), cells) for n in range(3)
    ]
    assert_allclose(
        collect_sorted_rows(training.cost_history(spark, awkward_dir)),
        list(enumerate(costs, 1)),
    )
    assert costs == sorted(costs, reverse=True)


def test_parts_and_suppliers_use_separate_id_spaces(spark, awkward_dir):
    rows = training.train_item_vectors(spark, awkward_dir).collect()
    orders_sql = """SELECT l_partkey, l_suppkey, sum(l_quantity) FROM lineitem
        WHERE l_partkey IS NOT NULL AND l_quantity > 0 GROUP BY ALL"""
    cells = {
        (("part", i), ("supplier", j)): x
        for i, j, x in collect_sorted_rows(run_sql(awkward_dir, orders_sql))
    }
    initial = {
        (row.side, row.id): plain_model.initial_state(row.vec0, row.vec0)
        for row in rows
    }
    assert sorted(row[:2] for row in rows) == sorted(
        {item for pair in cells for item in pair}
    )
    expected = plain_model.train(initial, cells)
    for row in rows:
        vector, bias = ("w", "b") if row.side == "part" else ("wc", "bc")
        assert_allclose(
            [*row.vec, row.bias], [*expected[row[:2]][vector], expected[row[:2]][bias]]
        )
        assert row.n_cells == sum(row[:2] in pair for pair in cells)


@pytest.mark.parametrize(
    ("dim", "rule"), [(1, "standard"), *((n, "lagged") for n in (10, 16, 17))]
)
def test_training_matches_reference_across_dimensions(inputs, awkward_dir, dim, rule):
    settings = Settings(dim=dim, rule=rule, iterations=2)
    initial_df = init_model(inputs.ids(), settings)
    initial = plain_model.index_by_id(initial_df.toArrow())
    cells = plain_model.load_cells(awkward_dir)
    expected = plain_model.train(initial, cells, 2, rule)
    run = train(inputs.cells(), settings, initial_df)
    plain_model.assert_same_model(run.model, expected, STATE_COLUMNS)
    assert run.costs[0] == pytest.approx(plain_model.cost(initial, cells))


def test_cache_eviction_during_training_does_not_change_result(
    spark, inputs, awkward_dir
):
    def drop_cached_blocks(_):
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs().values()
        unpersisted_rdds.extend(rdd.unpersist(True) for rdd in cached_rdds)

    unpersisted_rdds = []
    with Trainer(inputs.cells()) as trainer:
        run = trainer.fit(inputs.model(), watch=drop_cached_blocks)
    assert unpersisted_rdds
    initial = plain_model.load_model(awkward_dir)
    cells = plain_model.load_cells(awkward_dir)
    plain_model.assert_same_model(
        run.model, plain_model.train(initial, cells), STATE_COLUMNS
    )


def test_restart_ignores_partially_written_checkpoint(inputs, awkward_dir, tmp_path):
    def run_training(settings=Settings(), cells=inputs.cells(), **options):
        return train_restartable(
            cells, inputs.model(), str(tmp_path), settings, **options
        )

    assert len(run_training(stop_after=1).costs) == 1
    partial_checkpoint = tmp_path / "model" / "00000003-torn"
    partial_checkpoint.mkdir()
    # Simulate a truncated Parquet file left by a crash mid-write.
    (partial_checkpoint / "part-0.parquet").write_bytes(b"PAR1")
    resumed = run_training(cells=inputs.cells().limit(0))
    initial = plain_model.load_model(awkward_dir)
    cells = plain_model.load_cells(awkward_dir)
    plain_model.assert_same_model(
        resumed.model, plain_model.train(initial, cells), STATE_COLUMNS
    )

    files = set(tmp_path.rglob("*"))
    assert run_training().costs == resumed.costs
    assert set(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="was begun with"):
        run_training(Settings(eta=0.5))


def test_cost_overflow_aborts_iteration_before_commit(inputs, tmp_path):
    args = (
        inputs.cells(),
        inputs.model(),
        str(tmp_path),
        Settings(rule="lagged", eta=1e150),
    )
    with pytest.raises(DivergenceError, match="iteration 2"):
        train_restartable(*args)
    assert len(train_restartable(*args, stop_after=1).costs) == 1


def test_rule_comparison_reports_overflow_as_divergence(inputs):
    settings = Settings(eta=1e150, iterations=1)
    rows = collect_sorted_rows(
        experiments.compare_update_rules(inputs.cells(), inputs.model(), settings)
    )
    assert rows[1] == ("lagged", 1, None, True)


def test_unconverged_run_returns_model_matching_last_cost(inputs, awkward_dir):
    run, converged = schedules.train_until_converged(
        inputs.cells(), inputs.model(), Settings(), 0
    )
    assert not converged
    assert len(run.costs) == 3
    model = plain_model.index_by_id(run.model.toArrow())
    cells = plain_model.load_cells(awkward_dir)
    assert plain_model.cost(model, cells) == pytest.approx(run.costs[-1])


def test_minibatch_epoch_uses_each_cell_once(inputs, awkward_dir):
    run = schedules.train_minibatch(
        inputs.cells(), inputs.model(), Settings(iterations=1), 2
    )
    bucketed = collect_sorted_rows(
        inputs.cells().selectExpr("*", schedules.cell_bucket_expr(8, 2))
    )
    expected = plain_model.load_model(awkward_dir)
    first_batch, second_batch = schedules.assign_buckets_to_batches(8, 1, 2)
    assert all(
        (bucket in first_batch) != (bucket in second_batch) for *_, bucket in bucketed
    )
    assert set(first_batch) not in map(
        set, schedules.assign_buckets_to_batches(8, 2, 2)
    )
    for buckets in (first_batch, second_batch):
        expected = plain_model.step(
            expected, {(i, j): x for i, j, x, bucket in bucketed if bucket in buckets}
        )
    plain_model.assert_same_model(run.model, expected, STATE_COLUMNS)
    assert_allclose(
        run.costs, [plain_model.cost(expected, plain_model.load_cells(awkward_dir))]
    )


def test_two_minibatch_epochs_outperform_three_full_batch_updates(spark, tiny_dir):
    initial = plain_model.load_model(tiny_dir)
    cells = plain_model.load_cells(tiny_dir)
    model = plain_model.index_by_id(training.train_minibatch(spark, tiny_dir).toArrow())
    assert model.keys() == initial.keys()
    assert plain_model.cost(model, cells) < plain_model.cost(
        plain_model.train(initial, cells), cells
    )


def test_wide_vectors_fit_the_counts_closely(spark, small_dir, tmp_path):
    table = training.learn_wide_vectors(spark, small_dir, str(tmp_path)).toArrow()
    model = plain_model.index_by_id(table)
    cells = plain_model.load_cells(small_dir, IN_VOCABULARY)
    assert len(table) == len(model) == Inputs(spark, small_dir).ids().count()
    assert {params["w"].shape + params["wc"].shape for params in model.values()} == {
        (64, 64)
    }
    cost = plain_model.cost(model, cells)
    assert cost <= 0.1 * plain_model.compute_baseline_cost(
        cells, plain_model.weighted_mean_log_count(cells)
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/costs"))[-1][
        1
    ] == pytest.approx(cost)
    plain_model.assert_same_model(spark.read.parquet(f"{tmp_path}/model"), model)


def test_held_out_counts_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = datasets.make_edge_case_tables()
    tables["cooccurrences"] = [
        (i, j, 7 * x if None not in (i, j, x) and (i + j) % 10 == 0 else x, *timestamps)
        for i, j, x, *timestamps in tables["cooccurrences"]
    ]
    folders = awkward_dir, datasets.write_folder(tmp_path, tables)
    original_df, perturbed_df = (
        training.predict_heldout_counts(spark, folder) for folder in folders
    )
    assert original_df.count() > 0
    assert_same_table(
        original_df.selectExpr("i", "j", "7 * x AS x", "score"), perturbed_df.toArrow()
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_mirrored_pairs,
        training.train_item_vectors,
        training.train_minibatch,
    ],
)
def test_run_without_output_dir_logs_cost_history_location(
    spark, awkward_dir, caplog, job
):
    job(spark, awkward_dir)
    (folder,) = (
        record.args[0] for record in caplog.records if "no output" in record.message
    )
    assert spark.read.parquet(f"{folder}/costs").filter("cost > 0").count() >= 2


def test_fold_in_rejects_unsupported_update_rule(inputs):
    with pytest.raises(ValueError, match="standard rule"):
        fold_in(inputs.triples(), inputs.model(), inputs.ids(), Settings(rule="lagged"))


def test_vectors_predict_held_out_counts(spark, small_dir):
    rows = training.predict_heldout_counts(spark, small_dir).collect()
    train_cells = plain_model.load_cells(
        small_dir, f"{IN_VOCABULARY} AND (i + j) % 10 != 0"
    )
    held_out = plain_model.load_cells(
        small_dir, f"{IN_VOCABULARY} AND (i + j) % 10 = 0"
    )
    assert {(row.i, row.j): row.x for row in rows} == pytest.approx(held_out)
    error = sum(
        0.5 * plain_model.weight(x) * (score - math.log(x)) ** 2
        for _, _, x, score in rows
    )
    assert error <= 0.5 * plain_model.compute_baseline_cost(
        held_out, plain_model.weighted_mean_log_count(train_cells)
    )


def test_train_rejects_raw_triples(inputs):
    with pytest.raises(ValueError, match="7 cells lack"):
        train(inputs.triples())


def test_empty_model_has_zero_cost(inputs):
    run = train(inputs.cells(), Settings(iterations=2), inputs.model().filter("id < 0"))
    assert (run.costs, run.model.count()) == ([0, 0], 0)
