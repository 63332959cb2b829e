"""Tests for shuffle volume, disk usage and per-task memory usage."""

import tracemalloc
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from coembed import Settings, Trainer
from coembed.operators import approximate, diagnostics, objective, search, similarity
from coembed.operators.parameters import STATE_COLUMNS, id_range, init_model
from coembed.operators.spectrum import leading_singular_values
from coembed.plans import limits, tiling
from coembed.sources.tables import create_small_dataframe
from coembed.streaming import CostMonitor
from coembed.training import experiments, schedules
from coembed.training.restartable import train_restartable
from tests import plain_model
from tests.support import assert_same_table, executed_nodes, collect_sorted_rows


@pytest.fixture
def cells(spark):
    """Generate 20 cells for each of 300 words, with context ids spread across the vocabulary."""
    return spark.range(6000).selectExpr(
        "1 + id div 20 AS i",
        "1 + (id div 20 + id % 20 * 13) % 300 AS j",
        "1D + id % 17 AS x",
    )


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle files, keyed by path."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_regions_probed_per_query_stay_bounded_with_many_blocks(
    spark, options, monkeypatch
):
    def spy_probe(probe_plans, *args, **kwargs):
        probes_per_query.append(kwargs["n_stops"] / kwargs["n_queries"])
        return original_probe(probe_plans, *args, **kwargs)

    original_probe = approximate._follow_tours
    probes_per_query = []
    monkeypatch.setattr(approximate, "_follow_tours", spy_probe)
    options({limits.BLOCK_ROWS.option: 50})
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 24)).tolist()))
    vectors_df = create_small_dataframe(spark, rows, "id bigint, vec array<double>")
    assert similarity.find_approx_nearest_words(vectors_df, 24, 10).count() == 40_000
    assert probes_per_query[0] <= 20


def shuffled_columns(frame):
    """Execute a DataFrame and return the names of all columns that pass through a shuffle."""
    exchanges = (
        node for node in executed_nodes(frame) if node.nodeName() == "Exchange"
    )
    return {name for node in exchanges for name in node.schema().names()}


@pytest.mark.parametrize("dim", [4, 32])
def test_training_step_does_not_shuffle_model_state(spark, cells, options, dim):
    options({limits.TILE_BYTES.option: 1000 * 6 * (dim + 8)})
    settings = Settings(dim=dim)
    with Trainer(cells, settings) as trainer:
        model, _ = trainer.step(
            trainer.routed(init_model(id_range(spark, 300), settings))
        )
        shuffled, _ = trainer.step(model, shuffled_columns)
    assert "id" in shuffled
    assert "w_acc" not in shuffled
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_top_k_candidates_are_merged_incrementally(spark, options):
    class MemoryLimitedRanking(search.Ranking):
        def keep_best(self, candidates):
            if len(candidates) > 100:
                raise MemoryError(f"{len(candidates)} candidates at once")
            return super().keep_best(candidates)

    options(
        {
            limits.BLOCK_ROWS.option: 20,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    vectors = np.random.default_rng(3).normal(size=(150, 3))
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), "id bigint, vec array<double>"
    )
    result_df = search.exact_search(
        vectors_df, vectors_df, MemoryLimitedRanking(dim=3, n=2)
    )
    top_k_ids = np.sort(np.argsort(vectors @ vectors.T)[:, -2:])
    expected = [
        (query, item) for query, items in enumerate(top_k_ids) for item in items
    ]
    assert collect_sorted_rows(result_df.select("query_id", "item_id")) == expected


@pytest.fixture
def layouts(monkeypatch, options):
    """Record the tile count of each layout, with tiles sized to fit 300 ids or 300 cells."""

    def spy_init(tiles, cells, n_tiles, *args):
        tile_counts.append(n_tiles)
        original_init(tiles, cells, n_tiles, *args)

    original_init = tiling.Tiles.__init__
    tile_counts = []
    monkeypatch.setattr(tiling.Tiles, "__init__", spy_init)
    options({limits.TILE_BYTES.option: 60_000})
    return tile_counts


@pytest.fixture
def start(spark):
    return init_model(id_range(spark, 300))


def test_hyperparameter_trials_reuse_tiles_and_initial_gradients(
    cells, start, layouts, monkeypatch
):
    def spy_gradients(trainer, model):
        gradient_calls.append(trainer.settings)
        return original_gradients(trainer, model)

    original_gradients = Trainer.gradients
    gradient_calls = []
    monkeypatch.setattr(Trainer, "gradients", spy_gradients)
    trials = [Settings(eta=eta, iterations=1) for eta in (0.05, 0.2)]
    rows = experiments.search_settings(
        cells, start, trials, "(i + j) % 10 = 0"
    ).collect()
    assert rows[1].heldout_rmse < rows[0].heldout_rmse
    assert (layouts, len(gradient_calls)) == ([8], 1)


def test_train_until_converged_tile_count_does_not_grow_with_cell_count(
    cells, start, layouts
):
    for subset in (cells.filter("x <= 14"), cells):
        schedules.train_until_converged(subset, start, Settings(iterations=1), 0.05)
    assert layouts == [8, 8]


def test_updated_cell_uses_one_lookup_for_old_and_new_cost(
    spark, cells, start, tmp_path, monkeypatch
):
    def spy_attach_pairs(pairs, *args):
        lookup_counts.append(pairs.count())
        return original_attach_pairs(pairs, *args)

    original_attach_pairs = objective.attach_pairs
    lookup_counts = []
    monkeypatch.setattr(objective, "attach_pairs", spy_attach_pairs)
    monitor = CostMonitor(spark, str(tmp_path), start)
    for day in (1, 2):
        monitor.absorb(
            cells.selectExpr("*", f"TIMESTAMP_NTZ'2025-03-0{day}' AS arrived_at"), day
        )
    assert lookup_counts == [6000, 6000]
    assert [row[1:3] for row in collect_sorted_rows(monitor.read())] == [
        (6000, 6000),
        (6000, 0),
    ]


def test_svd_tile_count_is_bounded_by_basis_size(spark, layouts):
    ones = spark.range(6400).selectExpr("id div 80 AS i", "id % 80 AS j", "1D AS val")
    assert leading_singular_values(ones, 1).values == pytest.approx([80])
    assert layouts == [8]


def test_minibatch_tile_count_is_bounded_by_model_size(cells, start, layouts):
    run = schedules.train_minibatch(cells, start, Settings(iterations=1), batches=2)
    assert (layouts, run.model.count()) == ([8], 300)


def test_rule_comparison_tile_count_is_bounded_by_model_size(cells, start, layouts):
    lagged, _, standard, _ = collect_sorted_rows(
        experiments.compare_update_rules(cells, start, Settings(iterations=1))
    )
    assert lagged[2] == pytest.approx(standard[2])
    assert layouts == [8]


def test_restart_tile_count_is_bounded_by_model_size(cells, start, layouts, tmp_path):
    for stop_after in (1, None):
        run = train_restartable(
            cells, start, str(tmp_path), Settings(iterations=2), stop_after
        )
    assert run.costs[1] < run.costs[0]
    assert layouts == [8, 8]


def test_context_ranking_partition_count_scales_with_data_size(cells, options):
    scored = cells.selectExpr("*", "double(i * j % 7) AS score")
    expected = diagnostics.context_ranking(scored).toArrow()
    options({limits.TILE_BYTES.option: 100_000})
    ranked = diagnostics.context_ranking(scored)
    assert ranked.rdd.getNumPartitions() >= 20
    assert_same_table(ranked, expected)


@pytest.fixture
def crowded(options):
    """Limit memory so eight tiles fit the context hash tables for ``cells``, but not words too."""
    options({limits.TILE_BYTES.option: 18_000})


def cells_to_dict(cells):
    return {(i, j): x for i, j, x in collect_sorted_rows(cells)}


@pytest.mark.usefixtures("crowded")
def test_shuffle_records_per_word_stay_flat_when_vocabulary_triples(cells, start):
    def count_shuffle_records_per_word(n_words):
        subset = cells.filter(f"i <= {n_words}").selectExpr(
            "i", f"1 + j % {n_words} AS j", "x"
        )
        with Trainer(subset) as trainer:
            nodes = executed_nodes(trainer.gradients(trainer.routed(start)))
        sorts = (node for node in nodes if node.nodeName() == "Sort")
        assert all("f" not in node.schema().names() for node in sorts)
        exchanges = (node for node in nodes if node.nodeName() == "Exchange")
        return (
            sum(n.metrics().apply("shuffleRecordsWritten").value() for n in exchanges)
            / n_words
        )

    assert count_shuffle_records_per_word(300) <= 1.15 * count_shuffle_records_per_word(
        100
    )


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("rule", ["standard", "lagged"])
def test_training_with_merge_join_on_words_matches_reference(
    cells, start, options, rule
):
    options({limits.GROUP_ROWS.option: 50})
    hot_key_cells = cells.selectExpr("stack(2, 7L, i, i, 7L) AS (i, j)", "x")
    cells = cells.union(hot_key_cells).groupBy("i", "j").max("x").toDF("i", "j", "x")
    start = start.filter("id % 11 != 0")
    with Trainer(cells, Settings(rule=rule, iterations=2)) as trainer:
        assert trainer.tiles.merged_key == "i"
        run = trainer.fit(start)
    initial = plain_model.index_by_id(start.toArrow())
    counts = cells_to_dict(cells)
    plain_model.assert_same_model(
        run.model, plain_model.train(initial, counts, 2, rule), STATE_COLUMNS
    )
    assert run.costs[0] == pytest.approx(plain_model.cost(initial, counts))


def test_minibatch_with_large_vocabulary_uses_one_tile_per_core(
    cells, start, layouts, crowded
):
    run = schedules.train_minibatch(cells, start, Settings(iterations=1), batches=3)
    assert layouts == [8]
    bucketed = collect_sorted_rows(
        cells.selectExpr("*", schedules.cell_bucket_expr(8, 3))
    )
    expected = plain_model.index_by_id(start.toArrow())
    for buckets in schedules.assign_buckets_to_batches(8, 1, 3):
        expected = plain_model.step(
            expected, {(i, j): x for i, j, x, bucket in bucketed if bucket in buckets}
        )
    plain_model.assert_same_model(run.model, expected, STATE_COLUMNS)
    assert run.costs == pytest.approx(
        [plain_model.cost(expected, cells_to_dict(cells))]
    )


@pytest.mark.usefixtures("crowded")
def test_rule_comparison_reuses_initial_gradients(cells, start, monkeypatch):
    def spy_gradients(trainer, model):
        gradient_calls.append(trainer.settings.rule)
        return original_gradients(trainer, model)

    original_gradients = Trainer.gradients
    gradient_calls = []
    monkeypatch.setattr(Trainer, "gradients", spy_gradients)
    rows = collect_sorted_rows(
        experiments.compare_update_rules(cells, start, Settings(iterations=2))
    )
    assert (len(rows), len(gradient_calls)) == (6, 3)
    initial = plain_model.index_by_id(start.toArrow())
    counts = cells_to_dict(cells)
    for rule, n_updates, cost, _ in rows:
        model = plain_model.train(initial, counts, n_updates, rule)
        assert cost == pytest.approx(plain_model.cost(model, counts))


@pytest.mark.usefixtures("crowded")
def test_checkpointing_does_not_shuffle_model_state(
    cells, start, tmp_path, monkeypatch
):
    def spy_step(trainer, model, *args):
        shuffled_per_step.append(original_step(trainer, model, shuffled_columns)[0])
        return original_step(trainer, model, *args)

    original_step = Trainer.step
    shuffled_per_step = []
    monkeypatch.setattr(Trainer, "step", spy_step)
    for stop_after in (1, None):
        run = train_restartable(cells, start, str(tmp_path), Settings(), stop_after)
    assert ["w_acc" in columns for columns in shuffled_per_step] == [False] * 3
    expected = plain_model.train(
        plain_model.index_by_id(start.toArrow()), cells_to_dict(cells)
    )
    plain_model.assert_same_model(run.model, expected, STATE_COLUMNS)


@pytest.fixture
def skewed(spark, options):
    """Pair each of 290 rare words with 3 of 10 hot words (symmetrically) and 2 rare contexts."""
    options({limits.TILE_BYTES.option: 24_000})
    words = spark.range(11, 301)
    frequent = words.selectExpr(
        "id", "explode(array(1, 2 + id % 2, 4 + id % 7)) AS other"
    )
    rare = words.selectExpr("id", "explode(array(id, 11 + (id + 57) % 290))")
    pairs = frequent.selectExpr("stack(2, id, other, other, id) AS (i, j)").union(rare)
    return pairs.selectExpr("*", "1D + (i + 3 * j) % 17 AS x")


def test_minibatch_shuffles_fewer_rows_than_grid_partitioning(
    skewed, start, monkeypatch
):
    def count_shuffle_records(trainer, model):
        nodes, _ = original_step(trainer, model, executed_nodes)
        exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
        assert not {"w_acc", "f"} & {
            name for node in exchanges for name in node.schema().names()
        }
        return sum(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )

    def fake_step(trainer, model):
        if not shuffle_counts:
            shuffle_counts.append(
                count_shuffle_records(trainer, original_step(trainer, model)[0])
            )
        return model, 0.0

    original_step, shuffle_counts = Trainer.step, []
    monkeypatch.setattr(Trainer, "step", fake_step)
    schedules.train_minibatch(skewed, start, Settings(iterations=1), batches=5)
    with Trainer(skewed, lot=schedules.cell_bucket_expr(8, 5)) as grid_trainer:
        first_batch = grid_trainer.of_lots(
            schedules.assign_buckets_to_batches(8, 1, 5)[0]
        )
        assert shuffle_counts[0] < 0.8 * count_shuffle_records(
            first_batch, grid_trainer.routed(start)
        )


@pytest.mark.parametrize("rule", ["standard", "lagged"])
def test_training_with_colocated_cells_matches_reference(spark, skewed, rule):
    initial_df = init_model(id_range(spark, 320)).filter("id % 13 != 3")
    expected = plain_model.index_by_id(initial_df.toArrow())
    counts = cells_to_dict(skewed)
    int_id_cells = skewed.selectExpr("int(i)", "int(j)", "x")
    with Trainer(
        int_id_cells, Settings(rule=rule), lot="(i + j) % 2", batches=5
    ) as trainer:
        assert collect_sorted_rows(trainer.cells.select("by_word").distinct()) == [
            (False,),
            (True,),
        ]
        model = trainer.routed(initial_df)
        # Bucket 2 is empty.
        for bucket in (0, 2, 1):
            batch = {(i, j): x for (i, j), x in counts.items() if (i + j) % 2 == bucket}
            model, cost = trainer.of_lots([bucket]).step(model)
            assert cost == pytest.approx(plain_model.cost(expected, batch))
            expected = plain_model.train(expected, batch, 1, rule)
        assert trainer.cost(model) == pytest.approx(plain_model.cost(expected, counts))
    plain_model.assert_same_model(trainer.unrouted(model), expected, STATE_COLUMNS)
