"""Tests for scalability: balanced partitions, bounded broadcasts and bounded plan size."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import desc, spark_partition_id

from coembed import Settings, Trainer, train
from coembed.operators.parameters import id_range, init_model
from coembed.operators.search import Ranking
from coembed.plans import limits, lineage, ordering, tiling
from coembed.plans.lookup import (
    lookup_join,
    mark_known_pairs,
    bloom_semi_join,
    measure_size,
)
from coembed.plans.skew import HotKeys
from coembed.queries import scoring
from coembed.queries.inputs import Inputs
from coembed.sources.tables import create_small_dataframe
from coembed.training.schedules import train_minibatch
from tests.support import (
    assert_same_table,
    executed_nodes,
    get_executed_plan,
    collect_sorted_rows,
)


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def star(spark):
    """Return distinct cells with skewed keys: a third have word 1, another third context 1."""
    return spark.range(2, 60_002, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 1, id) AS i", "IF(id % 3 = 1, 1, id) AS j", "1D AS x"
    )


def test_lookup_join_respects_broadcast_threshold(spark, star, options):
    lookup_df = id_range(spark, 1000).selectExpr(
        "id AS i", "array_repeat(1D, 10) AS vec"
    )
    size = measure_size(lookup_df)
    assert size.n_rows == 1000
    assert size.n_bytes > 1000 * 11 * 8
    options({limits.BROADCAST_BYTES.option: size.n_bytes})
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(star, lookup_df, "i")
    )
    options({limits.BROADCAST_BYTES.option: size.n_bytes - 1})
    assert "Broadcast" not in get_executed_plan(lookup_join(star, lookup_df, "i"))


def test_mark_known_pairs_avoids_pair_shuffle_for_large_vocabulary_with_few_gaps(
    spark, star, options
):
    options({limits.BROADCAST_BYTES.option: 100_000})
    marked = mark_known_pairs(star, id_range(spark, 50_000).filter("id % 100 != 7"))
    assert not re.search(r"Exchange hashpartitioning\([ij]#", get_executed_plan(marked))
    expected = "greatest(i, j) <= 50000 AND i % 100 != 7 AND j % 100 != 7"
    assert marked.filter(f"is_known = ({expected})").count() == 60_000


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, star, options, hot_key
):
    options(
        {
            limits.BROADCAST_BYTES.option: 0,
            limits.GROUP_ROWS.option: 500,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = star.selectExpr(f"IF(i = 1, {hot_key}, i) AS i")
    joined = lookup_join(
        skewed_df,
        id_range(spark, 100).selectExpr("id AS i", "id AS value"),
        "i",
        "left",
    )
    sizes = get_partition_sizes(joined)
    assert sum(sizes) == 60_000
    assert max(sizes) < 6_000


def test_hot_keys_do_not_skew_tile_sizes(star, options):
    options({limits.TILE_BYTES.option: 600 * 96, limits.GROUP_ROWS.option: 40})
    hot_keys = HotKeys.find(star, ["i"])
    with tiling.tile_by_grid(star, 60_000, 4) as grid_tiles, tiling.tile_by_key(
        star, 60_000, 4, "i", hot_keys
    ) as key_tiles:
        for tiles in (grid_tiles, key_tiles):
            sizes = get_partition_sizes(tiles.cells)
            assert sum(sizes) == 60_000
            assert len(sizes) == tiles.n_tiles >= 100
            assert max(sizes) < 2 * 60_000 / tiles.n_tiles


def test_hot_key_is_split_across_tiles_in_small_grid(star, options):
    options({limits.GROUP_ROWS.option: 1000})
    with tiling.tile_by_grid(star, 60_000, 4) as tiles:
        assert (
            tiles.cells.filter("i = 1").select("tile").distinct().count()
            == tiles.n_tiles
            == 3
        )


@pytest.fixture
def deliveries(monkeypatch):
    """Record the routed and required ``(tile, key)`` pairs for each ``Tiles.address`` call."""
    original_address, calls = tiling.Tiles.address, []

    def address_spy(tiles, table, key):
        routed = original_address(tiles, table, key)
        required = tiles.cells.select("tile", key).distinct()
        calls.append(
            (
                collect_sorted_rows(routed.select("tile", key)),
                collect_sorted_rows(required),
            )
        )
        return routed

    monkeypatch.setattr(tiling.Tiles, "address", address_spy)
    return calls


def test_bloom_semi_join_filters_rows_before_shuffle(spark, star, options):
    options(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    matched = bloom_semi_join(star, star.filter("(i + j) % 100 = 0"), ["i", "j"])
    assert matched.count() == 800
    exchanges = (
        node for node in executed_nodes(matched) if node.nodeName() == "Exchange"
    )
    shuffle_row_counts = [
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    ]
    assert 0 < max(shuffle_row_counts) < 900


@pytest.mark.parametrize(
    ("dim", "keys"), [(4, ["id", "tile", "tile"]), (20, ["share", "tile"])]
)
def test_iteration_shuffles_parameters_and_gradient_sums_but_not_cells(
    spark, tiny_dir, options, dim, keys
):
    options({limits.TILE_BYTES.option: 100_000})
    inputs = Inputs(spark, tiny_dir)
    settings = Settings(dim=dim)
    with Trainer(inputs.cells(), settings) as trainer:
        assert trainer.tiles.n_tiles > 1
        nodes = executed_nodes(trainer.gradients(init_model(inputs.ids(), settings)))
    plan = "\n".join(node.simpleString(100) for node in nodes)
    assert re.findall(r"^Exchange [\w(]+\((\w+)#", plan, re.MULTILINE) == keys
    broadcasts = (node for node in nodes if node.nodeName() == "BroadcastExchange")
    assert {name for node in broadcasts for name in node.schema().names()} <= {
        "i",
        "j",
        "tile",
    }
    assert not re.search("Cartesian|BatchEvalPython", plan)
    assert ("Arrow" in plan) == (dim == 20)
    assert not trainer.cells.is_cached


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize(
    ("dim", "keys"), [(4, ["id", "tile", "tile"]), (20, ["share", "tile"])]
)
def test_routed_model_avoids_broadcast_and_sort_merge_joins(spark, dim, keys):
    cells = spark.range(200).selectExpr(
        "1 + id % 50 AS i", "1 + id AS j", "2D + id AS x"
    )
    settings = Settings(dim=dim)
    initial_model = init_model(id_range(spark, 300), settings)
    with Trainer(cells, settings) as trainer:
        model, cost = trainer.step(trainer.routed(initial_model))
        nodes = executed_nodes(trainer.gradients(model))
        joined_model, joined_cost = trainer.step(initial_model)
    plan = "\n".join(node.simpleString(100) for node in nodes)
    assert re.findall(r"^Exchange [\w(]+\((\w+)#", plan, re.MULTILINE) == keys
    assert not re.search("Broadcast|SortMergeJoin", plan)
    assert cost == pytest.approx(joined_cost)
    assert_same_table(trainer.unrouted(model), joined_model.toArrow())


def test_checkpoint_iteration_truncates_lineage_and_bounds_size_estimate(spark):
    df = spark.range(100)
    for _ in range(12):
        df = lineage.checkpoint_iteration(df.join(df, "id").join(df, "id"))
        plan = df._jdf.queryExecution().optimizedPlan()
        assert plan.children().isEmpty()
        assert plan.stats().sizeInBytes() < 10**lineage.MAX_ESTIMATE_DIGITS
    assert df.count() == 100


def test_size_estimate_reset_preserves_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lineage, "MAX_ESTIMATE_DIGITS", 5)
    partitioned_df = (
        spark.range(100)
        .selectExpr("id", "int(id % 3) AS tile")
        .repartitionById(3, "tile")
    )
    df = lineage.checkpoint_preserving_partitioning(partitioned_df, 3)
    df = lineage.checkpoint_preserving_partitioning(
        df.join(df.hint("merge"), ["id", "tile"]), 3
    )
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**5
    assert "Exchange" not in get_executed_plan(df.groupBy("tile").count())
    assert collect_sorted_rows(df) == [(n, n % 3) for n in range(100)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, options):
    options({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(scoring.pair_costs(spark, tiny_dir))
    assert "GreaterThan(x,0.0)" in plan
    assert "ReadSchema: struct<i:bigint,j:bigint,x:double>" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [scoring.dense_residual_pass, scoring.residual_matrices]
)
def test_dense_jobs_avoid_cross_joins(spark, tiny_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(job(spark, tiny_dir))
    )


def test_row_indices_and_prefix_sums_are_global_across_partitions(spark, options):
    options({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS id").repartition(5)
    indexed = ordering.index_rows(df, [desc("id")], base=1)
    assert len(get_partition_sizes(indexed)) > 1
    assert collect_sorted_rows(indexed) == [(n, 1000 - n) for n in range(1000)]
    prefix_sums, grand_total = ordering.with_exclusive_prefix_sum(
        df, ["id"], "id", "before"
    )
    assert collect_sorted_rows(prefix_sums) == [(n, sum(range(n))) for n in range(1000)]
    assert grand_total == sum(range(1000))
    assert "SinglePartition" not in get_executed_plan(prefix_sums)


def test_checkpoint_and_count_returns_zero_for_statically_empty_dataframe(spark):
    assert (
        lineage.checkpoint_and_count(create_small_dataframe(spark, [], "id bigint"))[1]
        == 0
    )


def test_pickled_task_runs_without_package_installed():
    def task():
        vectors = pa.table({"id": [1, 2], "vec": [[1.0], [2.0]]})
        return Ranking(dim=1, n=1).compare(vectors, vectors)["item_id"].to_pylist()

    hide_package = "import pickle, sys; sys.modules['coembed'] = None"
    script = f"{hide_package}; print(pickle.load(sys.stdin.buffer)())"
    worker = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        capture_output=True,
    )
    assert worker.stdout.strip() == b"[2, 2]", worker.stderr


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master, configured_dir=None):
        recorded_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=recorded_dirs.append,
        )
        conf = SimpleNamespace(get=lambda *_: configured_dir)
        return SimpleNamespace(sparkContext=context, conf=conf), recorded_dirs

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_shared_folder(make_fake_session("yarn")[0])
    with pytest.raises(ValueError, match="on one machine"):
        lineage.get_shared_folder(make_fake_session("yarn", "file:///scratch")[0])
    cluster_session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert (
        [lineage.get_shared_folder(cluster_session)]
        == recorded_dirs
        == ["hdfs:///shared"]
    )
    local_session, recorded_dirs = make_fake_session("local[2]")
    assert [lineage.get_shared_folder(local_session)] == recorded_dirs
