"""Tests for the outputs that batch jobs write to disk."""

import math
from datetime import date

import pytest

from coembed import cli
from coembed.jobs.deliveries import IncrementalCounts
from coembed.operators.entries import sum_cells
from coembed.queries import counts, counts_sql, models
from coembed.queries.inputs import Inputs
from coembed.sources.manifest import Manifest
from coembed.sources.tables import create_small_dataframe
from coembed.sources.upserts import UpsertTable
from tests.support import (
    assert_same_table,
    get_executed_plan,
    run_sql,
    collect_sorted_rows,
)


def test_validation_preserves_all_rows(spark, awkward_dir, tmp_path):
    counts.validate_entries(spark, awkward_dir, f"{tmp_path}/rows")
    accepted = spark.read.parquet(f"{tmp_path}/rows/outcome=accepted")
    quarantined = spark.read.parquet(f"{tmp_path}/rows/outcome=quarantined")
    assert collect_sorted_rows(accepted.select("status").distinct()) == [("accepted",)]
    assert quarantined.select("status").distinct().count() == 5
    expected = run_sql(awkward_dir, "FROM cooccurrences")
    assert_same_table(accepted.union(quarantined).drop("status"), expected)


def test_text_export_round_trips_doubles_exactly(spark, awkward_dir, tmp_path):
    exported = models.export_word_vectors(spark, awkward_dir, str(tmp_path))
    text = "".join(
        part.read_text("utf-8") for part in (tmp_path / "text").glob("part-*")
    )
    lines = (line.split(" ") for line in text.splitlines())
    parsed_rows = [
        (label, list(map(float, components))) for label, *components in lines
    ]
    assert sorted(parsed_rows) == collect_sorted_rows(exported.select("label", "vec"))


def test_model_shards_contain_complete_rows(spark, awkward_dir, tmp_path):
    models.bucket_ids(spark, awkward_dir, str(tmp_path))
    for subdir, id_predicate in (
        ("shards/bucket=2", "BETWEEN 19 AND 27"),
        ("rejected", "= 0"),
    ):
        expected = run_sql(awkward_dir, f"FROM model_state WHERE id {id_predicate}")
        assert_same_table(spark.read.parquet(f"{tmp_path}/{subdir}"), expected)


def test_cell_shards_and_rejected_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    shards = counts.bucket_pairs(spark, awkward_dir, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() == 11
    combined = shards.drop("bucket").union(sum_cells(rejected))
    assert collect_sorted_rows(combined) == collect_sorted_rows(
        Inputs(spark, awkward_dir).cells()
    )


def test_renumbering_writes_contiguous_id_mapping(spark, awkward_dir, tmp_path):
    counts.renumber_by_frequency(spark, awkward_dir, f"{tmp_path}/mapping")
    mapping = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mapping").select("new_id", "id")
    )
    assert mapping[0] == (1, 1)
    assert [new_id for new_id, _ in mapping] == list(range(1, len(mapping) + 1))


def test_incremental_merge_is_exactly_once_after_crash_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    triples = Inputs(spark, awkward_dir).triples()
    assert IncrementalCounts(spark, str(tmp_path)).merge(triples, at_most=1) == [
        "2025-03-03"
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Manifest, "commit", lambda *_, **__: 1 / 0)
        IncrementalCounts(spark, str(tmp_path)).merge(triples)

    table = IncrementalCounts(spark, str(tmp_path))
    assert collect_sorted_rows(table.read().select("last_day").distinct()) == [
        (date(2025, 3, 3),)
    ]
    assert table.merge(triples) == ["2025-03-04", "2025-03-05"]
    assert table.merge(triples.filter("to_date(arrived_at) = '2025-03-04'")) == []
    assert_same_table(
        table.read(), run_sql(awkward_dir, counts_sql.MERGE_COUNT_DELIVERIES)
    )


def test_predicate_pushdown_skips_merged_days(spark, awkward_dir, tmp_path, options):
    options({"spark.sql.maxMetadataStringLength": 1000})
    triples = Inputs(spark, awkward_dir).triples()
    table = IncrementalCounts(spark, str(tmp_path))
    assert table.merge(triples.filter("day(arrived_at) != 4")) == [
        "2025-03-03",
        "2025-03-05",
    ]
    pushed_filters = get_executed_plan(table.pending(triples)).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThanOrEqual(arrived_at,2025-03-04T00:00)" in pushed_filters
    assert "LessThan(arrived_at,2025-03-05T00:00)" in pushed_filters
    assert table.merge(triples) == ["2025-03-04"]


def test_superseded_excludes_tables_needed_by_readers_or_writers(
    spark, tmp_path, capsys
):
    manifest = Manifest(spark, str(tmp_path))
    df = spark.range(1).selectExpr("id", "id AS day")
    day_partitions = manifest.write_partitions("days", df, "day")
    versions = []
    for _ in range(3):
        versions.append(manifest.write("model", df))
        manifest.commit(days=day_partitions, model=versions[-1])
    manifest.write("model", df)
    assert manifest.superseded() == [f"{tmp_path}/{name}" for name in versions[:2]]
    cli.main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.split() == [f"{tmp_path}/{versions[0]}"]


def test_upserts_compact_small_parts_without_rewriting_large_part(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    schema = "id bigint, n bigint"
    table = UpsertTable(manifest, "totals", schema, ["id"], {"n": "sum"})
    manifest.commit(**table.upsert(spark.range(20_000).selectExpr("id", "1L AS n")))
    large_part = manifest.state["totals"][0]
    for _ in range(12):
        manifest.commit(
            **table.upsert(create_small_dataframe(spark, [(7, 1), (-1, 1)], schema))
        )
    assert manifest.state["totals"][0] == large_part
    assert len(manifest.state["totals"]) <= 2 + math.log2(12)
    assert collect_sorted_rows(table.read().filter("n > 1")) == [(-1, 12), (7, 13)]
    assert table.read().count() == 20_001


def test_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first_writer = Manifest(spark, str(tmp_path))
    second_writer = Manifest(spark, str(tmp_path))
    first_writer.commit(owner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(owner="second")
    assert Manifest(spark, str(tmp_path)).state["owner"] == "first"
