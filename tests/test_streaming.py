"""Streaming jobs match a single-pass computation regardless of micro-batch boundaries."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException, StreamingQueryException

from coembed.operators.parameters import STATE_COLUMNS
from coembed.queries.common_sql import VALID_TRIPLES
from coembed.queries.inputs import Inputs
from coembed.sources.manifest import Manifest
from coembed.sources.tables import read_table_stream
from coembed.sources.triples import read_lines_stream
from coembed.streaming import (
    CostMonitor,
    DailyTraining,
    DailyWordCounts,
    PairScorer,
    TripleFileTotals,
)
from tests import plain_model
from tests.support import run_sql, collect_sorted_rows


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def deliver(spark, awkward_dir, inbox):
    """Write a table to the inbox in chunks, yielding a streaming DataFrame after each write."""

    def write_chunks(name, *split_offsets):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for start, end in zip((0, *split_offsets), (*split_offsets, len(table))):
            pq.write_table(table[start:end], inbox / f"{start}.parquet")
            yield read_table_stream(spark, str(inbox), name)

    return write_chunks


@pytest.fixture
def usable(awkward_dir):
    return collect_sorted_rows(
        run_sql(awkward_dir, f"WITH {VALID_TRIPLES} FROM usable")
    )


@pytest.fixture
def cells_by_day(usable):
    daily_cells = defaultdict(Counter)
    for i, j, x, _, arrived_at in usable:
        daily_cells[arrived_at.date()][i, j] += x
    return dict(sorted(daily_cells.items()))


def test_late_rows_update_totals_for_their_event_date(spark, deliver, usable, tmp_path):
    for stream in deliver("cooccurrences", 100, 450):
        job = DailyWordCounts(spark, str(tmp_path)).catch_up(stream)
    expected = defaultdict(lambda: (0, 0, 0))
    for i, _, x, counted_at, arrived_at in usable:
        key = (counted_at or arrived_at).date(), i
        is_late = arrived_at - (counted_at or arrived_at) > timedelta(hours=24)
        expected[key] = tuple(map(sum, zip(expected[key], (1, is_late, x))))
    assert collect_sorted_rows(job.read()) == sorted(
        key + totals for key, totals in expected.items()
    )


def test_updated_cell_replaces_its_previous_cost(
    spark, inputs, deliver, cells_by_day, tmp_path
):
    for stream in deliver("cooccurrences", 50, 100):
        job = CostMonitor(spark, str(tmp_path), inputs.model()).catch_up(stream)
    model = plain_model.load_model(inputs.folder)
    totals = Counter()
    n_previous = 0
    for row, (day, cells) in zip(
        collect_sorted_rows(job.read()), cells_by_day.items(), strict=True
    ):
        totals.update(cells)
        costs = plain_model.compute_cell_costs(model, totals)
        assert row[:3] == (day, len(costs), len(costs) - n_previous)
        assert row[3] == pytest.approx(sum(costs.values()), rel=1e-10)
        n_previous = len(costs)
    with pytest.raises(PySparkException, match="in order of arrived_at"):
        job.absorb(inputs.triples(), 3)


def test_daily_training_processes_only_complete_days_exactly_once(
    spark, inputs, deliver, cells_by_day, tmp_path
):
    progress = []
    for stream in deliver("cooccurrences", 100, 350):
        job = DailyTraining(spark, str(tmp_path), inputs.model()).catch_up(stream)
        progress.append(job.trained_through)
    assert progress == [None, "2025-03-03", "2025-03-04"]
    job.flush()
    job.flush()
    expected = plain_model.load_model(inputs.folder)
    for cells in cells_by_day.values():
        expected = plain_model.step(expected, cells)
    plain_model.assert_same_model(job.read(), expected, STATE_COLUMNS)
    with pytest.raises(ValueError, match="has learned from"):
        job.absorb(inputs.triples(), 3)


def test_daily_training_recovers_from_mid_batch_crash_without_skipping_days(
    spark, inputs, deliver, cells_by_day, tmp_path, monkeypatch
):
    (stream,), original_commit = deliver("cooccurrences"), Manifest.commit

    def failing_commit(manifest, **changes):
        if changes.get("trained_through") == "2025-03-04":
            raise OSError("power cut")
        original_commit(manifest, **changes)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Manifest, "commit", failing_commit)
        DailyTraining(spark, str(tmp_path), inputs.model()).catch_up(stream)
    job = DailyTraining(spark, str(tmp_path), inputs.model())
    assert job.trained_through == "2025-03-03"
    expected = plain_model.load_model(inputs.folder)
    for cells in list(cells_by_day.values())[:2]:
        expected = plain_model.step(expected, cells)
    plain_model.assert_same_model(job.catch_up(stream).read(), expected, STATE_COLUMNS)


@pytest.mark.usefixtures("either_plan")
def test_pair_scorer_emits_one_response_per_request(spark, inputs, deliver, tmp_path):
    for stream in deliver("pair_requests", 30, 80):
        job = PairScorer(spark, str(tmp_path), inputs.model()).catch_up(stream)
    responses = collect_sorted_rows(job.read())
    model = plain_model.load_model(inputs.folder)
    requests = inputs.table("pair_requests").drop("requested_at").distinct()
    assert [response[:3] for response in responses] == collect_sorted_rows(requests)
    for _, i, j, status, score in responses:
        if i in model and j in model:
            assert (status, score) == (
                "scored",
                pytest.approx(plain_model.score(model, i, j)),
            )
        else:
            assert (status, score) == (
                "null_id" if None in (i, j) else "unknown_id",
                None,
            )


def test_totals_can_be_read_while_the_stream_runs(spark, inbox, tmp_path):
    job = TripleFileTotals(spark, f"{tmp_path}/job")
    query = job.start(
        read_lines_stream(spark, str(inbox)), processingTime="100 milliseconds"
    )
    try:
        for n in (1, 2):
            (tmp_path / "draft").write_text("1 2 100")
            (tmp_path / "draft").rename(inbox / f"{n}.txt")
            while job.manifest.state.get("batch") != n - 1:
                query.processAllAvailable()
            assert collect_sorted_rows(job.read()) == [(1, 2, 100.0 * n, n, 1.0)]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_ingested(spark, inbox, tmp_path):
    (inbox / "new").write_text("1 2 60")
    job = TripleFileTotals(spark, str(tmp_path)).catch_up(
        read_lines_stream(spark, str(inbox))
    )
    (inbox / "old").write_text("1 2 40")
    os.utime(inbox / "old", (1e9, 1e9))
    assert collect_sorted_rows(
        job.catch_up(read_lines_stream(spark, str(inbox))).read()
    ) == [(1, 2, 100.0, 2, 1.0)]


@pytest.mark.parametrize("crash", ["before the commit", "after the commit"])
def test_files_are_ingested_exactly_once_after_crash(
    spark, inbox, tmp_path, monkeypatch, crash
):
    # The malformed lines are synthetic test data.
    for name, text in {
        "a": "1 2 60\n\n1 2",
        "b": "1 2 60\n3 1 6.25",
        "c": "x y z",
    }.items():
        (inbox / name).write_text(text)
    stream = read_lines_stream(spark, str(inbox), files_per_batch=1)
    original_commit = Manifest.commit

    def failing_commit(manifest, **changes):
        if changes["batch"] == 0 or crash == "after the commit":
            original_commit(manifest, **changes)
        if changes["batch"] == 1:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Manifest, "commit", failing_commit)
        TripleFileTotals(spark, str(tmp_path)).catch_up(stream)
    job = TripleFileTotals(spark, str(tmp_path)).catch_up(stream)
    assert_allclose(
        collect_sorted_rows(job.read()), [(1, 2, 120, 2, 1), (3, 1, 6.25, 1, 0.125)]
    )
    quarantined = collect_sorted_rows(job.quarantine().drop("file_id"))
    assert quarantined == [("1 2", "field_count"), ("x y z", "id_text")]
