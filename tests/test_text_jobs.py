"""Tests for reading, ingesting and training on text files. The malformed lines are synthetic."""

import random
from collections import Counter

import pytest
from numpy.testing import assert_allclose

from coembed import cli
from coembed.jobs.ingest import ingest_triple_files
from coembed.operators.parameters import STATE_COLUMNS, id_range, init_model
from coembed.sources.triples import (
    LineFormat,
    MalformedLinesError,
    count_lines_by_status,
    read_cooccurrences,
    read_numbered_lines,
)
from tests import plain_model
from tests.support import collect_sorted_rows

FILES = {
    "a.txt": [
        "1 2 10.0",
        "1 2 10",
        "",
        "2 1 1e2",
        "3000000000 2 1.5",
        "1  2 3.0",
        "2 1 NaN",
    ],
    "b.txt": ["1 2 0.5", "3 3 250", "0 1 4", 'a "2 3.0', "1 2 3.0\r"],
}
CELLS = {(1, 2): 20.5, (2, 1): 100.0, (3, 3): 250.0, (3_000_000_000, 2): 1.5}
BAD_LINES = [
    ("0 1 4", "id_not_positive"),
    ("1  2 3.0", "field_count"),
    ("1 2 3.0\r", "count_text"),
    ("2 1 NaN", "count_not_finite"),
    ('a "2 3.0', "id_text"),
]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name).write_text("\n".join(lines))
    return folder


def test_reader_skips_value_validation_and_counts_malformed_lines(spark, inbox):
    entries, n_malformed = read_cooccurrences(spark, str(inbox))
    assert n_malformed == 3
    assert Counter(row.file_id[-5:] for row in entries.collect()) == {
        "a.txt": 5,
        "b.txt": 3,
    }
    with pytest.raises(MalformedLinesError, match="3 malformed lines"):
        read_cooccurrences(spark, str(inbox), strict=True)


def test_strict_reader_accepts_valid_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "clean.txt").write_bytes(b"1 2 3\r\n\r\n4 5 6.5\r\n")
    scan = read_cooccurrences(
        spark, f"{tmp_path}/clean.txt", strict=True, line_end="\r\n"
    )
    assert collect_sorted_rows(scan.entries.drop("file_id")) == [
        (1, 2, 3.0),
        (4, 5, 6.5),
    ]


def test_part_files_in_one_partition_count_as_one_file(spark, tmp_path):
    partition_dir = tmp_path / "inbox" / "file_id=7"
    partition_dir.mkdir(parents=True)
    for name in ("part-0", "part-1"):
        (partition_dir / name).write_text("1 2 3")
    result = ingest_triple_files(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    assert collect_sorted_rows(result.cells) == [(1, 2, 6.0, 2, 1)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, options):
    options(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    for name in ("a", "b", "c"):
        (tmp_path / name).write_text("\n".join(map(str, range(1, 301))))
    lines = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert [line[1:] for line in lines] == [(n, str(n)) for n in range(1, 301)] * 3


def test_cli_audit_reports_first_line_number_per_status(spark, inbox, tmp_path):
    cli.main(["audit", str(inbox / "a.txt"), str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/faults").drop("file_id")
    ) == [
        ("blank", 1, 3),
        ("count_not_finite", 1, 7),
        ("field_count", 1, 6),
        ("good", 4, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/schemas").first().i_type == "bigint"


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, inbox, tmp_path):
    output = tmp_path / "out"
    first_run = ingest_triple_files(spark, str(inbox), str(output))
    assert {row[:2]: row[2] for row in collect_sorted_rows(first_run.cells)} == CELLS
    assert collect_sorted_rows(first_run.cells)[0] == (1, 2, 20.5, 3, 2)
    assert collect_sorted_rows(first_run.quarantine.drop("file_id")) == BAD_LINES
    assert first_run.n_lines == {"good": 6, "blank": 1, "quarantined": 5}

    files = set(output.rglob("*"))
    assert collect_sorted_rows(
        ingest_triple_files(spark, str(inbox), str(output)).cells
    ) == collect_sorted_rows(first_run.cells)
    assert set(output.rglob("*")) == files

    (inbox / "c.txt").write_text("1 2 1")
    assert collect_sorted_rows(
        ingest_triple_files(spark, str(inbox), str(output)).cells
    )[0][2:] == (21.5, 4, 3)
    assert set(output.rglob("*")) > files


@pytest.mark.parametrize(
    ("flags", "cells"),
    [
        ("--crlf", {(1, 2): 3.0, (2, 2): 5.0}),
        ("--extra-fields", {(1, 2): 7.0, (2, 2): 5.0}),
        ("--crlf --extra-fields --mirror", {(1, 2): 10.0, (2, 1): 10.0, (2, 2): 10.0}),
    ],
)
def test_cli_train_applies_format_flags_to_raw_files(spark, tmp_path, flags, cells):
    (tmp_path / "raw").write_bytes(
        b"1 2 3\r\n\r\n1 2 7 more\r\n2 2 5\n1 2 9\r\r\n1 2\r\n"
    )
    cli.main(
        ["train", f"{tmp_path}/raw", str(tmp_path), "--iterations", "1", *flags.split()]
    )
    initial = plain_model.index_by_id(init_model(id_range(spark, 2)).toArrow())
    saved = spark.read.parquet(f"{tmp_path}/model")
    plain_model.assert_same_model(
        saved, plain_model.step(initial, cells), STATE_COLUMNS
    )


def test_reader_and_audit_agree_on_byte_order_marks(spark, tmp_path):
    (tmp_path / "marked").write_text("\ufeff1 2 3\n\ufeff4 5 6\n", "utf-8")
    entries, n_malformed = read_cooccurrences(spark, f"{tmp_path}/marked")
    status_counts = count_lines_by_status(
        read_numbered_lines(spark, f"{tmp_path}/marked")
    ).drop("file_id")
    assert (entries.count(), n_malformed) == (1, 1)
    assert collect_sorted_rows(status_counts) == [("good", 1, 1), ("id_text", 1, 2)]


def test_cli_trains_with_fixed_vocabulary(spark, inbox, tmp_path):
    options = "--dim 2 --vocab-size 5 --iterations 1 --start uniform".split()
    cli.main(["train", str(inbox), str(tmp_path), *options])
    model = spark.read.parquet(f"{tmp_path}/model")
    assert collect_sorted_rows(model.selectExpr("id", "size(w)")) == [
        (n, 2) for n in range(1, 6)
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("file_id")
    )
    assert ("3000000000 2 1.5", "id_out_of_range") in quarantined


def test_cli_lists_and_runs_builtin_jobs(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "matrix_shape" in capsys.readouterr().out
    cli.main(["run", "matrix_shape", tiny_dir, "--result", f"{tmp_path}/shapes"])
    assert spark.read.parquet(f"{tmp_path}/shapes").count() == 4
    with pytest.raises(SystemExit, match="--output"):
        cli.main(["run", "resume_training", tiny_dir])
