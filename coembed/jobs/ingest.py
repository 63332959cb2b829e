"""Jobs that ingest counts into validated tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.operators.entries import validate_entries
from coembed.plans.lineage import run_with_metrics, save
from coembed.plans.parallel import run_concurrently
from coembed.sources import triples
from coembed.sources.manifest import Manifest
from coembed.sources.tables import CELLS_SCHEMA

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The output tables of an ingest, with counts of good, blank and quarantined lines."""

    cells: DataFrame
    quarantine: DataFrame
    n_lines: dict[str, int]


def ingest_triple_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: triples.LineFormat = triples.LineFormat(),
) -> IngestResult:
    """Aggregate valid lines of text triple files into cells and quarantine invalid ones unchanged.

    Each cell records its number of source lines and files. Both tables are committed atomically.
    Rerunning on the same files is a no-op; if files were added, changed or removed, or
    ``line_format`` differs, both tables are rebuilt as a new version.
    """
    manifest = Manifest(spark, output_path)
    fingerprint = [*_fingerprint_files(spark, input_path), *line_format]
    if manifest.state.get("fingerprint") != fingerprint:
        lines = triples.classify_lines(
            triples.read_lines(spark, input_path), None, line_format
        )
        cells, (quarantine, n_lines) = run_concurrently(
            spark,
            lambda: manifest.write(
                "cells", _aggregate_lines(triples.filter_valid_lines(lines))
            ),
            lambda: _write_quarantine(manifest, lines),
        )
        manifest.commit(
            fingerprint=fingerprint, cells=cells, quarantine=quarantine, lines=n_lines
        )
        log.info("lines ingested from %s: %s", input_path, n_lines)
    if not manifest.state["lines"]["good"]:
        log.warning("no good line at %s; the reasons are in the quarantine", input_path)
    log.info("the cells are at %s", manifest.folder.path(manifest.state["cells"]))
    return IngestResult(
        manifest.read(
            f"{CELLS_SCHEMA}, n_lines bigint, n_files bigint", manifest.state["cells"]
        ),
        manifest.read(triples.QUARANTINE_SCHEMA, manifest.state["quarantine"]),
        manifest.state["lines"],
    )


def split_entries(entries: DataFrame, ids: DataFrame, output_path: str) -> DataFrame:
    """Write typed triples unchanged, with their validation ``status``, and return the saved table.

    The ``outcome=accepted`` and ``outcome=quarantined`` partitions are written in a single pass.
    """
    outcome = "IF(status = 'accepted', 'accepted', 'quarantined') AS outcome"
    return save(
        validate_entries(entries, ids).selectExpr("*", outcome),
        output_path,
        ["outcome"],
    )


def _write_quarantine(
    manifest: Manifest, lines: DataFrame
) -> tuple[str, dict[str, int]]:
    """Write the invalid lines and count all lines by outcome in the same pass."""
    return run_with_metrics(
        lines,
        lambda df: manifest.write("quarantine", triples.filter_invalid_lines(df)),
        good="count_if(status = 'good')",
        blank="count_if(status = 'blank')",
        quarantined="count_if(status NOT IN ('good', 'blank'))",
    )


def _aggregate_lines(valid_lines: DataFrame) -> DataFrame:
    # Hash the file path, which would otherwise dominate the shuffle size.
    return valid_lines.groupBy("i", "j").agg(
        expr("sum(x) AS x"),
        expr("count(1) AS n_lines"),
        expr("count(DISTINCT xxhash64(file_id)) AS n_files"),
    )


def _fingerprint_files(spark: SparkSession, path: str) -> list[int | None]:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(files.selectExpr("count(1)", digest).collect()[0])
