"""Checkpointed corpus pipeline that resumes an interrupted run after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coembed.llm.frames import releasing_shuffles
from coembed.llm.tables import read_documents
from coembed.sources.manifest import Manifest
from coembed.sources.tables import create_small_dataframe

# A stage takes the session, the previous stage's output documents and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run named stages in order on the ``documents`` in ``data_dir`` and return the final result.

    Each result is written under ``output_dir`` and committed before the next stage reads it. A
    rerun skips committed stages, even if the documents have changed, and never reads partial output.
    Raises ``ValueError`` if ``output_dir`` was initialized with a different source or stage list.
    """
    manifest = Manifest(spark, output_dir)
    run_config = {
        "source": data_dir.rstrip("/"),
        "stages": [name for name, _ in stages],
    }
    if "recipe" not in manifest.state:
        manifest.commit(recipe=run_config, results=[])
    if manifest.state["recipe"] != run_config:
        raise ValueError(
            f"the run at {output_dir} was begun with {manifest.state['recipe']}"
        )

    def read_latest() -> DataFrame:
        if results := manifest.state["results"]:
            return spark.read.parquet(manifest.folder.path(results[-1]))
        return read_documents(spark, data_dir)

    for name, stage in stages[len(manifest.state["results"]) :]:
        result = stage(spark, read_latest(), data_dir)
        with releasing_shuffles(spark):
            table = manifest.write(name, result)
        manifest.commit(results=[*manifest.state["results"], table])
    return read_latest()


def list_completed_stages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each committed ``stage`` of a run, with the ``n_rows`` and ``path`` of its output."""
    manifest = Manifest(spark, output_dir)
    names = manifest.state.get("recipe", {}).get("stages", [])
    paths = map(manifest.folder.path, manifest.state.get("results", []))
    rows = [
        (position, name, spark.read.parquet(path).count(), path)
        for position, (name, path) in enumerate(zip(names, paths), 1)
    ]
    return create_small_dataframe(
        spark, rows, "place int, stage string, n_rows bigint, path string"
    )
