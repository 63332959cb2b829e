"""Checkpointed training that can resume after a Spark application failure."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from coembed.plans.lineage import run_with_metrics
from coembed.settings import Settings
from coembed.sources.manifest import Manifest
from coembed.sources.tables import CELLS_SCHEMA, MODEL_SCHEMA
from coembed.training.trainer import Trainer, TrainingRun, report_cost


def train_restartable(
    cells: DataFrame,
    start: DataFrame,
    folder: str,
    settings: Settings,
    stop_after: int | None = None,
) -> TrainingRun:
    """Train, committing the model and the cost to ``folder`` after every iteration.

    A later call resumes from the last committed iteration, or is a no-op if the run is complete.
    The cells are snapshotted with the run, so a restart trains on the same counts even if the
    source table has grown. ``iterations`` is the only setting that may change between calls.

    Args:
        stop_after: Stop early after this iteration, e.g. ahead of a maintenance window.
    """
    manifest = Manifest(cells.sparkSession, folder)
    fixed_settings = {
        name: value for name, value in asdict(settings).items() if name != "iterations"
    }
    if "cells" not in manifest.state:
        snapshot_name, metrics = run_with_metrics(
            cells, partial(manifest.write, "cells"), n_cells="count(1)"
        )
        manifest.commit(
            cells=snapshot_name,
            n_cells=metrics["n_cells"],
            settings=fixed_settings,
            costs=[],
        )
    if manifest.state["settings"] != fixed_settings:
        raise ValueError(
            f"the run at {folder} was begun with {manifest.state['settings']}"
        )

    def load_latest_model() -> DataFrame:
        name = manifest.state.get("model")
        return manifest.read(MODEL_SCHEMA, name) if name else start

    last_iteration = (
        settings.iterations
        if stop_after is None
        else min(settings.iterations, stop_after)
    )
    if pending_iterations := range(
        len(manifest.state["costs"]) + 1, last_iteration + 1
    ):
        stored_cells = manifest.read(CELLS_SCHEMA, manifest.state["cells"])
        with Trainer(stored_cells, settings, manifest.state["n_cells"]) as trainer:
            # Reload the model only on restart, since a model read from files must be reshuffled.
            model = trainer.routed(load_latest_model())
            for iteration in pending_iterations:
                model, cost = trainer.step(model)
                costs = [*manifest.state["costs"], report_cost(iteration, cost)]
                manifest.commit(
                    model=manifest.write("model", trainer.unrouted(model)), costs=costs
                )
    return TrainingRun(load_latest_model(), manifest.state["costs"])
