"""Learn word and item vectors from co-occurrence counts on Apache Spark."""

import sys

from pyspark import cloudpickle
from coembed.operators.entries import sum_cells
from coembed.settings import Settings
from coembed.training.trainer import DivergenceError, Trainer, TrainingRun, train

# Pickle task-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DivergenceError",
    "Settings",
    "Trainer",
    "TrainingRun",
    "sum_cells",
    "train",
]
