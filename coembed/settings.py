"""Settings for a training run."""

from __future__ import annotations

import math
from dataclasses import dataclass

UPDATE_RULES = ("standard", "lagged")
INIT_DISTRIBUTIONS = ("normal", "uniform")


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for model size, initialization, weighting and optimization.

    Attributes:
        dim: Dimension of the word and context vectors.
        eta: Learning rate.
        x_max: Count at which a cell's weight reaches its cap of 1.
        alpha: Exponent of the weighting function below that cap.
        iterations: Number of full-batch updates.
        rule: ``"standard"`` or ``"lagged"``; see :mod:`coembed.operators.adagrad`.
        start: Initial vector distribution: standard ``"normal"``, or ``"uniform"`` on [0, 1).
        tied: Whether each id is initialized with identical word and context vectors.
        seed: Seed for all random number generation.
    """

    dim: int = 4
    eta: float = 0.05
    x_max: float = 100.0
    alpha: float = 0.75
    iterations: int = 3
    rule: str = "standard"
    start: str = "normal"
    tied: bool = False
    seed: int = 8

    def __post_init__(self) -> None:
        for name in ("dim", "eta", "x_max", "iterations"):
            if not 0 < getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be positive and finite, not {getattr(self, name)}"
                )
        if not 0 <= self.alpha < math.inf:
            raise ValueError(f"alpha must be finite and at least 0, not {self.alpha}")
        if self.rule not in UPDATE_RULES:
            raise ValueError(f"rule must be one of {UPDATE_RULES}, not {self.rule!r}")
        if self.start not in INIT_DISTRIBUTIONS:
            raise ValueError(
                f"start must be one of {INIT_DISTRIBUTIONS}, not {self.start!r}"
            )


DEFAULTS = Settings()
