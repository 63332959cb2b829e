"""Expressions over numeric scalars."""

from __future__ import annotations

import math


def double(value: float) -> str:
    """Return a double literal; Spark would parse a bare ``0.75`` as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def round_for_stability(value: float) -> float:
    """Round off the low-order digits, which vary between runs of a distributed sum."""
    return float(f"{value:.6e}")


def is_finite(value: str) -> str:
    """True unless ``value`` is infinite or NaN, which Spark orders above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def is_valid_count(value: str) -> str:
    """True if ``value`` is positive and finite, and therefore has a finite logarithm."""
    return f"({value} > 0 AND {value} < double('inf'))"


def in_id_range(value: str, vocab_size: int) -> str:
    """True if ``value`` is in the range 1..``vocab_size``."""
    return f"({value} >= 1 AND {value} <= {vocab_size})"


def neg_log_count(count: str) -> str:
    """Return the negative log count, which is added to a pair's score to get its residual."""
    return f"-ln({count})"


def count_weight(count: str, x_max: float, alpha: float) -> str:
    """Return a cell's weight: ``(count / x_max) ** alpha``, or 1 for counts above ``x_max``."""
    return f"IF({count} > {double(x_max)}, 1D, pow({count} / {double(x_max)}, {double(alpha)}))"


def range_bucket(offset: str, range_size: int, n_buckets: int) -> str:
    """Map ``offset`` in 0..``range_size`` - 1 to an equal-width bucket using exact arithmetic."""
    sql_type = "bigint" if range_size * n_buckets < 2**63 else "decimal(20, 0)"
    return f"int(CAST({offset} AS {sql_type}) * {n_buckets} div {max(range_size, 1)})"
