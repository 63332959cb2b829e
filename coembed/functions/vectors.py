"""Expressions over array columns.

Short vectors are unrolled, which keeps them eligible for whole-stage code generation.
Long ones use higher-order functions, as their unrolled code would be too large for the JIT.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from coembed.functions.scalars import double, is_finite

UNROLL_LIMIT = 16

Component = Callable[[str], str]


def literal(values: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    return f"array({', '.join(map(double, values))})"


def build_vector(dim: int, component: Component) -> str:
    """Build a vector of length ``dim`` with ``component(k)`` at each index ``k``."""
    if dim > UNROLL_LIMIT:
        return f"transform(sequence(0, {dim - 1}), _k -> {component('_k')})"
    return f"array({', '.join(component(str(k)) for k in range(dim))})"


def weighted_sum(weight: str, vector: str, dim: int, power: int = 1) -> str:
    """Build an aggregate that sums ``(weight * vector[k]) ** power`` for each index ``k``."""
    terms = (" * ".join([f"({weight} * {vector}[{k}])"] * power) for k in range(dim))
    return f"array({', '.join(f'sum({term})' for term in terms)})"


def dot(left: str, right: str, dim: int) -> str:
    """Compute the dot product of two vectors of length ``dim``."""
    if dim > UNROLL_LIMIT:
        return f"aggregate({elementwise(left, right, '*')}, 0D, (_sum, _term) -> _sum + _term)"
    return f"({' + '.join(f'{left}[{k}] * {right}[{k}]' for k in range(dim))})"


def elementwise(left: str, right: str, operator: str) -> str:
    """Apply ``+``, ``-`` or ``*`` element-wise to two vectors of equal length."""
    return f"zip_with({left}, {right}, (_left, _right) -> _left {operator} _right)"


def l2_normalize(vector: str) -> str:
    """Scale a non-zero vector to unit L2 norm."""
    return (
        f"aggregate({vector}, 0D, (_sum, _v) -> _sum + _v * _v,"
        f" _sum -> transform({vector}, _v -> _v / sqrt(_sum)))"
    )


def is_nonzero(vector: str) -> str:
    """True if any component is non-zero."""
    return f"exists({vector}, _v -> _v != 0)"


def all_finite(vector: str, at_least: float | None = None) -> str:
    """True for a non-null vector of finite values, all >= ``at_least`` if given; never null."""
    meets_minimum = "true" if at_least is None else f"_v >= {double(at_least)}"
    return f"(forall({vector}, _v -> {is_finite('_v')} AND {meets_minimum}) IS TRUE)"


def is_valid_vector(vector: str, dim: int, at_least: float | None = None) -> str:
    """True if the vector has ``dim`` components and satisfies :func:`all_finite`; never null."""
    return f"({all_finite(vector, at_least)} AND size({vector}) = {dim})"
