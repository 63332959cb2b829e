"""Leading singular values of a sparse matrix, computed by randomized subspace iteration.

See Halko, Martinsson and Tropp (2011). The basis is a table with one short vector per row or
column of the matrix; only its small Gram matrix is collected to the driver.
"""

from __future__ import annotations

import logging
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import draws, vectors
from coembed.operators.row_matrix import collect_moments, multiply_by_matrix
from coembed.plans.lineage import checkpoint, run_with_metrics
from coembed.plans.tiling import OTHER_SIDE, tile_by_grid

log = logging.getLogger(__name__)

# Extra basis vectors beyond the number requested, to speed up convergence.
OVERSAMPLING = 12
# Squared singular values below this fraction of the largest are treated as rounding error.
RANK_CUTOFF = 1e-13
# Count matrices converge in under ten passes; those with no spectral gap can take a few hundred.
MAX_PASSES = 1000


class Spectrum(NamedTuple):
    """The largest singular values in descending order, and the squared Frobenius norm."""

    values: list[float]
    total_squares: float


def leading_singular_values(
    matrix: DataFrame, n: int, tolerance: float = 0.002, seed: int = 0
) -> Spectrum:
    """Find the ``n`` largest singular values of a matrix ``(i, j, val)``; 0 beyond its rank.

    Each pass multiplies an orthonormal basis by the matrix or its transpose. The estimates converge
    from below, and iteration stops when the estimated relative error is within ``tolerance``.
    """
    subspace_dim = n + OVERSAMPLING
    matrix, metrics = run_with_metrics(
        matrix, checkpoint, n_cells="count(1)", squares="sum(val * val)"
    )
    if not metrics["squares"]:
        return Spectrum([0.0] * n, 0.0)
    product_expr = expr(f"{vectors.weighted_sum('val', 'vec', subspace_dim)} AS vec")
    random_basis_expr = vectors.build_vector(
        subspace_dim, lambda k: f"{draws.uniform(seed, 'basis', 'j', k)} - 0.5D"
    )
    estimates = []
    with tile_by_grid(matrix, metrics["n_cells"], subspace_dim, streamed=True) as tiles:
        terms = tiles.cells.selectExpr("*", f"{random_basis_expr} AS vec")
        for iteration, key in enumerate(islice(cycle(OTHER_SIDE), MAX_PASSES)):
            projected = checkpoint(terms.groupBy(key).agg(product_expr))
            eigenvalues, eigenvectors = np.linalg.eigh(
                collect_moments(projected, subspace_dim).gram
            )
            singular_values = np.sqrt(
                np.where(eigenvalues > RANK_CUTOFF * eigenvalues[-1], eigenvalues, 0)
            )
            # Skip the first pass: the random initial basis gives no meaningful estimate.
            if iteration:
                estimates.append(singular_values[::-1][:n])
                log.info("pass %d: singular values %s", iteration, estimates[-1])
            if _has_converged(estimates, tolerance):
                return Spectrum(estimates[-1].tolist(), metrics["squares"])
            basis = multiply_by_matrix(
                projected,
                eigenvectors / np.where(singular_values > 0, singular_values, np.inf),
            )
            terms = tiles.join(tiles.cells, basis, key)
    raise ArithmeticError(
        f"the singular values did not settle within {MAX_PASSES} passes"
    )


def _has_converged(estimates: list[np.ndarray], tolerance: float) -> bool:
    """Check convergence by extrapolating each value's last two deltas as a geometric series."""
    if len(estimates) < 3:
        return False
    prev_delta, delta = np.abs(np.diff(estimates[-3:], axis=0))
    max_error = tolerance * estimates[-1]
    is_stable = delta <= 1e-3 * max_error
    is_within_tolerance = (delta <= 2 * max_error) & (
        delta * delta <= max_error * (prev_delta - delta)
    )
    return bool(np.all(is_stable | is_within_tolerance))
