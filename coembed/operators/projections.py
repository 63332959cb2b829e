"""Linear transforms fitted and applied to a tall-and-skinny table of vectors ``(id, vec)``.

Fitting needs only the table's moments, which are computed in one pass and have a small, fixed size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from coembed.functions import vectors
from coembed.operators.row_matrix import collect_moments, multiply_by_matrix

# Variances below tol * largest variance or tol**2 * ||mean||**2 are treated as rounding error.
NOISE_TOLERANCE = 1e-13


def principal_components(df: DataFrame, dim: int, n_components: int) -> DataFrame:
    """Project centered vectors onto their principal components.

    Returns each vector's ``val`` along component ``k`` and that component's explained variance
    ratio, ``variance_share``. Components are sorted by descending variance and signed so that
    their largest-magnitude loading is positive.
    """
    moments = collect_moments(df, dim)
    variances, components = _eigendecompose(moments.covariance, moments.mean)
    components = components[:, :n_components]
    max_abs_rows = np.abs(components).round(12).argmax(axis=0)
    components = components * np.sign(
        components[max_abs_rows, np.arange(components.shape[1])]
    )
    variance_ratios = vectors.literal(variances[:n_components] / (variances.sum() or 1))
    return (
        multiply_by_matrix(df, components, before=-moments.mean)
        .selectExpr("id", "posexplode(vec) AS (k, val)")
        .selectExpr("*", f"{variance_ratios}[k] AS variance_share")
    )


def align_vectors(
    df: DataFrame, dim: int, targets: DataFrame, target_dim: int
) -> DataFrame:
    """Map ``df`` into the space of ``targets`` using a least-squares fit on their shared ids.

    Each row gets ``is_shared``, its ``mapped`` vector and, if shared, that vector's ``distance``
    from its target. If the affine fit is not unique, the minimum-norm matrix is used. The result
    is empty if there are no shared ids.
    """
    joined = df.join(targets.selectExpr("id", "vec AS target"), "id", "left")
    shared = joined.filter("target IS NOT NULL").selectExpr(
        "concat(vec, target) AS vec"
    )
    n_shared, mean, _, covariance = collect_moments(shared, dim + target_dim)
    variances, eigenvectors = _eigendecompose(covariance[:dim, :dim], mean[:dim])
    eigenvectors = eigenvectors[:, variances > 0]
    variances = variances[variances > 0]
    matrix = eigenvectors / variances @ eigenvectors.T @ covariance[:dim, dim:]
    return (
        multiply_by_matrix(
            joined.filter(f"{n_shared} > 0"),
            matrix,
            before=-mean[:dim],
            after=mean[dim:],
        )
        .selectExpr("*", f"{vectors.elementwise('vec', 'target', '-')} AS miss")
        .selectExpr(
            "id",
            "target IS NOT NULL AS is_shared",
            "vec AS mapped",
            f"sqrt({vectors.dot('miss', 'miss', target_dim)}) AS distance",
        )
    )


def _eigendecompose(
    covariance: np.ndarray, mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues, zeroed below the noise floor, and eigenvectors as columns."""
    variances, eigenvectors = np.linalg.eigh(covariance)
    noise_floor = max(
        NOISE_TOLERANCE * variances[-1], NOISE_TOLERANCE**2 * (mean @ mean)
    )
    return np.where(variances > noise_floor, variances, 0)[::-1], eigenvectors[:, ::-1]
