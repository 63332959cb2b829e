"""Data quality checks and profiling for co-occurrence counts and saved models before training."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coembed.functions import vectors
from coembed.functions.scalars import double, in_id_range
from coembed.operators.entries import (
    IS_VALID_TRIPLE,
    filter_cells_by_ids,
    weighted_cells,
)
from coembed.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

# Gap detection is hierarchical: first within blocks of 2**16 ids, then across blocks, and so on.
GAP_BLOCK_BITS = 16
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2**13 HyperLogLog registers give a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13


class ShapeError(ValueError):
    """Raised when the model parameters do not form a square score matrix of the expected size."""


def require_square(model: DataFrame, dim: int, vocab_size: int | None = None) -> int:
    """Validate that the dot products and both bias terms have the same square shape.

    Logs each shape and returns the matrix size, which must equal ``vocab_size`` if provided.
    """
    n_ids, n_w, n_wc, n_b, n_bc = model.selectExpr(
        "count(1)",
        f"count_if(size(w) = {dim})",
        f"count_if(size(wc) = {dim})",
        "count(b)",
        "count(bc)",
    ).collect()[0]
    size = n_ids if vocab_size is None else vocab_size
    shapes = {
        "products": (n_w, n_wc),
        "word biases": (n_b, n_ids),
        "context biases": (n_ids, n_bc),
    }
    for term, shape in shapes.items():
        log.info("shape of the %s: %s", term, shape)
        if shape != (size, size):
            raise ShapeError(f"the {term} have the shape {shape}, not {(size, size)}")
    return size


def check_shape(
    triples: DataFrame, saved_model: DataFrame, vocab_size: int, dim: int = DEFAULTS.dim
) -> DataFrame:
    """Report whether the counts fit a V x V matrix and the model has V correctly sized rows."""

    def build_row_check(condition: str) -> tuple[str, str]:
        return "count(1)", f"count_if(({condition}) IS NOT TRUE)"

    cell_checks = {
        "cell_row": build_row_check(in_id_range("i", vocab_size)),
        "cell_column": build_row_check(in_id_range("j", vocab_size)),
    }
    is_valid_id = in_id_range("id", vocab_size)
    model_checks = {
        "model_coverage": (f"{vocab_size}L", f"{vocab_size} - count_if({is_valid_id})"),
        "model_id": build_row_check(is_valid_id),
        **{
            f"{v}_length": build_row_check(f"size({v}) = {dim}")
            for v in ("w", "wc", "w_acc", "wc_acc")
        },
        "bias_present": build_row_check("b IS NOT NULL AND bc IS NOT NULL"),
    }
    report = _run_checks(triples, cell_checks).unionByName(
        _run_checks(saved_model, model_checks)
    )
    return report.selectExpr("*", "n_bad = 0 AS passed")


def id_gaps(ids: DataFrame, vocab_size: int) -> DataFrame:
    """Return the maximal ranges in 1..``vocab_size`` that are missing from the ``id`` column.

    Duplicate ids are allowed. Runtime scales with the number of ids present, not the range size.
    """
    # Each interval (before, last] covers ids whose internal gaps have already been reported.
    # Two empty sentinel intervals mark the bounds of the range.
    sentinels = ids.sparkSession.sql(f"VALUES (0L, 0L), ({vocab_size}L, {vocab_size}L)")
    distinct_ids = ids.filter(in_id_range("id", vocab_size)).select("id").distinct()
    intervals = distinct_ids.selectExpr("id - 1 AS before", "id AS last").union(
        sentinels
    )
    gaps = None
    for bits in range(
        GAP_BLOCK_BITS, vocab_size.bit_length() + GAP_BLOCK_BITS + 1, GAP_BLOCK_BITS
    ):
        intervals = intervals.selectExpr(
            "before", "last", f"shiftright(last, {min(bits, 63)}) AS block"
        )
        lag_expr = (
            "lag(last) OVER (PARTITION BY block ORDER BY last, before) AS previous"
        )
        block_gaps = intervals.selectExpr("before", lag_expr).filter(
            "previous < before"
        )
        gaps = block_gaps if gaps is None else gaps.union(block_gaps)
        intervals = intervals.groupBy("block").agg(
            F.expr("min(before) AS before"), F.expr("max(last) AS last")
        )
    return gaps.selectExpr(
        "previous + 1 AS first_id", "before AS last_id", "before - previous AS n_ids"
    )


def symmetry_audit(triples: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the pairs that occur in only one direction or whose totals differ by direction."""
    status_expr = f"""CASE
        WHEN x_forward IS NULL OR x_backward IS NULL THEN 'one_way'
        WHEN abs(x_forward - x_backward) > {double(tolerance)} * greatest(x_forward, x_backward)
            THEN 'unequal' END"""
    return (
        triples.filter(f"{IS_VALID_TRIPLE} AND i != j")
        .groupBy(F.expr("least(i, j) AS low_id"), F.expr("greatest(i, j) AS high_id"))
        .agg(
            F.expr("sum(IF(i < j, x, NULL)) AS x_forward"),
            F.expr("sum(IF(i > j, x, NULL)) AS x_backward"),
        )
        .selectExpr("*", f"{status_expr} AS status")
        .filter("status IS NOT NULL")
    )


def word_count_profile(
    cells: DataFrame, ids: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each id's number of cells, total count and total weight as a word and as a context.

    ``overshoots`` flags ids whose first bias step under the lagged update rule increases the
    error, which happens when the learning rate times the total weight exceeds 2.
    """
    agg_exprs = {
        f"{side}_{name}": f"sum(IF(side = '{side}', {value}, 0))"
        for side in ("word", "context")
        for name, value in (("cells", "1"), ("x", "x"), ("f", "f"))
    }
    profiles = (
        weighted_cells(filter_cells_by_ids(cells, ids), settings)
        .selectExpr("x", "f", "stack(2, i, 'word', j, 'context') AS (id, side)")
        .groupBy("id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    overshoots_expr = (
        f"greatest(word_f, context_f) > {double(2 / settings.eta)} AS overshoots"
    )
    return ids.join(profiles, "id", "left").fillna(0).selectExpr("*", overshoots_expr)


def count_quantiles(
    cells: DataFrame, percentiles: Sequence[int], x_max: float = DEFAULTS.x_max
) -> DataFrame:
    """Return approximate quantiles of ``x``, with exact counts of all cells and capped cells."""
    probabilities = vectors.literal(percentile / 100 for percentile in percentiles)
    summary = cells.selectExpr(
        f"array({', '.join(map(str, percentiles))}) AS pct",
        f"percentile_approx(x, {probabilities}, {QUANTILE_ACCURACY}) AS x_quantile",
        "count(1) AS n_cells",
        f"count_if(x > {double(x_max)}) AS n_capped",
    )
    return summary.selectExpr(
        "inline(arrays_zip(pct, x_quantile))", "n_cells", "n_capped"
    )


def distinct_contexts(triples: DataFrame) -> DataFrame:
    """Return the valid triple count and approximate distinct context count for each word."""
    estimate = f"hll_sketch_estimate(hll_sketch_agg(j, {SKETCH_BITS}))"
    return (
        triples.filter(IS_VALID_TRIPLE)
        .groupBy("i")
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr(f"least(count(1), {estimate}) AS n_contexts"),
        )
    )


def _run_checks(df: DataFrame, checks: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Evaluate named ``(n_checked, n_bad)`` aggregates in one pass, returning one row per check."""
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, {n_checked} AS n_checked, {n_bad} AS n_bad)"
        for name, (n_checked, n_bad) in checks.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )
