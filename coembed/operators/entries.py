"""Validate and aggregate raw co-occurrence triples into weighted cells for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import draws
from coembed.functions.names import quoted_columns
from coembed.functions.scalars import (
    count_weight,
    in_id_range,
    is_valid_count,
    is_finite,
    neg_log_count,
)
from coembed.plans.lookup import mark_known_pairs
from coembed.settings import DEFAULTS, Settings

HAS_IDS = "(i IS NOT NULL AND j IS NOT NULL)"
IS_VALID_TRIPLE = f"({HAS_IDS} AND {is_valid_count('x')})"


def as_triples(df: DataFrame) -> DataFrame:
    """Select and cast the first three columns, by position, as ``i``, ``j`` and ``x``."""
    i, j, x = quoted_columns(df)[:3]
    return df.selectExpr(f"bigint({i}) AS i", f"bigint({j}) AS j", f"double({x}) AS x")


def sum_cells(triples: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum counts by ``(i, j)``, using only triples with non-null ids and a finite, positive count.

    ``group_cols`` lists additional grouping columns, such as a day.
    """
    return (
        triples.filter(IS_VALID_TRIPLE)
        .groupBy(*group_cols, "i", "j")
        .agg(expr("sum(x) AS x"))
    )


def daily_cells(triples: DataFrame) -> DataFrame:
    """Aggregate triples into cells by ``day``, the calendar date of ``arrived_at``."""
    return sum_cells(
        triples.selectExpr("i", "j", "x", "to_date(arrived_at) AS day"), ["day"]
    )


def filter_cells_by_ids(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the cells whose word and context are both in ``ids``."""
    return mark_known_pairs(cells, ids).filter("is_known").drop("is_known")


def weighted_cells(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add or replace ``neg_log_x`` and the weight ``f``, computed from each cell's total."""
    return cells.drop("neg_log_x", "f").selectExpr(
        "*",
        f"{neg_log_count('x')} AS neg_log_x",
        f"{count_weight('x', settings.x_max, settings.alpha)} AS f",
    )


def symmetric_pairs(triples: DataFrame) -> DataFrame:
    """Emit ``(i, j)`` and ``(j, i)`` for each triple, without counts or deduplication."""
    return triples.filter(HAS_IDS).selectExpr("stack(2, i, j, j, i) AS (i, j)")


def symmetrize_cells(triples: DataFrame) -> DataFrame:
    """Aggregate triples into a symmetric matrix, adding each count to ``(i, j)`` and ``(j, i)``."""
    # Shuffle only the upper triangle and mirror it after aggregating.
    upper_triangle = triples.filter(HAS_IDS).selectExpr(
        "least(i, j) AS i", "greatest(i, j) AS j", "x"
    )
    return sum_cells(upper_triangle).selectExpr(
        "inline(IF(i = j, array(struct(i, j, 2 * x AS x)),"
        " array(struct(i, j, x), struct(j AS i, i AS j, x))))"
    )


def sample_entries(
    triples: DataFrame,
    fraction: float,
    seed: int = DEFAULTS.seed,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a Bernoulli sample that keeps each row, unchanged, with probability ``fraction``.

    Without ``by``, the sample is reproducible only for the same input splits. If ``by`` lists
    expressions that identify a row, it is reproducible regardless of partitioning or row order.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if by:
        return triples.filter(f"{draws.uniform(seed, 'sample', *by)} < {fraction}D")
    return triples.sample(False, float(fraction), seed)


def largest_id(ids: DataFrame) -> int:
    """Infer the vocabulary size V as the maximum id, or 0 if no id is positive."""
    return ids.selectExpr("greatest(max(id), 0)").collect()[0][0]


def validate_entries(triples: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``status`` column with ``accepted`` or the row's first validation failure."""
    vocab_size = largest_id(ids)
    status_expr = f"""CASE
        WHEN NOT {HAS_IDS} OR x IS NULL THEN 'null_field'
        WHEN NOT {is_finite("x")} THEN 'count_not_finite'
        WHEN x <= 0 THEN 'count_not_positive'
        WHEN NOT ({in_id_range("i", vocab_size)} AND {in_id_range("j", vocab_size)})
            THEN 'id_out_of_range'
        WHEN is_known THEN 'accepted'
        ELSE 'id_unknown' END"""
    flagged_triples = mark_known_pairs(triples, ids, repeats=True)
    return flagged_triples.selectExpr(
        *quoted_columns(triples), f"{status_expr} AS status"
    )
