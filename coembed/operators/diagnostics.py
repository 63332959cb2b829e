"""Model cost diagnostics. ``scored_cells`` is the output of ``objective.compute_pair_costs``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from coembed.functions import draws, vectors
from coembed.functions.scalars import double, round_for_stability
from coembed.operators.entries import filter_cells_by_ids, weighted_cells
from coembed.operators.objective import compute_pair_costs
from coembed.operators.parameters import PARAMETERS, VECTORS
from coembed.plans.lineage import checkpoint, checkpoint_and_count, run_with_metrics
from coembed.plans.lookup import lookup_join, attach_pairs, checkpoint_and_measure
from coembed.plans.ordering import with_average_ranks
from coembed.plans.skew import HotKeys
from coembed.settings import DEFAULTS, Settings

# Cost estimation samples at most this fraction of the cells or MIN_SAMPLE, whichever is larger.
SAMPLE_SHARE = 0.05
MIN_SAMPLE = 10_000
# Target this fraction of the limit, a margin of over ten standard deviations even at MIN_SAMPLE.
SAMPLE_MARGIN = 0.9
# Added to each cell's sampling weight so that no inclusion probability is negligible.
UNIFORM_WEIGHT = 0.05
# An id is an outlier if its squared parameter norm exceeds OUTLIER_FACTOR times the mean. Cells of
# outlier ids get OUTLIER_SHARE of the sample in addition to their weight-based allocation.
OUTLIER_FACTOR = 20
OUTLIER_SHARE = 0.2


def cost_by_word(scored_cells: DataFrame) -> DataFrame:
    """Return each word's cell count, cost, weighted mean residual and highest-cost context."""
    return scored_cells.groupBy("i").agg(
        expr("count(1) AS n_cells"),
        expr("sum(cost) AS cost"),
        expr("sum(g) / sum(f) AS mean_residual"),
        expr("min(struct(-cost, j)).j AS worst_j"),
    )


def worst_fit_cells(
    scored_cells: DataFrame, vocabulary: DataFrame, n: int
) -> DataFrame:
    """Rank the ``n`` highest-cost cells and look up their words in ``vocabulary (id, word)``."""
    top_cells = checkpoint(
        scored_cells.select("i", "j", "x", "r", "cost")
        .orderBy(desc("cost"), "i", "j")
        .limit(n)
        .selectExpr("*", "row_number() OVER (ORDER BY cost DESC, i, j) AS place")
    )
    broadcast_ids = broadcast(
        top_cells.selectExpr("explode(array(i, j)) AS id")
    )  # At most 2n rows.
    words, size = checkpoint_and_measure(
        vocabulary.join(broadcast_ids, "id", "left_semi")
    )
    joined = attach_pairs(
        top_cells, words, ["word"], ["word AS context_word"], how="left", size=size
    )
    return joined.select("place", "i", "j", "word", "context_word", "x", "r", "cost")


def fit_by_count_band(
    scored_cells: DataFrame, lower_bounds: Sequence[int]
) -> DataFrame:
    """Bin cells by total count and summarize the fit per bin; ``lower_bounds`` starts at 0."""
    cases = " ".join(
        f"WHEN x >= {low} THEN {low}" for low in sorted(lower_bounds, reverse=True)
    )
    return scored_cells.groupBy(expr(f"CASE {cases} END AS band_from")).agg(
        expr("count(1) AS n_cells"),
        expr("sum(f) AS weight"),
        expr("avg(r) AS mean_r"),
        expr("sqrt(avg(r * r)) AS rms_r"),
        expr("sum(cost) AS cost"),
    )


def context_ranking(scored_cells: DataFrame, decimals: int = 6) -> DataFrame:
    """Measure how well model scores and a popularity baseline rank each word's contexts.

    ``model_corr`` and ``baseline_corr`` are their respective Spearman correlations with the
    counts, or null if a ranking is constant. Values are rounded to ``decimals`` places before
    ranking. A context's popularity is the sum of its counts.
    """
    cells, n_cells = checkpoint_and_count(scored_cells.select("i", "j", "x", "score"))
    totals, size = checkpoint_and_measure(
        cells.groupBy("j").agg(expr("sum(x) AS popularity"))
    )
    cells_with_popularity = lookup_join(
        cells, totals, "j", size=size, distinct_by=["i", "j"]
    )
    rank_exprs = {
        f"{x}_rank": f"round({x}, {decimals})" for x in ("x", "score", "popularity")
    }
    hot_keys = HotKeys.find(cells, ["i"], distinct_by=["i", "j"], n_rows=n_cells)

    def build_correlation(rank_col: str, alias: str) -> Column:
        raw_corr = f"try_divide(covar_pop(x_rank, {rank_col}), sqrt(var_pop(x_rank) * var_pop({rank_col})))"
        return expr(f"{raw_corr} / greatest(1D, abs({raw_corr})) AS {alias}")

    return (
        with_average_ranks(
            cells_with_popularity.drop("j"), "i", rank_exprs, hot_keys, n_cells
        )
        .groupBy("i")
        .agg(
            expr("count(1) AS n_cells"),
            build_correlation("score_rank", "model_corr"),
            build_correlation("popularity_rank", "baseline_corr"),
        )
    )


def estimate_total_cost(
    cells: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the exact number of cells the model covers and their estimated cost.

    Much of the cost comes from a few cells with high weights or outlier parameters. Inclusion
    probabilities reflect both, and each sampled cost is weighted by its inverse probability
    (Horvitz and Thompson, 1952). A single pass counts the cells using only their ids and keeps the
    sampling candidates. Only sampled cells are joined to their parameters.
    """
    squared_norm = " + ".join(
        [*(vectors.dot(v, v, settings.dim) for v in VECTORS), "b * b + bc * bc"]
    )
    model, norm_stats = run_with_metrics(
        model.selectExpr("id", *PARAMETERS, f"{squared_norm} AS size"),
        checkpoint,
        mean="avg(size)",
        largest="max(size)",
    )
    population = weighted_cells(
        filter_cells_by_ids(cells, model.select("id")), settings
    )
    excess_expr = "0D"
    if norm_stats["largest"] > (
        threshold := OUTLIER_FACTOR * round_for_stability(norm_stats["mean"])
    ):
        outliers = model.filter(f"size > {double(threshold)}")
        population = attach_pairs(
            population, outliers, ["size AS i_size"], ["size AS j_size"], "left"
        )
        excess_expr = "f * (nvl(i_size, 0) + nvl(j_size, 0))"
    population = population.selectExpr(
        "i", "j", "x", f"f + {UNIFORM_WEIGHT}D AS weight", f"{excess_expr} AS excess"
    )

    random_expr = draws.uniform(settings.seed, "cost sample", "i", "j")
    candidates, totals = run_with_metrics(
        population,
        lambda df: checkpoint(df.filter(f"{random_expr} < weight OR excess > 0")),
        n_cells="count(1)",
        weight="sum(weight)",
        excess="sum(excess)",
    )
    weight_rate, excess_rate = _compute_sampling_rates(**totals)
    # The input is only rescanned when it is so small that most cells are sampled.
    sample = (
        (candidates if weight_rate <= 1 else population)
        .selectExpr(
            "*",
            f"least(1D, {weight_rate}D * weight + {excess_rate}D * excess) AS chance",
        )
        .filter(f"{random_expr} < chance")
    )
    return compute_pair_costs(sample, model, settings).selectExpr(
        f"{totals['n_cells']}L AS n_cells",
        "count(1) AS n_sampled",
        "coalesce(sum(cost / chance), 0D) AS cost_estimate",
    )


def _compute_sampling_rates(
    n_cells: int, weight: float, excess: float
) -> tuple[float, float]:
    """Return the inclusion probability per unit of base weight and of outlier weight (excess)."""
    if n_cells <= MIN_SAMPLE:
        return 1 / UNIFORM_WEIGHT, 0.0
    sample_size = SAMPLE_MARGIN * max(MIN_SAMPLE, SAMPLE_SHARE * n_cells)
    outlier_quota = OUTLIER_SHARE * sample_size if excess else 0
    return (sample_size - outlier_quota) / round_for_stability(
        weight
    ), outlier_quota / round_for_stability(excess or 1)
