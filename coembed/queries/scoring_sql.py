"""DuckDB SQL equivalents of the queries in :mod:`coembed.queries.scoring`."""

from coembed.queries.common_sql import ALL_PAIRS, FITTED, MODEL, SCORE

PAIR_SCORES = f"""
WITH {MODEL}
SELECT i, j, count(DISTINCT request_id) AS n_requests, any_value({SCORE}) AS score
FROM pair_requests JOIN model word ON word.id = i JOIN model context ON context.id = j
GROUP BY i, j
"""

PAIR_COSTS = f"WITH {FITTED} SELECT i, j, x, score, r, g, cost FROM fitted"

TOTAL_COST = f"""
WITH {FITTED}
SELECT count(*) AS n_scored, (SELECT count(*) FROM cells) - count(*) AS n_unscored,
       coalesce(sum(cost), 0) AS cost
FROM fitted
"""

COST_BY_WORD = f"""
WITH {FITTED}
SELECT i, count(*) AS n_cells, sum(cost) AS cost, sum(g) / sum(f) AS mean_residual,
       first(j ORDER BY fitted.cost DESC, j) AS worst_j
FROM fitted GROUP BY i
"""

_MEAN_RANK = """(rank() OVER (PARTITION BY i ORDER BY round({0}, 6))
    + count(*) OVER (PARTITION BY i ORDER BY round({0}, 6))) / 2"""

EVALUATE_CONTEXT_RANKING = f"""
WITH {FITTED},
ranked AS (
    SELECT i, {_MEAN_RANK.format("x")} AS by_count, {_MEAN_RANK.format("score")} AS by_score,
           {_MEAN_RANK.format("popularity")} AS by_popularity
    FROM (SELECT *, sum(x) OVER (PARTITION BY j) AS popularity FROM fitted)
)
SELECT i, count(*) AS n_cells, nullif(corr(by_count, by_score), 'NaN') AS model_corr,
       nullif(corr(by_count, by_popularity), 'NaN') AS baseline_corr
FROM ranked GROUP BY i
"""

WORST_FIT_CELLS = f"""
WITH {FITTED}
SELECT (row_number() OVER (ORDER BY cost DESC, i, j))::INT AS place, i, j,
       words.word, contexts.word AS context_word, x, r, cost
FROM fitted
LEFT JOIN vocabulary words ON words.word_id = i
LEFT JOIN vocabulary contexts ON contexts.word_id = j
QUALIFY place <= 100
"""

FIT_BY_COUNT_BAND = f"""
WITH {FITTED}
SELECT band_from, count(*) AS n_cells, sum(f) AS weight, avg(r) AS mean_r,
       sqrt(avg(r * r)) AS rms_r, sum(cost) AS cost
FROM (SELECT *, list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= x]) AS band_from FROM fitted)
GROUP BY band_from
"""

RESIDUAL_MATRICES = f"""
WITH {ALL_PAIRS}
SELECT i, j, has_cell, dot_product, r, weighted_r
FROM all_pairs WHERE i IN (SELECT a_id FROM word_probes)
"""

DENSE_RESIDUAL_PASS = f"""
WITH {ALL_PAIRS}
SELECT i, count(*) AS n_pairs, count(*) FILTER (has_cell) AS n_cells, sum(dot_product) AS dot_sum,
       sum(r) AS r_sum, sum(r * r) AS r_sq_sum, sum(weighted_r) AS weighted_sum
FROM all_pairs GROUP BY i
"""
