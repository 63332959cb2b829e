"""DuckDB SQL equivalents of the non-random queries in :mod:`coembed.queries.training`.

Iterations are unrolled into a chain of CTEs.
"""

from coembed.queries.common_sql import (
    CELLS,
    IN_VOCABULARY,
    MODEL,
    VALID_TRIPLES,
    WEIGHT,
    WIDE_VECTORS,
)
from coembed.queries.updates_sql import SAVED_STATE, fit_sql, update_sql

_PARAMETERS = "id, k, w, wc, b, bc"
_INITIAL_STATE = """0::DOUBLE AS b, 0::DOUBLE AS bc,
    1::DOUBLE AS w_acc, 1::DOUBLE AS wc_acc, 1::DOUBLE AS b_acc, 1::DOUBLE AS bc_acc"""


def _iterations_sql(
    count: int, table: str = "cells", weight: str = WEIGHT, **update_kwargs
) -> str:
    ctes = (
        f"{fit_sql(n, table, weight)}, {update_sql(n, **update_kwargs)}"
        for n in range(count)
    )
    return ", ".join(ctes)


def _cost_history_sql(n_updates: int, rule: str = "standard") -> str:
    """Build a subquery for the cost of the saved model after 0 to ``n_updates`` updates."""
    totals_sql = " UNION ALL ".join(
        f"SELECT {n} AS n_updates, coalesce(sum(cost), 0) AS cost FROM fit_{n} WHERE k = 0"
        for n in range(n_updates + 1)
    )
    ctes = _iterations_sql(n_updates, rule=rule)
    return f"(WITH {CELLS}, {SAVED_STATE}, {ctes}, {fit_sql(n_updates)} {totals_sql})"


RESUME_TRAINING = (
    f"WITH {CELLS}, {SAVED_STATE}, {_iterations_sql(3)} SELECT * FROM state_3"
)

TRAIN_MIRRORED_PAIRS = f"""
WITH {VALID_TRIPLES}, {SAVED_STATE},
cells AS (
    SELECT i, j, sum(x) AS x
    FROM (SELECT i, j, x FROM usable UNION ALL SELECT j, i, x FROM usable) GROUP BY i, j
),
{_iterations_sql(3)}
SELECT {_PARAMETERS} FROM state_3
"""

TRAIN_WITH_RESTART = (
    f"SELECT n_updates + 1 AS iteration, cost FROM {_cost_history_sql(5)}"
)

TRAIN_UNTIL_CONVERGED = f"""
SELECT *
FROM (
    SELECT n_updates + 1 AS iteration, cost,
           coalesce(cost >= 0.95 * lag(cost) OVER (ORDER BY n_updates), false) AS converged
    FROM {_cost_history_sql(29)}
)
QUALIFY iteration <= coalesce(min(iteration) FILTER (converged) OVER (), 30)
"""

TRAIN_WIDE_WARM_START = f"""
WITH {CELLS}, {WIDE_VECTORS},
state_0 AS (SELECT id, k, v AS w, v AS wc, {_INITIAL_STATE} FROM components),
{_iterations_sql(3)}
SELECT {_PARAMETERS} FROM state_3
"""

FOLD_IN_NEW_WORDS = f"""
WITH {CELLS}, {MODEL},
new_ids AS (SELECT word_id AS id FROM vocabulary EXCEPT SELECT id FROM model),
state_0 AS (
    SELECT * FROM (WITH {SAVED_STATE} SELECT * FROM state_0)
    UNION ALL SELECT id, unnest([0, 1, 2, 3]), 0, 0, {_INITIAL_STATE} FROM new_ids
),
links AS (SELECT * FROM cells WHERE (i IN (FROM new_ids)) != (j IN (FROM new_ids))),
{_iterations_sql(10, "links", learns="id IN (FROM new_ids)")}
SELECT {_PARAMETERS} FROM state_10 WHERE id IN (FROM new_ids)
"""

_BIAS_SWEEPS = ", ".join(f"""b_{n} AS (
        SELECT i, sum(f * (y - bc)) / sum(f) AS b FROM known JOIN bc_{n - 1} USING (j) GROUP BY i
    ), bc_{n} AS (
        SELECT j, sum(f * (y - b)) / sum(f) AS bc FROM known JOIN b_{n} USING (i) GROUP BY j
    )""" for n in range(1, 6))

FIT_BIAS_BASELINE = f"""
WITH {CELLS},
known AS MATERIALIZED (SELECT i, j, ln(x) AS y, {WEIGHT} AS f FROM cells WHERE {IN_VOCABULARY}),
bc_0 AS (SELECT word_id AS j, 0 AS bc FROM vocabulary),
{_BIAS_SWEEPS},
costs AS (
    SELECT i, sum(0.5 * f * pow(b + bc - y, 2)) AS cost
    FROM known JOIN b_5 USING (i) JOIN bc_5 USING (j) GROUP BY i
)
SELECT word_id AS id, coalesce(b, 0) AS b, coalesce(bc, 0) AS bc, coalesce(cost, 0) AS word_cost
FROM vocabulary
LEFT JOIN b_5 ON b_5.i = word_id LEFT JOIN bc_5 ON j = word_id LEFT JOIN costs ON costs.i = word_id
"""

COMPARE_UPDATE_RULES = f"""
SELECT rule, n_updates, IF(isfinite(total), total, NULL) AS cost,
       NOT isfinite(total) OR total > first(total) OVER run AS diverged
FROM (
    SELECT 'standard' AS rule, n_updates, cost AS total FROM {_cost_history_sql(3)}
    UNION ALL SELECT 'lagged', n_updates, cost FROM {_cost_history_sql(3, "lagged")}
)
WINDOW run AS (PARTITION BY rule ORDER BY n_updates)
"""

# The learning rate, x_max and alpha of each trial.
_TRIALS = (
    (0.05, 100, 0.75),
    (0.01, 100, 0.75),
    (0.2, 100, 0.75),
    (0.05, 10, 0.75),
    (0.05, 100, 1),
)
_TRIAL_ERRORS = " UNION ALL ".join(f"""(
    WITH {_iterations_sql(3, "taught", f"least(1, pow(x / {x_max}, {alpha}::DOUBLE))", eta=eta)},
    {fit_sql(3, "held_out")}
    SELECT {trial} AS trial, {eta}::DOUBLE AS eta, {x_max}::DOUBLE AS x_max,
           {alpha}::DOUBLE AS alpha, sqrt(avg(r * r)) AS heldout_rmse
    FROM fit_3)""" for trial, (eta, x_max, alpha) in enumerate(_TRIALS, start=1))

SEARCH_TRAINING_SETTINGS = f"""
WITH {CELLS}, {SAVED_STATE},
held_out AS (SELECT * FROM cells WHERE (i::HUGEINT + j) % 10 = 0),
taught AS (SELECT * FROM cells WHERE (i::HUGEINT + j) % 10 != 0)
SELECT *, heldout_rmse IS NOT NULL AND row_number() OVER (ORDER BY heldout_rmse, trial) = 1 AS best
FROM ({_TRIAL_ERRORS})
"""
