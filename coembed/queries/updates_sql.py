"""DuckDB SQL equivalents of the queries in :mod:`coembed.queries.updates`.

Each *state* CTE has one row per id and component ``k``, with the biases repeated on every row.
"""

from coembed.queries.common_sql import CELLS, FITTED, MODEL, WEIGHT

SAVED_STATE = f"""{MODEL},
state_0 AS (
    SELECT id, unnest([0, 1, 2, 3]) AS k, unnest(w) AS w, unnest(wc) AS wc, b, bc,
           unnest(w_acc) AS w_acc, unnest(wc_acc) AS wc_acc, b_acc, bc_acc
    FROM model
)"""


def fit_sql(n: int, table: str = "cells", weight: str = WEIGHT) -> str:
    """Build the ``fit_<n>`` CTE: each cell's residual under ``state_<n>``, repeated per ``k``."""
    return f"""fit_{n} AS MATERIALIZED (
    SELECT *, f * r AS g, 0.5 * f * r * r AS cost
    FROM (
        SELECT i, j, word.k, word.w, context.wc, {weight} AS f,
               sum(word.w * context.wc) OVER (PARTITION BY i, j) + word.b + context.bc - ln(x) AS r
        FROM {table} JOIN state_{n} word ON word.id = i
        JOIN state_{n} context ON context.id = j AND context.k = word.k
    )
)"""


def update_sql(
    n: int, rule: str = "standard", eta: float = 0.05, learns: str = "true"
) -> str:
    """Build the ``state_<n + 1>`` CTE from ``state_<n>`` and the gradients in ``fit_<n>``."""
    param_exprs, acc_exprs = [], []
    for name, col in (
        ("w", "word.v"),
        ("wc", "context.v"),
        ("b", "word.s"),
        ("bc", "context.s"),
    ):
        grad_sum = f"coalesce({col}, 0)"
        step_sq_sum = f"coalesce({col}_squares, 0)"
        new_acc = f"{name}_acc + " + (
            f"pow({grad_sum}, 2)" if rule == "standard" else step_sq_sum
        )
        divisor = new_acc if rule == "standard" else f"{name}_acc"
        param_exprs.append(f"{name} - {eta} * {grad_sum} / sqrt({divisor}) AS {name}")
        acc_exprs.append(f"{new_acc} AS {name}_acc")

    def grad_sums_sql(key: str, other_vector: str) -> str:
        return f"""(
        SELECT {key} AS id, k, sum(g * {other_vector}) AS v, sum(g) AS s,
               sum(pow({eta} * g * {other_vector}, 2)) AS v_squares, sum(pow({eta} * g, 2)) AS s_squares
        FROM fit_{n} WHERE {learns} GROUP BY ALL)"""

    return f"""state_{n + 1} AS MATERIALIZED (
    SELECT id, k, {", ".join(param_exprs + acc_exprs)}
    FROM state_{n}
    LEFT JOIN {grad_sums_sql("i", "wc")} word USING (id, k) LEFT JOIN {grad_sums_sql("j", "w")} context USING (id, k)
)"""


_STEPS = f"""{FITTED},
steps AS (
    SELECT i, j, unnest([0, 1, 2, 3]) AS k, 0.05 * g * unnest(wc) AS word_step,
           0.05 * g * unnest(w) AS context_step, 0.05 * g AS bias_step
    FROM fitted
)"""

CELL_GRADIENTS = f"WITH {_STEPS} SELECT * FROM steps"

GRADIENT_SUMS = f"""
WITH {_STEPS},
sided AS (
    SELECT i AS id, 'word' AS side, k, word_step AS u, bias_step AS s FROM steps
    UNION ALL SELECT j, 'context', k, context_step, bias_step FROM steps
)
SELECT id, side, k, count(*) AS n_cells, sum(u) AS vec_sum, sum(u * u) AS vec_sq_sum,
       sum(s) AS bias_sum, sum(s * s) AS bias_sq_sum
FROM sided GROUP BY ALL
"""

ADAGRAD_STEP = (
    f"WITH {CELLS}, {SAVED_STATE}, {fit_sql(0)}, {update_sql(0)} SELECT * FROM state_1"
)

ADAGRAD_STEP_LAGGED = f"""
WITH {CELLS}, {SAVED_STATE}, {fit_sql(0)}, {update_sql(0, "lagged")} SELECT * FROM state_1
"""

APPLY_PAIR_GRADIENTS = f"""
WITH {SAVED_STATE},
fit_0 AS (
    SELECT i, j, word.k, word.w, context.wc, g::DOUBLE AS g
    FROM pair_gradients JOIN state_0 word ON word.id = i
    JOIN state_0 context ON context.id = j AND context.k = word.k
    WHERE isfinite(g)
),
{update_sql(0, "lagged")}
SELECT * FROM state_1
"""
