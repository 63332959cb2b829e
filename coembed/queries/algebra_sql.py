"""DuckDB reference queries for :mod:`coembed.queries.algebra`."""

from coembed.queries.common_sql import CELLS, WEIGHT, WIDE_VECTORS


def _sparse_matrix_sql(table: str) -> str:
    return f"""(
        SELECT i, j, sum(val) AS val FROM {table}
        WHERE i >= 0 AND j >= 0 AND isfinite(val) GROUP BY i, j
    )"""


_LEFT = _sparse_matrix_sql("left_cells")
_RIGHT = _sparse_matrix_sql("right_cells")

ENTRIES_TO_MATRIX = f"SELECT * FROM {_LEFT}"

_SPARSE_SHAPES = " UNION ALL ".join(
    f"SELECT '{t}', coalesce(max(i) + 1, 0), coalesce(max(j) + 1, 0), count(*) FROM {_sparse_matrix_sql(t)}"
    for t in ("left_cells", "right_cells", "factor_cells")
)

MATRIX_SHAPE = f"""
SELECT 'word_vectors' AS table_name, coalesce(max(id), 0) AS n_rows,
       coalesce(max(len(vec)), 0) AS n_cols, coalesce(sum(len(vec)), 0)::BIGINT AS n_stored
FROM word_vectors WHERE id >= 1 AND vec IS NOT NULL
UNION ALL {_SPARSE_SHAPES}
"""

MATRIX_TRANSPOSE = f"SELECT m.j AS i, m.i AS j, val FROM {_LEFT} m"

MATRIX_ADD = f"""
SELECT i, j, coalesce(l.val, 0) + coalesce(r.val, 0) AS val
FROM {_LEFT} l FULL JOIN {_RIGHT} r USING (i, j)
"""

MATRIX_ELEMENTWISE = f"""
SELECT i, j, l.val * r.val AS val FROM {_LEFT} l JOIN {_RIGHT} r USING (i, j)
"""

MATRIX_MULTIPLY = f"""
SELECT l.i, r.j, sum(l.val * r.val) AS val FROM {_LEFT} l JOIN {_RIGHT} r ON l.j = r.i GROUP BY ALL
"""

INDEX_ROWS = """
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index, len(vec)::INT AS n_components
FROM word_vectors
"""

ROWS_TO_CELLS = """
SELECT i, j, val::DOUBLE AS val
FROM (SELECT id AS i, generate_subscripts(vec, 1) - 1 AS j, unnest(vec) AS val FROM word_vectors)
WHERE isfinite(val)
"""

_DENSE_ROW = ", ".join(f"coalesce(max(val) FILTER (j = {j}), 0)" for j in range(16))

CELLS_TO_ROWS = f"""
SELECT i, [{_DENSE_ROW}] AS vec FROM {_sparse_matrix_sql("factor_cells")} WHERE j < 16 GROUP BY i
"""

BROADCAST_VECTOR = """
SELECT a_id AS i, id AS j, bc AS val
FROM (SELECT DISTINCT a_id FROM word_probes WHERE a_id IS NOT NULL), model_state
WHERE isfinite(bc)
"""

VECTOR_ELEMENTWISE = """
SELECT id,
       CASE WHEN w IS NULL OR wc IS NULL THEN 'missing'
            WHEN len(w) != len(wc) THEN 'length_mismatch'
            WHEN len([v FOR v IN w || wc IF isfinite(v)]) < 2 * len(w) THEN 'not_finite'
            ELSE 'ok' END AS status,
       IF(status = 'ok', [w[k] * wc[k] FOR k IN generate_series(1, len(w))], NULL) AS vec_product,
       IF(status = 'ok', [w[k] + wc[k] FOR k IN generate_series(1, len(w))], NULL) AS vec_sum
FROM model_state
"""

CONTEXT_MEAN_VECTORS = f"""
WITH {CELLS}, {WIDE_VECTORS}
SELECT i, k, sum({WEIGHT} * v) / sum({WEIGHT}) AS val, count(*) AS n_contexts
FROM cells JOIN components ON id = j GROUP BY i, k
"""

VECTOR_GRAM_MATRIX = f"""
WITH {WIDE_VECTORS}
SELECT a.k AS k1, b.k AS k2, sum(a.v * b.v) AS gram, covar_pop(a.v, b.v) AS covariance
FROM components a JOIN components b USING (id) GROUP BY ALL
"""
