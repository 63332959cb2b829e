"""DuckDB expressions and CTEs shared by the other SQL modules.

This is brute-force reference SQL for tests on small tables. It never runs on Spark.
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = f"{INTEGER_PATTERN}([.][0-9]+)?([eE]{INTEGER_PATTERN})?|NaN|-?Infinity"

WEIGHT = "least(1, pow(x / 100, 0.75::DOUBLE))"
DOT_PRODUCT = " + ".join(f"word.w[{k}] * context.wc[{k}]" for k in range(1, 5))
SCORE = f"{DOT_PRODUCT} + word.b + context.bc"
VOCAB_SIZE = "(SELECT greatest(max(word_id), 0) FROM vocabulary)"
IN_RANGE = f"i BETWEEN 1 AND {VOCAB_SIZE} AND j BETWEEN 1 AND {VOCAB_SIZE}"
IN_VOCABULARY = (
    "i IN (SELECT word_id FROM vocabulary) AND j IN (SELECT word_id FROM vocabulary)"
)

VALID_TRIPLES = """usable AS (
    SELECT * FROM cooccurrences WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(x) AND x > 0
)"""

CELLS = (
    f"{VALID_TRIPLES}, cells AS (SELECT i, j, sum(x) AS x FROM usable GROUP BY i, j)"
)

MODEL = """model AS (
    SELECT * FROM model_state
    WHERE len(w) = 4 AND len(wc) = 4 AND len(w_acc) = 4 AND len(wc_acc) = 4
      AND len([v FOR v IN w || wc || [b, bc] IF isfinite(v)]) = 10
      AND len([v FOR v IN w_acc || wc_acc || [b_acc, bc_acc] IF isfinite(v) AND v >= 1]) = 10
)"""

FITTED = f"""{CELLS}, {MODEL},
fitted AS (
    SELECT i, j, x, word.w, context.wc, {WEIGHT} AS f, {SCORE} AS score,
           score - ln(x) AS r, f * r AS g, 0.5 * g * r AS cost
    FROM cells JOIN model word ON word.id = i JOIN model context ON context.id = j
)"""

ALL_PAIRS = f"""{CELLS}, {MODEL},
all_pairs AS (
    SELECT word.id AS i, context.id AS j, x IS NOT NULL AS has_cell, {DOT_PRODUCT} AS dot_product,
           {SCORE} AS score, score - coalesce(ln(x), 0) AS r,
           CASE WHEN has_cell THEN {WEIGHT} * r ELSE 0 END AS weighted_r
    FROM model word CROSS JOIN model context
    LEFT JOIN cells ON cells.i = word.id AND cells.j = context.id
)"""

WIDE_VECTORS = """wide AS (
    SELECT id, vec::DOUBLE[] AS vec FROM word_vectors
    WHERE len(vec) = 32 AND len([v FOR v IN vec IF isfinite(v)]) = 32
),
components AS (
    SELECT id, (generate_subscripts(vec, 1) - 1)::INT AS k, unnest(vec) AS v FROM wide
)"""

PARSED_LINES = f"""parsed AS (
    SELECT file_id, line_no, coalesce(raw_line, '') = '' AS is_blank,
           string_split(raw_line, ' ') AS fields, len(fields) AS n_fields,
           IF(regexp_full_match(fields[1], '{INTEGER_PATTERN}'), try_cast(fields[1] AS BIGINT), NULL) AS i,
           IF(regexp_full_match(fields[2], '{INTEGER_PATTERN}'), try_cast(fields[2] AS BIGINT), NULL) AS j,
           IF(regexp_full_match(fields[3], '{NUMBER_PATTERN}'), try_cast(fields[3] AS DOUBLE), NULL) AS x
    FROM triple_lines
)"""

VALID_LINES = f"""{PARSED_LINES},
good AS (SELECT * FROM parsed WHERE n_fields = 3 AND i > 0 AND j > 0 AND isfinite(x) AND x > 0)"""
