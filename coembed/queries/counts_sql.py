"""DuckDB SQL equivalents of the queries in :mod:`coembed.queries.counts`."""

from coembed.queries.common_sql import (
    CELLS,
    IN_RANGE,
    IN_VOCABULARY,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    PARSED_LINES,
    VALID_TRIPLES,
    VOCAB_SIZE,
    WEIGHT,
)

TYPED_ENTRIES = f"""
WITH {PARSED_LINES} SELECT file_id, line_no, i, j, x FROM parsed WHERE NOT is_blank
"""


def _field_type_sql(field: str) -> str:
    def all_match_sql(predicate: str) -> str:
        return f"bool_and({predicate}) FILTER ({field} != '')"

    is_integer = f"regexp_full_match({field}, '{INTEGER_PATTERN}')"
    return f"""CASE
        WHEN {all_match_sql(f"{is_integer} AND try_cast({field} AS INT) IS NOT NULL")} THEN 'int'
        WHEN {all_match_sql(f"{is_integer} AND try_cast({field} AS BIGINT) IS NOT NULL")} THEN 'bigint'
        WHEN {all_match_sql(f"regexp_full_match({field}, '{NUMBER_PATTERN}')")} THEN 'double'
        ELSE 'string' END"""


INFER_FILE_SCHEMAS = f"""
WITH {PARSED_LINES}
SELECT *, i_type = 'int' AND j_type = 'int' AND x_type = 'double' AS fits
FROM (
    SELECT file_id, count(*) AS n_lines, max(n_fields)::INT AS max_fields,
           {_field_type_sql("fields[1]")} AS i_type,
           {_field_type_sql("fields[2]")} AS j_type,
           {_field_type_sql("fields[3]")} AS x_type
    FROM parsed WHERE NOT is_blank GROUP BY file_id
)
"""

TRIPLE_FILE_FAULTS = f"""
WITH {PARSED_LINES}
SELECT file_id,
       CASE WHEN is_blank THEN 'blank'
            WHEN n_fields != 3 THEN 'field_count'
            WHEN i IS NULL OR j IS NULL THEN 'id_text'
            WHEN x IS NULL THEN 'count_text'
            WHEN least(i, j) <= 0 THEN 'id_not_positive'
            WHEN NOT isfinite(x) THEN 'count_not_finite'
            WHEN x <= 0 THEN 'count_not_positive'
            ELSE 'good' END AS status,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM parsed GROUP BY ALL
"""

VALIDATE_ENTRIES = f"""
SELECT arrival_day, status, count(*) AS n_rows
FROM (
    SELECT arrived_at::DATE AS arrival_day,
           CASE WHEN i IS NULL OR j IS NULL OR x IS NULL THEN 'null_field'
                WHEN NOT isfinite(x) THEN 'count_not_finite'
                WHEN x <= 0 THEN 'count_not_positive'
                WHEN NOT ({IN_RANGE}) THEN 'id_out_of_range'
                WHEN NOT ({IN_VOCABULARY}) THEN 'id_unknown'
                ELSE 'accepted' END AS status
    FROM cooccurrences
)
GROUP BY ALL
"""

WEIGHTED_CELLS = (
    f"WITH {CELLS} SELECT i, j, x, -ln(x) AS neg_log_x, {WEIGHT} AS f FROM cells"
)

SYMMETRIC_PAIRS = """
WITH pairs AS (SELECT i, j FROM cooccurrences WHERE i IS NOT NULL AND j IS NOT NULL)
SELECT i, j FROM pairs UNION ALL SELECT j, i FROM pairs
"""

MERGE_COUNT_DELIVERIES = f"""
WITH {VALID_TRIPLES}
SELECT i, j, x, {WEIGHT} AS f, n_deliveries, first_day, last_day
FROM (
    SELECT i, j, sum(x) AS x, count(DISTINCT arrived_at::DATE) AS n_deliveries,
           min(arrived_at)::DATE AS first_day, max(arrived_at)::DATE AS last_day
    FROM usable GROUP BY i, j
)
"""

_ROW_CHECKS = (
    ("cell_row", "cooccurrences", f"i BETWEEN 1 AND {VOCAB_SIZE}"),
    ("cell_column", "cooccurrences", f"j BETWEEN 1 AND {VOCAB_SIZE}"),
    ("model_id", "model_state", f"id BETWEEN 1 AND {VOCAB_SIZE}"),
    ("w_length", "model_state", "len(w) = 4"),
    ("wc_length", "model_state", "len(wc) = 4"),
    ("w_acc_length", "model_state", "len(w_acc) = 4"),
    ("wc_acc_length", "model_state", "len(wc_acc) = 4"),
    ("bias_present", "model_state", "b IS NOT NULL AND bc IS NOT NULL"),
    ("model_coverage", "whole_range", "id IN (SELECT id FROM model_state)"),
)
_CHECK_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}', count(*), count(*) - count(*) FILTER ({predicate}) FROM {table}"
    for name, table, predicate in _ROW_CHECKS
)
_FULL_ID_RANGE = (
    f"whole_range AS (SELECT unnest(generate_series(1, {VOCAB_SIZE})) AS id)"
)

CHECK_SHAPE = f"""
WITH {_FULL_ID_RANGE}, results(check_name, n_checked, n_bad) AS ({_CHECK_RESULTS})
SELECT *, n_bad = 0 AS passed FROM results
"""

ID_RANGE_GAPS = f"""
WITH {_FULL_ID_RANGE},
absent AS (
    SELECT unnest(['vocabulary', 'model_state', 'cooccurrences']) AS table_name, id FROM whole_range
    EXCEPT SELECT 'vocabulary', word_id FROM vocabulary
    EXCEPT SELECT 'model_state', id FROM model_state
    EXCEPT SELECT 'cooccurrences', unnest([i, j]) FROM cooccurrences
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS n_ids
FROM (SELECT *, id - row_number() OVER (PARTITION BY table_name ORDER BY id) AS run FROM absent)
GROUP BY table_name, run
"""

SYMMETRY_AUDIT = f"""
WITH {CELLS},
above AS (SELECT i AS low_id, j AS high_id, x AS x_forward FROM cells WHERE i < j),
below AS (SELECT j AS low_id, i AS high_id, x AS x_backward FROM cells WHERE i > j)
SELECT *, IF(x_forward IS NULL OR x_backward IS NULL, 'one_way', 'unequal') AS status
FROM above FULL JOIN below USING (low_id, high_id)
WHERE coalesce(abs(x_forward - x_backward) > 1e-9 * greatest(x_forward, x_backward), true)
"""

WORD_COUNT_PROFILE = f"""
WITH {CELLS},
known AS (SELECT *, {WEIGHT} AS f FROM cells WHERE {IN_VOCABULARY}),
words AS (SELECT i AS word_id, count(*) AS n, sum(x) AS x, sum(f) AS f FROM known GROUP BY i),
contexts AS (SELECT j AS word_id, count(*) AS n, sum(x) AS x, sum(f) AS f FROM known GROUP BY j)
SELECT word_id AS id,
       coalesce(words.n, 0) AS word_cells,
       coalesce(words.x, 0) AS word_x,
       coalesce(words.f, 0) AS word_f,
       coalesce(contexts.n, 0) AS context_cells,
       coalesce(contexts.x, 0) AS context_x,
       coalesce(contexts.f, 0) AS context_f,
       word_f > 40 OR context_f > 40 AS overshoots
FROM vocabulary LEFT JOIN words USING (word_id) LEFT JOIN contexts USING (word_id)
"""

BUCKET_PAIRS = f"""
WITH {CELLS}
SELECT i, j, x, ((i - 1) * 4 // {VOCAB_SIZE})::INT AS bucket FROM cells WHERE {IN_RANGE}
"""

BALANCED_ID_RANGES = f"""
WITH {CELLS},
inside AS (SELECT i FROM cells WHERE {IN_RANGE}),
placed AS (
    SELECT 'equal_width' AS scheme, (i - 1) * 4 // {VOCAB_SIZE} AS bucket, i FROM inside
    UNION ALL
    SELECT 'equal_load', (rank() OVER (ORDER BY i) - 1) * 4 // count(*) OVER (), i FROM inside
)
SELECT scheme, bucket::INT AS bucket, min(i) AS first_id, max(i) AS last_id,
       count(DISTINCT i) AS n_words, count(*) AS n_cells
FROM placed GROUP BY ALL
"""

RENUMBER_BY_FREQUENCY = f"""
WITH {CELLS},
mapping AS (
    SELECT id, row_number() OVER (ORDER BY round(sum(x), 6) DESC, id) AS new_id
    FROM (SELECT unnest([i, j]) AS id, x FROM cells) GROUP BY id
)
SELECT i, j, word.new_id AS new_i, context.new_id AS new_j, x
FROM cells JOIN mapping word ON word.id = i JOIN mapping context ON context.id = j
"""
