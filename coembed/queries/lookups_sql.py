"""DuckDB SQL equivalents of the exact queries in :mod:`coembed.queries.lookups`."""

from coembed.queries.common_sql import ALL_PAIRS, WIDE_VECTORS

_UNIT_VECTORS = f"""{WIDE_VECTORS},
units AS MATERIALIZED (
    SELECT id, [v / norm FOR v IN vec] AS vec
    FROM (SELECT *, sqrt(list_sum([v * v FOR v IN vec])) AS norm FROM wide) WHERE norm > 0
)"""

NEAREST_WORDS = f"""
WITH {_UNIT_VECTORS},
cosines AS (
    SELECT asked.id, other.id AS neighbor_id, list_dot_product(asked.vec, other.vec) AS cosine
    FROM units asked JOIN units other ON other.id != asked.id
    WHERE asked.id IN (SELECT a_id FROM word_probes)
)
SELECT id, (row_number() OVER by_cosine)::INT AS place, neighbor_id, cosine
FROM cosines
WINDOW by_cosine AS (PARTITION BY id ORDER BY round(cosine, 9) DESC, neighbor_id)
QUALIFY place <= 10
"""

WORD_ANALOGIES = f"""
WITH {_UNIT_VECTORS},
targets AS (
    SELECT word_probes.*, [b.vec[k] - a.vec[k] + c.vec[k] FOR k IN range(1, 33)] AS target
    FROM word_probes
    JOIN units a ON a.id = a_id JOIN units b ON b.id = b_id JOIN units c ON c.id = c_id
),
cosines AS (
    SELECT probe_id, id AS word_id, list_cosine_similarity(target, vec) AS cosine
    FROM targets JOIN units ON id NOT IN (a_id, b_id, c_id)
    WHERE list_dot_product(target, target) > 0
)
SELECT probe_id, (row_number() OVER by_cosine)::INT AS place, word_id, cosine
FROM cosines
WINDOW by_cosine AS (PARTITION BY probe_id ORDER BY round(cosine, 9) DESC, word_id)
QUALIFY place <= 3
"""

TOP_UNSEEN_CONTEXTS = f"""
WITH {ALL_PAIRS}
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY score DESC, j))::INT AS place, j, score
FROM all_pairs WHERE i IN (SELECT a_id FROM word_probes) AND i != j AND NOT has_cell
QUALIFY place <= 10
"""
