"""DuckDB SQL equivalents of the non-random queries in :mod:`coembed.queries.models`."""

from coembed.queries.common_sql import MODEL, VOCAB_SIZE

BUCKET_IDS = f"""
SELECT id, ((id - 1) * 4 // {VOCAB_SIZE})::INT AS bucket
FROM model_state WHERE id BETWEEN 1 AND {VOCAB_SIZE}
"""

EXPORT_WORD_VECTORS = rf"""
WITH {MODEL}
SELECT id,
       IF(word IS NULL OR word = '' OR regexp_matches(word, '[ \t\r\n]'), '#' || id, word) AS label,
       [w[k] + wc[k] FOR k IN [1, 2, 3, 4]] AS vec
FROM model JOIN vocabulary ON word_id = id
"""
