"""Brute-force DuckDB equivalents of the :mod:`coembed.llm.queries` reports expressible in SQL."""

REPEATED_SPANS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS n_ahead
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
),
counted AS (
    SELECT *, n_ahead = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
),
uncovered AS (
    SELECT * FROM counted
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM uncovered GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc)
"""

_BARE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_BARE_WORDS} AS words FROM documents
),
items AS (SELECT item_id::VARCHAR AS item_id, {_BARE_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id,
           unnest([words[k + 1 : k + 13] FOR k IN range(greatest(len(words) - 12, 1))]) AS run
    FROM items WHERE len(words) > 0
),
ahead AS (
    SELECT doc, generate_subscripts(words, 1) AS place,
           unnest([words[k + 1 : k + 13] FOR k IN range(len(words))]) AS next_words
    FROM split
),
occurrences AS (
    SELECT doc, item_id, unnest(range(place, place + n)) AS hit
    FROM ahead CROSS JOIN (SELECT DISTINCT len(run) AS n FROM windows)
    JOIN windows ON run = next_words[1 : n] AND len(run) = n
),
hits AS (
    SELECT doc, count(DISTINCT hit) AS n_places, count(DISTINCT item_id) AS n_listed,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM occurrences GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit,
       coalesce(n_listed, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc)
"""
