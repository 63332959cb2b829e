"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text's lowercased words, each padded with a space on
both sides. Frequency ties are broken by n-gram length (shortest first), then by hash.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from coembed.llm.arrays import find_equal_runs, concat_ranges, to_code_points
from coembed.llm.frames import Columns, annotate, map_texts, store, sanitize_text
from coembed.plans.ordering import top_per_group

UNDETERMINED = "und"
# Caps the size of the profiles broadcast to every executor. There are about 7,000 languages.
MAX_LANGUAGES = 10_000
# An n-gram is encoded as its length (high bits) and hash (low bits), so that it can be packed into
# a single integer with its row index.
HASH_BITS = 40
GRAM_BITS = HASH_BITS + 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = 0x20


class Profiles(NamedTuple):
    """Sorted ``languages`` and each language's ``grams`` in descending order of frequency."""

    languages: list[str]
    grams: list[np.ndarray]
    size: int
    max_chars: int


def learn_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_chars: int = 4
) -> Profiles:
    """Compute the ``size`` most frequent n-grams of up to ``max_chars`` characters per ``lang``.

    N-grams are counted over the full ``text`` of every row, including duplicates. Counts are
    pre-aggregated before the shuffle, so a dominant language does not cause skew. Rows with a null
    ``lang`` or no letters are ignored.
    """
    if not 1 <= max_chars < 1 << GRAM_BITS - HASH_BITS:
        raise ValueError("max_chars must lie in 1..7")
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    count_fn = partial(_count_by_language, max_chars=max_chars)
    ngram_counts = store(
        map_texts(texts, count_fn, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    ranked_grams_expr = (
        "transform(sort_array(collect_list(struct(place, gram))), x -> x.gram) AS grams"
    )
    top_ngrams = top_per_group(
        _top_ngram_candidates(ngram_counts, size), "lang", "n DESC, gram", size
    )
    rows = sorted(top_ngrams.groupBy("lang").agg(expr(ranked_grams_expr)).collect())
    grams = [np.array(row.grams) for row in rows]
    return Profiles([row.lang for row in rows], grams, size, max_chars)


def identify_languages(
    docs: DataFrame, profiles: Profiles, doc_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is closest to the text's, and a ``score``.

    The out-of-place distance sums the rank differences of the text's ``doc_grams`` most frequent
    n-grams, using the profile size as the penalty for a missing n-gram. ``score`` is 1 minus the
    ratio of that distance to the maximum possible. Ties go to the language that sorts first.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if there are no
    profiles. Predictions use the full text and no other input. Other columns pass through unless an
    output column has the same name.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def predict_chunk(chunk: pa.RecordBatch) -> Columns:
        return _predict_languages(
            chunk["text"], Profiles(*broadcast_profiles.value), doc_grams
        )

    return annotate(docs, predict_chunk, "lang_pred string, score double")


def _top_ngram_candidates(ngram_counts: DataFrame, size: int) -> DataFrame:
    """Select a small superset of each language's top ``size`` n-grams using a count histogram."""
    banded = ngram_counts.selectExpr("*", "floor(4 * log2(n)) AS band")
    n_above_expr = (
        "sum(count) OVER (PARTITION BY lang ORDER BY band DESC) - count AS n_above"
    )
    cutoffs = store(
        banded.groupBy("lang", "band")
        .count()
        .selectExpr("*", n_above_expr)
        .filter(f"n_above < {size}")
        .groupBy("lang")
        .agg(F.min("band").alias("lowest")),
        "gram-floors",
    )
    if cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it the right column?"
        )
    return banded.join(broadcast(cutoffs), "lang").filter("band >= lowest")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded words as code points, and each code point's row index.

    Texts with no letters are replaced with spaces.
    """
    chars = to_code_points(f" {'  '.join(texts.to_pylist())} ")
    lengths = pc.utf8_length(texts).to_numpy() + 2
    lower_table = np.full(chars.max() + 1, SPACE, np.uint32)
    is_letter = np.zeros(chars.max() + 1, bool)
    for char in map(chr, pc.unique(pa.array(chars)).to_pylist()):
        if unicodedata.category(char)[0] in "LM":
            lower_table[ord(char)], is_letter[ord(char)] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    has_letter = np.logical_or.reduceat(
        is_letter.take(chars), np.cumsum(lengths) - lengths
    )
    chars = np.where(
        np.repeat(has_letter, lengths), lower_table.take(chars), np.uint32(SPACE)
    )
    return chars, np.repeat(np.arange(len(texts)), lengths)


def _count_ngrams(
    chars: np.ndarray, group_ids: np.ndarray, max_chars: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct ``group_id << GRAM_BITS | gram`` keys and counts per n-gram length."""
    in_word = chars != SPACE
    prefixes = group_ids << GRAM_BITS
    hashes = np.zeros(len(chars), np.uint64)
    is_gram = in_word
    for length in range(1, max_chars + 1):
        last_chars = chars[length - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes += last_chars
        hashes *= MULTIPLIER
        if length == 2:
            is_gram = in_word[:-1] | in_word[1:]
        elif length > 2:
            is_gram = is_gram[:-1] & in_word[length - 2 : -1]
        keys = (hashes >> 64 - HASH_BITS).view(np.int64)
        keys |= prefixes[: len(last_chars)]
        keys = keys[is_gram]
        keys.sort()
        starts, ends = find_equal_runs(keys)
        yield keys[starts] | length << HASH_BITS, ends - starts


def _count_by_language(chunk: pa.RecordBatch, max_chars: int) -> Columns:
    languages = chunk["lang"].dictionary_encode()
    chars, rows = _normalize_texts(chunk["text"])
    language_ids = languages.indices.to_numpy().astype(np.int64)[rows]
    keys, counts = map(
        np.concatenate, zip(*_count_ngrams(chars, language_ids, max_chars))
    )
    labels = languages.dictionary.take(keys >> GRAM_BITS)
    return {"lang": labels, "gram": keys & (1 << GRAM_BITS) - 1, "n": counts}


def _predict_languages(texts: pa.Array, profiles: Profiles, doc_grams: int) -> Columns:
    if not profiles.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    keys, counts = map(
        np.concatenate,
        zip(*_count_ngrams(*_normalize_texts(texts), profiles.max_chars)),
    )
    rows = keys >> GRAM_BITS
    max_count = counts.max(initial=0)
    # Sorting one packed key is much faster than a multi-key sort on (row, count desc, n-gram).
    sort_keys = np.sort(
        (rows * max_count + max_count - counts) * len(keys) + np.arange(len(keys))
    )
    n_distinct = np.bincount(rows, minlength=len(texts))
    n_top = np.minimum(n_distinct, min(doc_grams, profiles.size))
    top_keys = keys[
        sort_keys[concat_ranges(np.cumsum(n_distinct) - n_distinct, n_top)]
        % max(len(keys), 1)
    ]
    rows = top_keys >> GRAM_BITS
    doc_ranks = concat_ranges(np.zeros_like(n_top), n_top)
    grams = pa.array(top_keys & (1 << GRAM_BITS) - 1).dictionary_encode()

    distances = []
    for profile_grams in profiles.grams:
        profile_ranks = pc.index_in(
            grams.dictionary, pa.array(profile_grams)
        ).fill_null(2 * profiles.size)
        rank_diffs = np.minimum(
            np.abs(profile_ranks.take(grams.indices).to_numpy() - doc_ranks),
            profiles.size,
        )
        distances.append(np.bincount(rows, rank_diffs, len(texts)))
    predictions = np.array(profiles.languages, object)[np.argmin(distances, axis=0)]
    scores = 1 - np.min(distances, axis=0) / np.maximum(n_top * profiles.size, 1)
    return {
        "lang_pred": np.where(n_top > 0, predictions, UNDETERMINED),
        "score": scores * (n_top > 0),
    }
