"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much.

Each rule depends on a single document, so the job runs in one pass with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coembed.llm.arrays import count_per_group, spans_to_mask, counts_to_offsets
from coembed.llm.frames import Columns, annotate
from coembed.llm.words import Words

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, n_punctuation_lines bigint, n_navigation_lines bigint,"
    " n_boilerplate_lines bigint, lost_share double, base_failed boolean, kept boolean,"
    " clean_text string"
)

# Characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
# Terminal punctuation in Latin, Chinese, Japanese, Arabic and Indic scripts.
SENTENCE_END = "[.!?…。！？؟۔।]"
# Runs of emphatic or decorative punctuation.
NOISE_PATTERN = "[!?#*$%&~^=_]{2,}"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"[|•›]|\s[>·/]\s"
# Common phrases in banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters.

    Attributes:
        max_noise_per_word: Lines with more ``NOISE_PATTERN`` matches per word fail the punctuation
            rule, as do lines that contain no terminal punctuation.
        max_separators_per_word: Lines with more menu separators per word fail the navigation rule.
        boilerplate: Lines of up to ``max_boilerplate_words`` words containing one of these phrases
            (case-insensitive) fail the boilerplate rule, as do duplicates of an earlier line.
        max_lost_share: Maximum fraction of a document's word characters that may be removed.
        min_words: Minimum document word count, before cleaning.
        max_repeat_percent: Maximum percentage of words covered by n-grams of ``repeat_words`` words
            that occur more than once in the document, before cleaning.
    """

    max_noise_per_word: float = 0.3
    max_separators_per_word: float = 0.2
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 25
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each document.

    ``clean_text`` is the text with failing lines removed; lines with no words never fail.
    ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` count the failures
    per rule, and ``lost_share`` is the fraction of word characters removed. ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original
    text, and ``base_failed`` flags it as too short or repetitive. A document exactly at a
    threshold is kept.

    Null or empty text has zero counts and is rejected. Each row is evaluated in full and
    independently, regardless of its id. Other columns pass through unless an output column has the
    same name.
    """
    return annotate(docs, partial(_evaluate_quality, rules=rules), SCHEMA)


def _evaluate_quality(chunk: pa.RecordBatch, rules: QualityRules) -> Columns:
    doc_lines = pc.split_pattern(chunk["text"], "\n")
    lines = doc_lines.flatten()
    doc_offsets = doc_lines.offsets.to_numpy()
    doc_indices = np.repeat(np.arange(len(chunk)), np.diff(doc_offsets))
    words = Words(lines)
    has_word = words.counts > 0

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, doc_offsets[:-1], dtype=np.int64)

    word_bytes = np.diff(words.offsets[words.first]) - words.counts
    char_counts = word_bytes - count_per_group(
        words.raw & 0xC0 == 0x80, words.text_offsets
    )
    is_symbol = np.logical_or.reduce([words.raw == symbol for symbol in SYMBOLS])
    is_duplicate = has_word & _flag_duplicate_lines(lines, doc_indices)
    failures = {
        rule: fails & has_word
        for rule, fails in _check_line_rules(
            lines, words.counts, is_duplicate, rules
        ).items()
    }
    is_removed = np.logical_or.reduce(list(failures.values()))
    in_repeated_ngram = _flag_repeated_ngrams(
        words, doc_indices[words.owners], rules.repeat_words
    )

    n_words = sum_per_doc(words.counts)
    word_chars = sum_per_doc(char_counts)
    n_repeat_words = sum_per_doc(count_per_group(in_repeated_ngram, words.first))
    lost_share = sum_per_doc(char_counts * is_removed) / np.maximum(word_chars, 1)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    retained_lines = pa.ListArray.from_arrays(
        counts_to_offsets(sum_per_doc(~is_removed)).astype(np.int32),
        lines.filter(~is_removed),
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_doc(count_per_group(is_symbol, words.text_offsets)),
        "n_dup_lines": sum_per_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        **{f"n_{rule}_lines": sum_per_doc(fails) for rule, fails in failures.items()},
        "lost_share": lost_share,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    }


def _check_line_rules(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    def has_match(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(lines, pattern, ignore_case=True)
        return matches.to_numpy(zero_copy_only=False)

    has_boilerplate = bool(rules.boilerplate) & has_match(
        "|".join(map(re.escape, rules.boilerplate))
    )
    return {
        "punctuation": ~has_match(SENTENCE_END)
        | (count_matches(NOISE_PATTERN) > rules.max_noise_per_word * n_words),
        "navigation": count_matches(MENU_SEPARATOR)
        > rules.max_separators_per_word * n_words,
        "boilerplate": is_duplicate
        | (has_boilerplate & (n_words <= rules.max_boilerplate_words)),
    }


def _flag_duplicate_lines(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    keys = doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _flag_repeated_ngrams(
    words: Words, doc_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its document."""
    word_ids, _ = words.encoded
    starts = np.arange(max(len(words) - ngram_size + 1, 0))
    starts = starts[doc_indices[starts] == doc_indices[starts + ngram_size - 1]]
    group_ids = doc_indices[starts]
    # Refine groups word by word. Nearly all n-grams are unique after two or three and get pruned.
    for offset in range(ngram_size):
        keys = group_ids * len(words) + word_ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        has_duplicate = group_sizes[group_ids] > 1
        starts = starts[has_duplicate]
        group_ids = group_ids[has_duplicate]
    return spans_to_mask(len(words), starts, starts + ngram_size)
