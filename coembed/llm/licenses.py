"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A
single Aho-Corasick pass finds the seeds of all notices, and the ``regex`` library's fuzzy matching
runs only on a small window around each seed. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from coembed.llm.arrays import byte_to_char_offsets, nest
from coembed.llm.frames import Columns, annotate
from coembed.llm.words import PUNCTUATION_LOWER_TABLE, Words

SCHEMA = (
    "n_words bigint, notices array<struct<label: string, phrase: string, first_word: bigint,"
    " start: bigint, end: bigint, edits: int, similarity: double>>"
)


class Notice(NamedTuple):
    """A phrase that indicates a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# The names of four common licenses.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)
# Additional license names and boilerplate. Phrases that differ from another by only a letter or two
# require an exact match.
OTHER_NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("apache", "licensed under the apache license", 3),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NAMES + OTHER_NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all matches ordered by position.

    Texts and phrases are compared as words joined by single spaces, ignoring ASCII case and
    punctuation, and matches align to word boundaries. Each match has the notice's ``label`` and
    ``phrase``, the ``first_word`` index, ``start`` and exclusive ``end`` character offsets into the
    original text, the number of ``edits`` and a ``similarity``, which is 1 for an exact match. All
    exact matches are returned. A fuzzy match is dropped if it overlaps a better or earlier match of
    the same notice.

    Null or empty text has no words and no matches. Each row is scanned independently and in full,
    regardless of its id. Other columns pass through unless an output column has the same name.
    """
    return annotate(docs, _Scanner(notices).scan, SCHEMA)


class _Match(NamedTuple):
    start: int
    end: int
    notice: int
    edits: int


class _Scanner:
    """Matches notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("give at least one notice")
        self.notices = [
            notice._replace(phrase=_normalize(notice.phrase)) for notice in notices
        ]
        self.patterns = []
        self.seeds = ahocorasick.Automaton()
        for notice_id, (_, phrase, max_edits) in enumerate(self.notices):
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"{phrase!r} must be longer than its {max_edits} edits"
                )
            escaped = regex.escape(phrase)
            edit_limits = (
                f"{{e<={edits}}}" if edits else "" for edits in range(max_edits + 1)
            )
            self.patterns.append(
                [
                    regex.compile(f" (?:{escaped} ){limit}(?<= )")
                    for limit in edit_limits
                ]
            )
            seed_offsets = [
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ]
            for start, end in pairwise(seed_offsets):
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice_id, end)])
        self.seeds.make_automaton()

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], PUNCTUATION_LOWER_TABLE)
        # With a leading space, word k lies between space_offsets[k] and space_offsets[k + 1].
        space_offsets = byte_to_char_offsets(
            np.frombuffer(words.joined, np.uint8), words.offsets
        )
        matches = _deduplicate_matches(
            set(self._verify(f" {words.joined.decode()}", space_offsets[words.first]))
        )
        starts, ends, notice_ids, edits = np.array(matches, np.int64).reshape(-1, 4).T
        first_words = np.searchsorted(space_offsets, starts)
        last_words = np.searchsorted(space_offsets, ends) - 1
        rows = words.owners[first_words]
        byte_offsets = np.stack(
            [
                words.text_offsets[rows],
                words.starts[first_words],
                words.ends[last_words],
            ]
        )
        doc_offsets, starts, ends = byte_to_char_offsets(words.raw, byte_offsets)
        phrases = [self.notices[notice_id].phrase for notice_id in notice_ids]
        matches_by_row = nest(
            rows,
            len(chunk),
            label=pa.array(
                [self.notices[notice_id].label for notice_id in notice_ids], pa.string()
            ),
            phrase=pa.array(phrases, pa.string()),
            first_word=words.within_text(first_words),
            start=starts - doc_offsets,
            end=ends - doc_offsets,
            edits=edits,
            similarity=1 - edits / np.array([len(phrase) for phrase in phrases]),
        )
        return {"n_words": words.counts, "notices": matches_by_row}

    def _verify(self, joined_text: str, doc_offsets: np.ndarray) -> Iterator[_Match]:
        """Yield the best match around each seed, bounded by its leading and trailing spaces."""
        for seed_last_pos, seed_entries in self.seeds.iter(joined_text):
            boundary_index = max(doc_offsets.searchsorted(seed_last_pos), 1)
            for notice_id, seed_end in seed_entries:
                _, phrase, max_edits = self.notices[notice_id]
                expected_start = seed_last_pos - seed_end
                search_start = max(
                    expected_start - max_edits, doc_offsets[boundary_index - 1]
                )
                search_end = (
                    min(
                        expected_start + len(phrase) + 1 + max_edits,
                        doc_offsets[boundary_index],
                    )
                    + 1
                )
                for edits, pattern in enumerate(self.patterns[notice_id]):
                    if match := pattern.search(joined_text, search_start, search_end):
                        yield _Match(match.start(), match.end() - 1, notice_id, edits)
                        break


def _normalize(phrase: str) -> str:
    return b" ".join(
        phrase.encode().translate(PUNCTUATION_LOWER_TABLE).split()
    ).decode()


def _deduplicate_matches(matches: set[_Match]) -> list[_Match]:
    """Resolve overlaps per notice, keeping all exact matches or else the one with fewest edits."""
    by_notice = defaultdict(list)
    for match in sorted(matches):
        deduped = by_notice[match.notice]
        if (
            not deduped
            or deduped[-1].end <= match.start
            or deduped[-1].edits == match.edits == 0
        ):
            deduped.append(match)
        elif match.edits < deduped[-1].edits:
            deduped[-1] = match
    return sorted(match for deduped in by_notice.values() for match in deduped)
