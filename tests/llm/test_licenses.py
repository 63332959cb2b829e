"""Tests for fuzzy license matching. The misspelled notices are synthetic."""

import random

import pytest

from coembed.llm.licenses import Notice, scan_licenses
from tests.llm import plain
from tests.llm.corpus import documents, collect_sorted


def test_matches_report_edit_distance_and_original_text_offsets(spark):
    text = "😀 é -- GNU Generäl  Public\nLicence; (CC BY-NC)"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        (x.label, x.first_word, x.edits, text[x.start : x.end]) for x in row.notices
    ] == [
        ("gpl", 2, 2, "GNU Generäl  Public\nLicence"),
        ("cc-by", 6, 0, "CC BY"),
        ("cc-by-nc", 6, 0, "CC BY-NC"),
    ]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    notice = Notice("x", "free for all uses", 3)
    rng = random.Random(1)
    texts = []
    for _ in range(600):
        chars = list(f"so {notice.phrase} now")
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "feral s", k=rng.randrange(2)
            )
        texts.append("".join(chars))
    for text, row in zip(
        texts, collect_sorted(scan_licenses(documents(spark, texts), [notice]))
    ):
        ngrams = (
            ngram for n in range(1, 9) for ngram in plain.windows(text.split(), n)
        )
        min_edits = min(
            plain.edit_distance(" ".join(ngram), notice.phrase) for ngram in ngrams
        )
        assert [match.edits for match in row.notices] == (
            [min_edits] if min_edits <= 3 else []
        ), text
        for match in row.notices:
            matched_text = " ".join(text[match.start : match.end].split())
            assert plain.edit_distance(matched_text, notice.phrase) == match.edits


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["the mit", "license", "", "cc", None, "by"]).coalesce(1)
    assert not any(row.notices for row in scan_licenses(docs).collect())


def test_returns_all_overlapping_exact_matches(spark):
    (row,) = scan_licenses(
        documents(spark, ["no no no"]), [Notice("x", "No, no", 1)]
    ).collect()
    assert [match.first_word for match in row.notices] == [0, 1]


@pytest.mark.parametrize("notices", [[], [Notice("x", "ab", 2)], [Notice("x", "...")]])
def test_rejects_notices_without_a_seed(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), notices)
