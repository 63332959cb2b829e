"""Tests for the suffix automaton and substring deduplication."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coembed.llm.substrings import remove_repeated_spans
from coembed.llm.suffix_automaton import SuffixAutomaton
from coembed.llm.words import Words
from tests.llm import plain
from tests.llm.corpus import documents, collect_sorted


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc"), max_size=3),
    st.text("abcd", max_size=25),
    st.integers(1, 4),
)
def test_automaton_finds_exactly_the_maximal_matches(passages, text, min_words):
    def is_match(start, end):
        return (
            0 <= start
            and end <= len(text)
            and any(text[start:end] in passage for passage in passages)
        )

    expected = [
        (start, end)
        for start in range(len(text))
        for end in range(start + min_words, len(text) + 1)
        if is_match(start, end)
        and not is_match(start - 1, end)
        and not is_match(start, end + 1)
    ]
    automaton = SuffixAutomaton.of(pa.array(map(" ".join, passages), pa.string()))
    assert (
        list(zip(*automaton.matches(Words(pa.array([" ".join(text)])), min_words)))
        == expected
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 10**6])
@pytest.mark.usefixtures("large_plans")
def test_result_matches_reference_regardless_of_broadcast_limit(spark, broadcast_words):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(80))) for _ in range(60)]
    texts += [f"{n} a hot passage in many of the texts {n}" for n in range(20)] + texts[
        :1
    ] * 20
    result_df = remove_repeated_spans(documents(spark, texts), 7, 200, broadcast_words)
    expected = plain.without_repeats(texts, 7)
    for text, row, expected_words in zip(
        texts, collect_sorted(result_df), expected, strict=True
    ):
        assert row.kept_text.split() == expected_words
        assert row.n_removed == len(text.split()) - len(expected_words)
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)


def test_preserves_whitespace_in_retained_text(spark):
    rows = collect_sorted(
        remove_repeated_spans(documents(spark, [" x\n\na b  c\ty\n", "z a b c "]), 3)
    )
    assert [row.kept_text for row in rows] == [" x\n\ny\n", "z "]
    assert [row.removed_spans for row in rows] == [[(1, 4)], [(1, 4)]]
