"""Tests for word tokenization, fingerprint winnowing and batch chunking."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coembed.llm.frames import iter_chunks
from coembed.llm.words import PUNCTUATION_LOWER_TABLE, WHITESPACE_TABLE, Words
from tests.llm import plain


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aB ,\n\x0bé"), max_size=5))
def test_word_tokenization_matches_reference_patterns(texts):
    column = pa.array(["sliced away", *texts])[1:]
    reference_splitters = {
        WHITESPACE_TABLE: plain.spaced_words,
        PUNCTUATION_LOWER_TABLE: plain.bare_words,
    }
    for translation_table, split in reference_splitters.items():
        words = Words(column, translation_table)
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.joined.decode() == "".join(
            f"{word} " for x in texts for word in split(x)
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=30), max_size=4),
    st.integers(1, 3),
    st.integers(3, 8),
)
def test_winnowing_selects_same_fingerprint_for_identical_windows(
    texts, ngram_size, window_size
):
    words = Words(pa.array(map(" ".join, texts), pa.string()))
    fingerprints = {}
    windows = [window for text in texts for window in plain.windows(text, window_size)]
    positions, hashes = words.winnow(ngram_size, window_size)
    for window, *fingerprint in zip(
        windows, positions - words.windows(window_size), hashes, strict=True
    ):
        assert 0 <= fingerprint[0] <= window_size - ngram_size
        assert fingerprints.setdefault(window, fingerprint) == fingerprint


def test_chunks_are_size_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["", "abc", "de", "far too long", "", "f"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch[:0]], n_bytes=5)
    ]
    assert chunks == [["", "abc", "de"], ["far too long"], ["", "f"]]
