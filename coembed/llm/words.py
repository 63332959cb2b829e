"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from coembed.llm.arrays import from_bytes, counts_to_offsets, concat_ranges, to_bytes

SPACE = 0x20
# Any two odd numbers with well-mixed bits give independent n-gram hashes.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Byte translation tables for word splitting. Each maps its separators to a space.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
PUNCTUATION_LOWER_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class Words:
    """The words of a batch of texts as flat arrays, indexed from 0 across the whole batch.

    Attributes:
        raw: The UTF-8 bytes of the texts, with one space after each text.
        text_offsets: The start offset of each text in ``raw``, followed by the final end offset.
        starts, ends: The start and end offsets of each word in ``raw``.
        first: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.raw, self.text_offsets = to_bytes(padded)
        self._translated = np.frombuffer(
            self.raw.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._translated != SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def joined(self) -> bytes:
        """All words concatenated, each followed by one space."""
        keep_mask = self._translated != SPACE
        keep_mask[self.ends] = True
        return self._translated[keep_mask].tobytes()

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each word in ``joined``, followed by the final end offset."""
        return counts_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary-encoded words as ``(indices, dictionary)``, with trailing spaces."""
        dict_array = from_bytes(
            np.frombuffer(self.joined, np.uint8), self.offsets
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        indices, dictionary = self.encoded
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(dictionary)
        )[indices]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def within_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within their texts."""
        return word_indices - self.first[self.owners[word_indices]]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty, half-open span, joined by single spaces."""
        joined = self.joined
        bounds = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return [joined[start:end] for start, end in bounds]

    def gram_hashes(self, length: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
        """Hash every n-gram of ``length`` words. Only the hashes at :meth:`windows` are valid."""
        n_grams = max(len(self) - length + 1, 0)
        hashes = np.zeros(n_grams, np.uint64)
        for shift in range(length):
            hashes += self.hashes[shift : shift + n_grams]
            hashes *= np.uint64(multiplier)
        return hashes.view(np.int64)

    def winnow(
        self, ngram_size: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the minimum-hash n-gram in each of :meth:`windows`.

        Identical windows select the same n-gram at the same relative offset, wherever they occur.
        """
        hashes = self.gram_hashes(ngram_size)
        # Pack the position into the low 32 bits of each key so the minimum also gives the argmin.
        min_keys = hashes >> 32 << 32 | np.arange(len(hashes))
        span, n_grams = 1, window_size - ngram_size + 1
        while span < n_grams:
            step = min(span, n_grams - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        min_indices = min_keys[self.windows(window_size)] & 0xFFFFFFFF
        return min_indices, hashes[min_indices]
