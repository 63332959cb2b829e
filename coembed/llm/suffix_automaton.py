"""Word-level suffix automaton for finding the maximal matches in a text in linear time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coembed.llm.arrays import find_true_runs
from coembed.llm.words import Words

# Sentinel symbol for passage separators and out-of-vocabulary words.
NO_WORD = -1


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the contiguous word sequences found within an indexed passage.

    Attributes:
        vocabulary: The distinct words. A word's symbol is its index in this array.
        moves: Transitions of each state, keyed by symbol. State 0 represents the empty sequence.
        links: Suffix link of each state: the state of its longest suffix with more occurrences.
        depths: Length of the longest sequence that reaches each state.
    """

    vocabulary: pa.Array
    moves: list[dict[int, int]]
    links: list[int]
    depths: list[int]

    @classmethod
    def of(cls, passages: pa.Array) -> SuffixAutomaton:
        """Build the automaton using the online algorithm of Blumer et al. (1985)."""
        words = Words(passages)
        symbols, vocabulary = words.encoded
        transitions = [{}]
        links = [-1]
        depths = [0]
        last = 0
        for symbol in np.insert(symbols, words.first[1:], NO_WORD).tolist():
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        return cls(vocabulary, transitions, links, depths)

    def matches(self, words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of maximal matches of at least ``min_words`` words."""
        word_ids, distinct_words = words.encoded
        symbols = (
            pc.index_in(distinct_words, self.vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()[word_ids]
        )
        # An out-of-vocabulary word ends any match, so only long runs of known words need scanning.
        starts, ends = find_true_runs(symbols != NO_WORD, words.owners)
        is_long = ends - starts >= min_words
        spans = [
            (start + match_end - length, start + match_end)
            for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist())
            for match_end, length in self._peaks(symbols[start:end].tolist())
            if length >= min_words
        ]
        return tuple(np.array(spans, np.int64).reshape(-1, 2).T)

    def _peaks(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the end position and length of each match that cannot be extended."""
        _, transitions, links, depths = self
        state = length = 0
        for position, symbol in enumerate(symbols):
            if symbol not in transitions[state]:
                yield position, length
                while symbol not in transitions[state]:
                    state = links[state]
                length = depths[state]
            state = transitions[state][symbol]
            length += 1
        yield len(symbols), length
