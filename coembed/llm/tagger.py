"""A character-level bidirectional LSTM with a linear-chain CRF on top (Lample et al., 2016).

Tags follow the BIO scheme: 0 is "outside", and 2k + 1 and 2k + 2 begin and continue a span of kind
k. Arrays are time-major with the window axis last, so operations are vectorized across windows.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coembed.llm.arrays import (
    byte_to_char_offsets,
    find_equal_runs,
    counts_to_offsets,
    to_bytes,
)

OUTSIDE = 0
# A character's symbol is its first UTF-8 byte: unique for ASCII, otherwise shared by a whole range.
N_SYMBOLS = 256
PADDING = ord(" ")
# Symbols in a class share part of their embedding, so the model generalizes to rare symbols.
SYMBOL_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, N_SYMBOLS)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    string.punctuation.encode(),
)
# Each window predicts only its core. Its margins overlap the adjacent cores to provide context.
CORE_CHARS = 256
MARGIN_CHARS = 24
WINDOW_BATCH_SIZE = 512


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. The two directions are stacked, forward first.

    Attributes:
        embedding: ``[feature, symbol]``.
        gates: ``[direction, gate unit, input]``, for the input, forget, output and cell gates.
            The inputs are the features, the previous hidden state and a bias term.
        output: ``[direction, tag, input]``. The inputs are the hidden state and a bias term.
        transitions: ``[tag, next tag]``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def run(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute the emission scores ``[time, tag, window]`` for ``symbols[time, window]``.

        If ``tape`` is given, each step's activations are appended to it for backpropagation.
        """
        n_steps, n_windows = symbols.shape
        n_features = len(self.embedding)
        n_hidden = self.gates.shape[1] // 4
        embeddings = self.embedding.T.copy()
        inputs = np.zeros((2, n_features + n_hidden + 1, n_windows), embeddings.dtype)
        inputs[:, -1] = 1
        cell = np.zeros((2, n_hidden, n_windows), embeddings.dtype)
        scores = np.zeros((n_steps, len(self.transitions), n_windows), embeddings.dtype)
        for step, step_symbols in enumerate(np.stack([symbols, symbols[::-1]], axis=1)):
            inputs[:, :n_features] = embeddings.take(step_symbols, axis=0).swapaxes(
                1, 2
            )
            gates = np.tanh(self.gates @ inputs)
            # Compute the sigmoid via tanh, which is much faster than exp and a division.
            gates[:, : 3 * n_hidden] += 1
            gates[:, : 3 * n_hidden] *= 0.5
            in_gate, forget_gate, out_gate, cell_gate = gates.reshape(
                2, 4, n_hidden, n_windows
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * cell_gate
            tanh_cell = np.tanh(cell)
            if tape is not None:
                tape.append(
                    (
                        inputs.copy(),
                        in_gate,
                        forget_gate,
                        out_gate,
                        cell_gate,
                        prev_cell,
                        tanh_cell,
                    )
                )
            np.multiply(out_gate, tanh_cell, out=inputs[:, n_features:-1])
            forward, backward = self.output @ inputs[:, n_features:]
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def find_spans(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, kind, start and end of every span on each text's Viterbi path.

        The scores of all window cores are concatenated and decoded together, so a span may cross
        any number of windows. Where "outside" leads by more than any two transitions can offset,
        the best path provably takes it, so Viterbi only needs to run between those positions.
        """
        data, offsets = to_bytes(texts)
        lengths = np.diff(byte_to_char_offsets(data, offsets))
        # Pad each text and align it to a window boundary so adjacent texts cannot affect it.
        text_starts = CORE_CHARS * counts_to_offsets(
            -(-(lengths + MARGIN_CHARS) // CORE_CHARS)
        )
        padded = np.full(
            text_starts[-1] + CORE_CHARS + 2 * MARGIN_CHARS, PADDING, np.uint8
        )
        symbols = np.split(data[data & 0xC0 != 0x80], np.cumsum(lengths))
        for text_start, text_symbols in zip(text_starts[:-1] + MARGIN_CHARS, symbols):
            padded[text_start : text_start + len(text_symbols)] = text_symbols
        view = np.lib.stride_tricks.sliding_window_view(
            padded, CORE_CHARS + 2 * MARGIN_CHARS
        )
        windows = view[: text_starts[-1] : CORE_CHARS].copy()
        windows[text_starts[1:] // CORE_CHARS - 1, -MARGIN_CHARS:] = PADDING

        positions, scores = self._doubtful(windows)
        text_indices = np.searchsorted(text_starts, positions, side="right") - 1
        is_in_text = positions - text_starts[text_indices] < lengths[text_indices]
        text_indices, positions = (
            text_indices[is_in_text],
            (positions - text_starts[text_indices])[is_in_text],
        )
        run_keys = positions - np.arange(len(positions))
        tags = viterbi(
            scores[is_in_text],
            *find_equal_runs(text_indices, run_keys),
            self.transitions,
        )
        kinds = (tags - 1) // 2
        starts, ends = find_equal_runs(
            text_indices, run_keys, kinds, np.cumsum(tags % 2)
        )
        starts, ends = starts[kinds[starts] >= 0], ends[kinds[starts] >= 0]
        return (
            text_indices[starts],
            kinds[starts],
            positions[starts],
            positions[ends - 1] + 1,
        )

    def _doubtful(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the core positions whose best tag might not be "outside", and their scores."""
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[[OUTSIDE]]
        ).max(axis=1)
        positions, candidate_scores = [], []
        for batch_indices in np.array_split(
            range(len(windows)), 1 + len(windows) // WINDOW_BATCH_SIZE
        ):
            scores = self.run(windows[batch_indices].T)[MARGIN_CHARS:-MARGIN_CHARS]
            is_candidate = np.stack(
                [
                    (step[1:] + max_gain[1:, None]).max(axis=0) > step[OUTSIDE]
                    for step in scores
                ],
                axis=1,
            )
            rows, steps = np.nonzero(is_candidate)
            positions.append(batch_indices[rows] * CORE_CHARS + steps)
            candidate_scores.append(scores[steps, :, rows])
        return np.concatenate(positions), np.concatenate(candidate_scores)


def viterbi(
    scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags per run of ``scores[position, tag]``, with "outside" on both sides."""
    order = np.argsort(starts - ends)
    starts, ends = starts[order], ends[order]
    active_counts = np.searchsorted(
        starts - ends, -np.arange(1, (ends - starts).max(initial=0))
    )
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores[starts] += transitions[OUTSIDE]
    for step, n_runs in enumerate(active_counts, 1):
        positions = starts[:n_runs] + step
        path_scores = best_scores[positions - 1, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    tags = np.zeros(len(scores), np.int64)
    tags[ends - 1] = (best_scores[ends - 1] + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, n_runs in enumerate(active_counts, 1):
        positions = ends[:n_runs] - step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
