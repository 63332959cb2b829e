"""NumPy training for the character-level tagger, using a bounded sample of labelled spans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from xxhash import xxh3_64_intdigest

from coembed.llm.frames import Columns, Kernel, map_texts, sanitize_text
from coembed.llm.tagger import N_SYMBOLS, OUTSIDE, PADDING, SYMBOL_CLASSES, Tagger

EXAMPLE_CHARS = 80
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Sampling groups besides the span kinds: random text and hard negatives (digits outside any span).
ANY_TEXT, NEAR_MISS = -1, -2


@dataclass(frozen=True)
class TaggerSettings:
    """Model and training hyperparameters.

    ``examples_per_group`` is the maximum number of ``EXAMPLE_CHARS``-character snippets sampled
    for each span kind, for random text and for hard negatives.
    """

    examples_per_group: int = 2000
    n_features: int = 7
    n_hidden: int = 8
    n_steps: int = 300
    batch_size: int = 42
    learning_rate: float = 0.03
    seed: int = 0


def train_tagger(
    docs: DataFrame,
    kinds: Sequence[str],
    settings: TaggerSettings = TaggerSettings(),
    label: Kernel | None = None,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Snippets are sampled by hash from the whole DataFrame, so duplicates count once and the result
    is independent of partitioning and row order. Spans that are empty, have null fields or whose
    kind is not in ``kinds`` are ignored, and a null array is treated as empty. A tagger trained
    without any spans predicts none.

    ``label`` computes the ``spans`` for a chunk of texts when the DataFrame has no such column.
    """
    span_cols = (
        []
        if label
        else [F.filter("spans", lambda span: span.start < span.end).alias("spans")]
    )
    snippets = map_texts(
        docs.select(sanitize_text().alias("text"), *span_cols),
        partial(_extract_examples, kinds=list(kinds), label=label),
        "group int, symbols binary, tags binary",
    )
    sample = (
        snippets.withColumn("draw", xxhash64("symbols"))
        .groupBy("group", pmod("draw", lit(settings.examples_per_group)))
        .agg(F.min(struct("draw", "symbols", "tags")).alias("example"))
        .select("group", "example.symbols", "example.tags")
    )
    groups = [
        np.array([[list(row.symbols), list(row.tags)] for row in rows], np.uint8)
        for _, rows in groupby(sorted(sample.collect()), lambda row: row.group)
    ]
    return fit(groups, 2 * len(kinds) + 1, settings)


def fit(groups: Sequence[np.ndarray], n_tags: int, settings: TaggerSettings) -> Tagger:
    """Train with Adam on mini-batches sampled evenly across ``groups``.

    Each group has shape ``[example, symbols or tags, character]``.
    """
    rng = np.random.default_rng(settings.seed)
    symbol_features = _build_symbol_features()
    weights = _initial_weights(rng, len(symbol_features), n_tags, settings)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    n_steps = settings.n_steps if any(group[:, 1].any() for group in groups) else 0
    for step in range(1, n_steps + 1):
        n_per_group = max(1, settings.batch_size // len(groups))
        batch = np.concatenate([rng.choice(group, n_per_group) for group in groups])
        tagger = weights._replace(embedding=weights.embedding @ symbol_features)
        _, grads = loss_and_gradients(tagger, *batch.transpose(1, 2, 0))
        grads = grads._replace(embedding=grads.embedding @ symbol_features.T)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        lr = settings.learning_rate * min(1, 3 * (1 - (step - 1) / n_steps))
        for param, grad, exp_avg, exp_avg_sq in zip(
            weights, grads, exp_avgs, exp_avg_sqs
        ):
            grad /= max(grad_norm, 1)
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
    return weights._replace(embedding=weights.embedding @ symbol_features)


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the loss and gradients for ``symbols`` and ``tags``, both ``[time, window]``.

    The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The extra term
    makes the emission scores alone decisive on plain text, which lets decoding skip that text.
    """
    tape = []
    scores = tagger.run(symbols, tape)
    one_hot = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(
        scores.dtype
    )
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores.astype(float))
    log_partition, marginals, expected_transitions = _forward_backward(
        exp_scores, tagger.transitions
    )
    true_transitions = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    normalizers = exp_scores.sum(axis=1, keepdims=True)
    loss = log_partition + np.log(normalizers).sum()
    loss -= 2 * (scores * one_hot).sum() + (true_transitions * tagger.transitions).sum()
    grad_scores = (marginals + exp_scores / normalizers - 2 * one_hot).astype(
        scores.dtype
    )
    grad_transitions = (expected_transitions - true_transitions).astype(scores.dtype)
    return float(loss), Tagger(
        *_back_propagate(tagger, symbols, tape, grad_scores), grad_transitions
    )


def _forward_backward(exp_scores: np.ndarray, transitions: np.ndarray) -> tuple:
    """Compute the log partition function, tag marginals and expected transition counts."""
    exp_transitions = np.exp(transitions.astype(float))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    scaled = exp_scores / scales
    for step in range(len(exp_scores) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (scaled[step] * beta[step])
    expected = exp_transitions * np.tensordot(
        alpha[:-1], (scaled * beta)[1:], ([0, 2], [0, 2])
    )
    return np.log(scales).sum(), alpha * beta, expected


def _back_propagate(
    tagger: Tagger, symbols: np.ndarray, tape: list, grad_scores: np.ndarray
) -> tuple:
    """Compute the embedding, gate and output layer gradients by backpropagation through time."""
    n_features = len(tagger.embedding)
    inputs, in_gate, forget_gate, out_gate, cell_gate, prev_cell, tanh_cell = map(
        np.stack, zip(*tape)
    )
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_from_output = tagger.output[:, :, :-1].mT @ grad_scores
    dh_dc = out_gate * (1 - tanh_cell**2)
    grad_gates = np.stack(
        [
            2 * in_gate * (1 - in_gate) * cell_gate,
            2 * forget_gate * (1 - forget_gate) * prev_cell,
            2 * out_gate * (1 - out_gate) * tanh_cell,
            (1 - cell_gate**2) * in_gate,
        ],
        axis=2,
    )
    grad_gates_flat = grad_gates.reshape(len(tape), 2, -1, symbols.shape[1])
    grad_inputs = np.empty_like(inputs)
    grad_hidden = 0
    grad_cell = 0
    for step in reversed(range(len(tape))):
        grad_hidden = grad_hidden + grad_from_output[step]
        grad_cell = grad_cell + grad_hidden * dh_dc[step]
        grad_gates[step] *= np.stack(
            [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
        )
        grad_inputs[step] = tagger.gates.mT @ grad_gates_flat[step]
        grad_hidden = grad_inputs[step, :, n_features:-1]
        grad_cell = grad_cell * forget_gate[step]

    flat_symbols = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    grad_features = grad_inputs[:, :, :n_features].transpose(2, 0, 1, 3)
    grad_embedding = np.stack(
        [np.bincount(flat_symbols, grad.ravel(), N_SYMBOLS) for grad in grad_features]
    )
    hidden = np.concatenate([out_gate * tanh_cell, inputs[:, :, -1:]], axis=2)
    grad_w_gates = (grad_gates_flat @ inputs.mT).sum(axis=0)
    grad_w_output = (grad_scores @ hidden.mT).sum(axis=0)
    return grad_embedding.astype(grad_w_gates.dtype), grad_w_gates, grad_w_output


def _build_symbol_features() -> np.ndarray:
    """Build the ``[symbol feature, symbol]`` matrix: class indicators, then one row per symbol."""
    classes = [np.isin(range(N_SYMBOLS), list(members)) for members in SYMBOL_CLASSES]
    is_letter_or_digit = np.any(classes[:3], axis=0)
    # Downweight individual letters and digits: they add little signal and overfit a small sample.
    return np.vstack([classes, np.diag(np.where(is_letter_or_digit, 0.1, 1))]).astype(
        np.float32
    )


def _initial_weights(
    rng: np.random.Generator,
    n_symbol_features: int,
    n_tags: int,
    settings: TaggerSettings,
) -> Tagger:
    """Return random weights that always predict "outside", with a symbol-feature embedding."""
    n_features = settings.n_features
    n_hidden = settings.n_hidden
    embedding = rng.normal(0, 0.5, (n_features, n_symbol_features))
    gates = rng.normal(0, 0.2, (2, 4 * n_hidden, n_features + n_hidden + 1))
    gates[:, n_hidden : 2 * n_hidden, -1] = 1
    output = np.zeros((2, n_tags, n_hidden + 1))
    output[:, OUTSIDE, -1] = 1
    params = embedding, gates, output, np.zeros((n_tags, n_tags))
    return Tagger(*(param.astype(np.float32) for param in params))


def _extract_examples(
    chunk: pa.RecordBatch, kinds: list[str], label: Kernel | None
) -> Columns:
    labels = label(chunk)["spans"] if label else chunk["spans"].to_pylist()
    rows = zip(chunk["text"].cast(pa.binary()).to_pylist(), labels)
    examples = [
        example
        for text, spans in rows
        for example in _sample_snippets(text, spans or [], kinds)
    ]
    names = "group", "symbols", "tags"
    return {name: [example[i] for example in examples] for i, name in enumerate(names)}


def _sample_snippets(
    text: bytes, spans: list[dict], kinds: list[str]
) -> Iterator[tuple]:
    """Yield snippets around each span, one digit outside any span and one random character."""
    symbols, text_hash = text.translate(None, CONTINUATION_BYTES), xxh3_64_intdigest(
        text
    )
    tags, random_pos = bytearray(len(symbols)), text_hash % max(len(symbols), 1)
    anchors = [(ANY_TEXT, random_pos, random_pos)]
    for span in spans:
        start = max(span["start"], 0)
        end = min(span["end"], len(symbols))
        if span["kind"] in kinds and start < end:
            kind = kinds.index(span["kind"])
            tags[start:end] = [2 * kind + 1] + [2 * kind + 2] * (end - start - 1)
            anchors.append((kind, start, end))
    digit_positions = (symbols.find(digit) for digit in b"0123456789")
    if hard_negatives := [
        pos for pos in digit_positions if pos >= 0 and tags[pos] == OUTSIDE
    ]:
        anchors.append((NEAR_MISS, hard_negatives[0], hard_negatives[0] + 1))

    width = len(symbols) + 2 * EXAMPLE_CHARS
    symbols, tags = symbols.center(width, bytes([PADDING])), tags.center(
        width, bytes([OUTSIDE])
    )
    for group, start, end in anchors:
        left_context = 1 + ((text_hash >> 32) + start) % max(
            EXAMPLE_CHARS - (end - start) - 1, 1
        )
        snippet = slice(
            EXAMPLE_CHARS + start - left_context,
            2 * EXAMPLE_CHARS + start - left_context,
        )
        yield group, symbols[snippet], bytes(tags[snippet])
