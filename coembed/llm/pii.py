"""Finding and masking personal data with a character tagger and checked patterns.

The tagger reads every character of every text, in a single pass without a shuffle. It also finds
what strict patterns reject or do not cover, such as mistyped card numbers and credentials, and any
further kind that it is given labels for, such as names.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coembed.llm.frames import Columns, annotate
from coembed.llm.pii_patterns import (
    CHECKED_KINDS,
    KINDS,
    Span,
    find_pattern_matches,
    is_valid,
)
from coembed.llm.tagger import Tagger
from coembed.llm.tagger_training import TaggerSettings, train_tagger

SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
SCHEMA = f"spans array<struct<{SPAN_FIELDS}, checked: boolean>>, masked_text string"


class PiiModel(NamedTuple):
    """A trained tagger and the names of the PII kinds it predicts."""

    tagger: Tagger
    kinds: tuple[str, ...]


def label_by_pattern(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of regex matches for all ``KINDS``, for use as weak labels."""
    return annotate(docs, _label_chunk, f"spans array<struct<{SPAN_FIELDS}>>")


def train_pii_tagger(
    labelled: DataFrame,
    settings: TaggerSettings = TaggerSettings(),
    kinds: Sequence[str] = KINDS,
) -> PiiModel:
    """Train a tagger for ``kinds`` on a bounded sample of ``text`` with labelled ``spans``."""
    if not kinds or len(set(kinds)) < len(kinds):
        raise ValueError("give at least one kind, and each only once")
    return PiiModel(train_tagger(labelled, kinds, settings), tuple(kinds))


def train_on_patterns(
    docs: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> PiiModel:
    """Train a tagger for ``KINDS`` in one pass, using :func:`label_by_pattern`'s weak labels."""
    return PiiModel(train_tagger(docs, KINDS, settings, _label_chunk), KINDS)


def find_personal_data(
    docs: DataFrame, model: PiiModel, min_chars: int = 7
) -> DataFrame:
    """Add PII ``spans`` and ``masked_text``, with placeholders such as ``[EMAIL]`` for the spans.

    Each span has a ``kind`` and character offsets ``start`` and ``end`` (exclusive). Spans are
    sorted by kind (``CHECKED_KINDS`` first, then the model's other kinds), then by start.
    ``checked`` spans are regex matches that passed validation and are always included. The rest
    are tagger predictions of at least ``min_chars``, expanded to alphanumeric boundaries and
    dropped if they overlap a checked span. Overlapping spans share the first span's placeholder.

    Null text is treated as empty and has no spans. Each row is processed in full and independently,
    regardless of its id. Other columns pass through unless an output column has the same name.
    """
    return annotate(
        docs, partial(_detect_pii, model=model, min_chars=min_chars), SCHEMA
    )


def _label_chunk(chunk: pa.RecordBatch) -> Columns:
    spans = [[] for _ in range(len(chunk))]
    for row, span, _ in find_pattern_matches(chunk["text"], KINDS):
        spans[row].append(span._asdict())
    return {"spans": spans}


def _detect_pii(chunk: pa.RecordBatch, model: PiiModel, min_chars: int) -> Columns:
    texts, (tagger, kinds) = chunk["text"].to_pylist(), model
    tagged, checked = ([[] for _ in texts] for _ in range(2))
    for row, kind, start, end in np.column_stack(
        tagger.find_spans(chunk["text"])
    ).tolist():
        prev_end = tagged[row][-1].end if tagged[row] else 0
        if end - (start := max(start, prev_end)) >= min_chars:
            tagged[row].append(
                Span(kinds[kind], *_expand_span(texts[row], start, end, prev_end))
            )
    for row, span, matched_text in find_pattern_matches(chunk["text"], CHECKED_KINDS):
        if is_valid(span.kind, matched_text):
            checked[row].append(span)
    spans = list(
        map(partial(_reconcile_spans, order=CHECKED_KINDS + kinds), checked, tagged)
    )
    return {"spans": spans, "masked_text": list(map(_mask_spans, texts, spans))}


def _expand_span(text: str, start: int, end: int, min_start: int) -> tuple[int, int]:
    """Expand a span to ASCII alphanumeric boundaries, since a partly masked key is still a leak."""

    def splits_token(pos: int) -> bool:
        return (
            min_start < pos < len(text) and text[pos - 1 : pos + 1].encode().isalnum()
        )

    while splits_token(start):
        start -= 1
    while splits_token(end):
        end += 1
    return start, end


def _reconcile_spans(
    checked: list[Span], tagged: list[Span], order: Sequence[str]
) -> list[tuple]:
    checked = sorted(checked, key=lambda span: span.start)
    starts = [span.start for span in checked]
    max_ends = list(accumulate((span.end for span in checked), max, initial=0))
    disjoint = [
        span for span in tagged if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    spans = [(*span, True) for span in checked] + [(*span, False) for span in disjoint]
    return sorted(spans, key=lambda span: (order.index(span[0]), span[1]))


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
