"""Detect benchmark contamination in training text using winnowing fingerprints.

Both sides keep only the minimum n-gram hash of each sliding window (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same hash, so joining on these fingerprints finds every shared
span at least one window long. Each hit is then extended word by word, which also removes false
positives.

If the benchmark fingerprints fit within the broadcast limit, they are joined map-side in a single
pass over the documents, with no shuffle. Larger benchmarks use a salted shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from coembed.llm.arrays import (
    count_per_group,
    find_equal_runs,
    nest,
    counts_to_offsets,
    find_true_runs,
    unnest,
)
from coembed.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    annotate,
    iter_chunks,
    select_keyed_texts,
    map_partitions,
    row_keys,
    store,
    sanitize_text,
)
from coembed.llm.words import PUNCTUATION_LOWER_TABLE, Words
from coembed.plans.limits import BROADCAST_BYTES
from coembed.plans.lookup import lookup_join, checkpoint_and_measure

SCHEMA = (
    "n_words bigint, n_hit bigint, hit_spans array<struct<start: bigint, end: bigint>>,"
    " item_ids array<string>, contaminated boolean"
)
# A seed is a benchmark item's fingerprint plus the surrounding words that a window can cover.
SEED_SCHEMA = "fingerprint bigint, guarantee int, item_id string, window int, n_before int, context string"
HIT_FIELDS = ["item_id", "window", "n_before", "context"]
# Hits are materialized in batches because a phrase shared by many items and many documents can
# produce far more of them than fit in a task's memory.
HIT_BATCH_SIZE = 1 << 14


class Hit(NamedTuple):
    """A candidate match: a seed, and the ``row`` and word ``position`` sharing its fingerprint."""

    row: int
    position: int
    item_id: str | None
    window: int
    n_before: int
    context: str


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Flag the words in each document that match a window of a ``benchmark`` item.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ASCII case and punctuation are ignored.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (half-open ranges of word indices), ``item_ids``
    (distinct and sorted, as strings) and ``contaminated``, which is true when at least one word
    and at least ``min_hit_percent`` percent of the words match.

    Null or empty text has no words, on either side. Items with a null id still match but are
    omitted from ``item_ids``; duplicate ids are listed once. Every row of ``docs`` is preserved
    regardless of ``doc_id``. Other columns pass through unless an output column has the same name.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    seeds, size = checkpoint_and_measure(_build_seeds(benchmark, window_words))
    guarantees = [
        row.guarantee for row in seeds.select("guarantee").distinct().collect()
    ]
    seed_index = hits_df = None
    if size.n_bytes <= BROADCAST_BYTES.of(docs):
        seed_index = docs.sparkSession.sparkContext.broadcast(
            seeds.toArrow().sort_by("fingerprint")
        )
    else:
        joined = lookup_join(
            _compute_fingerprints(docs, guarantees), seeds, "fingerprint", size=size
        )
        hits_agg = collect_set(struct("position", *HIT_FIELDS)).alias("found")
        hits_df = store(joined.groupBy(*ROW_KEY).agg(hits_agg), "benchmark-hits")

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], PUNCTUATION_LOWER_TABLE)
        hits = (
            _probe_seeds(words, seed_index.value, guarantees)
            if seed_index
            else _iter_joined_hits(chunk["found"])
        )
        return _extend_hits(words, hits, min_hit_percent)

    return annotate(docs, scan_chunk, SCHEMA, hits_df)


def _winnow(words: Words, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, at least one per span of ``guarantee`` words."""
    positions, hashes = words.winnow(
        min(guarantee, max(4, guarantee // 2 + 1)), guarantee
    )
    run_starts, _ = find_equal_runs(positions)
    return positions[run_starts], hashes[run_starts]


def _build_seeds(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_seeds(batches):
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_LOWER_TABLE)
            windows = np.minimum(words.counts, window_words)
            # Short items need denser fingerprints. Rounding down to a power of two limits the
            # number of distinct guarantee thresholds.
            rounded = 1 << np.log2(np.maximum(windows, 1)).astype(int)
            guarantees = np.where(windows == window_words, windows, rounded)
            for guarantee in np.unique(guarantees).tolist():
                positions, hashes = _winnow(words, guarantee)
                uses_guarantee = guarantees[words.owners[positions]] == guarantee
                positions, item_rows = (
                    positions[uses_guarantee],
                    words.owners[positions[uses_guarantee]],
                )
                starts = np.maximum(
                    positions - window_words + 1, words.first[item_rows]
                )
                ends = np.minimum(positions + window_words, words.first[item_rows + 1])
                yield {
                    "fingerprint": hashes[uses_guarantee],
                    "guarantee": guarantees[item_rows],
                    "item_id": chunk["item_id"].take(item_rows),
                    "window": windows[item_rows],
                    "n_before": positions - starts,
                    "context": words.phrases(starts, ends),
                }

    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    return map_partitions(items, extract_seeds, SEED_SCHEMA).distinct()


def _compute_fingerprints(docs: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    def extract_fingerprints(batches):
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_LOWER_TABLE)
            for guarantee in guarantees:
                positions, hashes = _winnow(words, guarantee)
                keys = row_keys(chunk, words.owners[positions])
                yield {
                    "fingerprint": hashes,
                    **keys,
                    "position": words.within_text(positions),
                }

    schema = f"fingerprint bigint, {ROW_KEY_SCHEMA}, position int"
    return map_partitions(select_keyed_texts(docs), extract_fingerprints, schema)


def _probe_seeds(
    words: Words, seeds: pa.Table, guarantees: Sequence[int]
) -> Iterator[Hit]:
    """Yield each text's hits against ``seeds``, which must be sorted by fingerprint."""
    seed_hashes = seeds["fingerprint"].to_numpy()
    seed_fields = seeds.select(HIT_FIELDS)
    for guarantee in guarantees:
        word_indices, hashes = _winnow(words, guarantee)
        seed_starts = np.searchsorted(seed_hashes, hashes)
        offsets = counts_to_offsets(
            np.searchsorted(seed_hashes, hashes, side="right") - seed_starts
        )
        for start in range(0, offsets[-1], HIT_BATCH_SIZE):
            hit_indices = np.arange(start, min(start + HIT_BATCH_SIZE, offsets[-1]))
            probe_indices = np.searchsorted(offsets, hit_indices, side="right") - 1
            matched_seeds = seed_fields.take(
                seed_starts[probe_indices] + hit_indices - offsets[probe_indices]
            )
            rows = words.owners[word_indices[probe_indices]]
            positions = words.within_text(word_indices[probe_indices])
            yield from map(
                Hit,
                rows.tolist(),
                positions.tolist(),
                *matched_seeds.to_pydict().values(),
            )


def _iter_joined_hits(hit_lists: pa.ListArray) -> Iterator[Hit]:
    """Yield the hits collected for each text by the shuffle join."""
    rows = unnest(hit_lists)[0]
    structs = hit_lists.flatten()
    for start in range(0, len(rows), HIT_BATCH_SIZE):
        batch_slice = slice(start, start + HIT_BATCH_SIZE)
        fields = (field.to_pylist() for field in structs[batch_slice].flatten())
        yield from map(Hit, rows[batch_slice].tolist(), *fields)


def _extend_hits(words: Words, hits: Iterable[Hit], min_hit_percent: int) -> Columns:
    is_hit = np.zeros(len(words), bool)
    item_ids = [set() for _ in words.counts]
    for row, row_hits in groupby(hits, attrgetter("row")):
        doc_start, doc_end = words.first[row : row + 2]
        doc_words = (
            words.joined[words.offsets[doc_start] : words.offsets[doc_end] - 1]
            .decode()
            .split(" ")
        )
        for hit in row_hits:
            start, end = _extend_match(
                doc_words, hit.position, hit.context.split(" "), hit.n_before
            )
            if end - start >= hit.window:
                is_hit[doc_start + start : doc_start + end] = True
                item_ids[row].add(hit.item_id)

    n_hit = count_per_group(is_hit, words.first)
    starts, ends = find_true_runs(is_hit, words.owners)
    span_rows = words.owners[starts]
    doc_offsets = words.first[span_rows]
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hit_spans": nest(
            span_rows, len(item_ids), start=starts - doc_offsets, end=ends - doc_offsets
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * words.counts),
    }


def _extend_match(
    doc_words: list[str], doc_pos: int, context: list[str], context_pos: int
) -> tuple[int, int]:
    """Return the longest span around ``doc_pos`` matching ``context`` around ``context_pos``."""
    shift = context_pos - doc_pos
    start = end = doc_pos
    while start > max(0, -shift) and doc_words[start - 1] == context[start - 1 + shift]:
        start -= 1
    while (
        end < min(len(doc_words), len(context) - shift)
        and doc_words[end] == context[end + shift]
    ):
        end += 1
    return start, end
