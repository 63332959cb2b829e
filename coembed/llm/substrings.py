"""Exact substring deduplication using suffix automata.

The reference set holds one copy of each repeated passage (see :mod:`coembed.llm.repeats`). It is
split into shards of bounded size, and the executors build one suffix automaton per shard. Text is
streamed through the automata, and every maximal match that meets the length threshold is removed.

Shards of the most frequent passages are broadcast and matched map-side against every document, so
a hot passage is never a join key. The reference set grows with the corpus, but the broadcast must
stay bounded: shards beyond a fixed budget stay in the task that builds them, and candidate passages
are shuffled to that task. The budget does not affect the result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from coembed.llm.arrays import (
    count_per_group,
    spans_to_mask,
    find_equal_runs,
    from_bytes,
    nest,
    concat_ranges,
    find_true_runs,
    unnest,
)
from coembed.llm.frames import Columns, annotate, iter_chunks, map_partitions, store
from coembed.llm.repeats import Repeats
from coembed.llm.suffix_automaton import SuffixAutomaton
from coembed.llm.words import Words

SCHEMA = (
    "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>,"
    " kept_text string"
)


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 100_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, and repeats within a document count. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (half-open ranges of word indices) and ``kept_text`` (the text
    without the removed words and their trailing whitespace).

    Null text is treated as empty. Each input row is a separate document and produces one output
    row regardless of ``doc_id``, so duplicate rows count as repeated text. Other columns pass
    through unless their name collides with an output column.

    Args:
        shard_words: Number of reference words per automaton, at 400 bytes of memory per word.
        broadcast_words: Maximum number of reference words whose automata are broadcast.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    repeats = Repeats(docs, min_words)
    reference = store(
        repeats.reference().withColumnRenamed("stretch", "owner"), "reference"
    )
    words_by_bucket = dict(reference.groupBy("heat").agg(F.sum("n_words")).collect())
    hot_buckets = _select_hot_buckets(words_by_bucket, broadcast_words)
    is_hot = col("heat").isin(hot_buckets)
    n_hot_words = sum(words_by_bucket[bucket] for bucket in hot_buckets)

    def build_shard_expr(n_words: int) -> Column:
        return pmod(xxhash64("owner"), lit(max(1, math.ceil(n_words / shard_words))))

    automata = _broadcast_automata(
        reference.filter(is_hot).withColumn("shard", build_shard_expr(n_hot_words))
    )
    cold_matches = None
    if n_cold_words := sum(words_by_bucket.values()) - n_hot_words:
        shard = build_shard_expr(n_cold_words)
        shards = reference.filter(~is_hot).withColumn("shard", shard)
        spans = _probe_shards(shards, repeats.visitors(~is_hot, shard), min_words)
        cold_matches = store(repeats.in_documents(spans), "repeated-spans")

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        return _remove_duplicate_spans(
            chunk, [SuffixAutomaton(*fields) for fields in automata.value], min_words
        )

    return annotate(docs, remove_spans, SCHEMA, cold_matches)


def _select_hot_buckets(words_by_bucket: dict[int, int], budget: int) -> list[int]:
    """Return the highest-frequency buckets whose total word count fits within ``budget``."""
    buckets = sorted(words_by_bucket, reverse=True)
    cumulative_words = np.cumsum([words_by_bucket[bucket] for bucket in buckets])
    return buckets[: np.searchsorted(cumulative_words, budget, side="right")]


def _broadcast_automata(shards: DataFrame) -> Broadcast:
    """Build and broadcast one automaton per shard.

    The automata are sent as plain tuples so executors can deserialize them without this package.
    """

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(shard["text"].combine_chunks())
        return pa.table({"parts": [pickle.dumps(tuple(automaton))]})

    serialized = (
        shards.select("shard", "text")
        .groupBy("shard")
        .applyInArrow(build_automaton, "parts binary")
    )
    automata = [pickle.loads(row.parts) for row in serialized.collect()]
    return shards.sparkSession.sparkContext.broadcast(automata)


def _probe_shards(shards: DataFrame, probes: DataFrame, min_words: int) -> DataFrame:
    """Match each probe against its shard's automaton and return spans within its source segment."""
    columns = ["shard", "digest", "first_word", "text"]
    build_side = shards.selectExpr(*columns, "0 AS role")
    combined = build_side.union(probes.selectExpr(*columns, "1 AS role"))
    return map_partitions(
        combined.repartition("shard").sortWithinPartitions("shard", "role"),
        partial(_match_probes, min_words=min_words),
        "digest binary, start int, end int",
    )


def _match_probes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Build each shard's automaton and stream any number of probe rows through it.

    Within each shard, the reference passages must precede the probe rows.
    """
    current_shard = None
    passages = []
    automaton = None
    for chunk in iter_chunks(batches):
        shards = chunk["shard"].to_numpy()
        is_probe = chunk["role"].to_numpy()
        for run_start, run_end in zip(*find_equal_runs(shards, is_probe)):
            rows = chunk[run_start:run_end]
            if shards[run_start] != current_shard:
                current_shard = shards[run_start]
                passages = []
                automaton = None
            if not is_probe[run_start]:
                passages.append(rows["text"])
                continue
            automaton = automaton or SuffixAutomaton.of(pa.concat_arrays(passages))
            words = Words(rows["text"])
            starts, ends = automaton.matches(words, min_words)
            row_indices = words.owners[starts]
            shift = (
                rows["first_word"].to_numpy()[row_indices] - words.first[row_indices]
            )
            digests = rows["digest"].take(row_indices)
            yield {"digest": digests, "start": starts + shift, "end": ends + shift}


def _remove_duplicate_spans(
    chunk: pa.RecordBatch, automata: Sequence[SuffixAutomaton], min_words: int
) -> Columns:
    words = Words(chunk["text"])
    is_removed = np.zeros(len(words), bool)
    for automaton in automata:
        is_removed |= spans_to_mask(len(words), *automaton.matches(words, min_words))
    if "found" in chunk.column_names:
        rows, starts, ends = unnest(chunk["found"], "start", "end")
        is_removed |= spans_to_mask(
            len(words), words.first[rows] + starts, words.first[rows] + ends
        )

    starts, ends = find_true_runs(is_removed, words.owners)
    doc_indices = words.owners[starts]
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[ends], text_ends[doc_indices]
    )
    drop_indices = np.sort(
        np.concatenate([concat_ranges(byte_starts, byte_ends - byte_starts), text_ends])
    )
    offsets = words.text_offsets - np.searchsorted(drop_indices, words.text_offsets)
    doc_starts = words.first[doc_indices]
    return {
        "n_words": words.counts,
        "n_removed": count_per_group(is_removed, words.first),
        "removed_spans": nest(
            doc_indices, len(chunk), start=starts - doc_starts, end=ends - doc_starts
        ),
        "kept_text": from_bytes(np.delete(words.raw, drop_indices), offsets),
    }
