"""Build the reference text for substring deduplication: one copy of each repeated passage.

A window is ``min_words`` consecutive words. Shuffling a hash of every window would move several
times the corpus size, so candidates are narrowed in two stages, neither with false negatives:

1. Identical windows share a minimizer n-gram. If a minimizer is selected only once in the corpus,
   all windows that select it are unique. The rest form each document's candidate *stretches*.
2. The windows of the deduplicated stretches are counted by a pair of 64-bit fingerprints.

Both stages use map-side partial aggregation, so a hot passage shuffles only one row per task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    first,
    floor,
    inline,
    log2,
    min_by,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from coembed.llm.arrays import spans_to_mask, find_equal_runs, find_true_runs, unnest
from coembed.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    select_keyed_texts,
    look_up,
    map_texts,
    row_keys,
    store,
)
from coembed.llm.words import MULTIPLIERS, Words

FINGERPRINT = ["high", "low"]


class Repeats:
    """An index of a corpus's repeated windows, each assigned to one stretch that contains it.

    A window's ``heat`` is its frequency bucket, ``floor(log2(occurrences))``. Passage DataFrames
    have the columns ``stretch``, its ``digest``, ``first_word``, ``n_words`` and ``text``.
    """

    def __init__(self, docs: DataFrame, min_words: int):
        self._min_words = min_words
        self._places = store(
            _find_candidate_stretches(select_keyed_texts(docs), min_words), "stretches"
        )
        self._distinct = store(
            self._places.groupBy("digest")
            .agg(count("*").alias("copies"), first("text").alias("text"))
            .withColumn("stretch", monotonically_increasing_id()),
            "distinct-stretches",
        )
        self._windows = map_texts(
            self._distinct.drop("digest"),
            partial(_fingerprint_windows, min_words=min_words),
            "high bigint, low bigint, stretch bigint, position int, copies bigint",
        )
        self._repeated = store(
            self._windows.groupBy(*FINGERPRINT)
            .agg(
                floor(log2(F.sum("copies"))).alias("heat"),
                F.min("stretch").alias("owner"),
                min_by("position", "stretch").alias("position"),
            )
            .filter("heat > 0"),
            "repeated-windows",
        )

    def reference(self) -> DataFrame:
        """Return passages, each with a single ``heat``, that cover every repeated window once."""
        canonical = self._repeated.selectExpr(
            "owner AS stretch", "position", "heat AS label"
        )
        return self._passages(canonical).withColumnRenamed("label", "heat")

    def visitors(self, predicate: Column, shard: Column) -> DataFrame:
        """Return passages that may match the filtered reference, each with its target ``shard``.

        Both arguments are expressions over a window's ``heat`` and ``owner`` columns.
        """
        # Half the fingerprint suffices as a join key: a collision only adds an extra target shard.
        window_shards = self._repeated.filter(predicate).select(
            "high", shard.alias("label")
        )
        routed = self._windows.select("high", "stretch", "position").join(
            window_shards, "high"
        )
        return self._passages(routed).withColumnRenamed("label", "shard")

    def in_documents(self, spans: DataFrame) -> DataFrame:
        """Map stretch-relative spans (``digest``, ``start``, ``end``) to per-document spans."""
        grouped = spans.groupBy("digest").agg(
            expr("collect_list(struct(start, end)) AS spans")
        )
        return (
            look_up(
                self._places.drop("text"), store(grouped, "stretch-spans"), "digest"
            )
            .select(*ROW_KEY, "first_word", inline("spans"))
            .selectExpr(
                *ROW_KEY, "first_word + start AS start", "first_word + end AS end"
            )
            .groupBy(*ROW_KEY)
            .agg(expr("collect_set(struct(start, end)) AS found"))
        )

    def _passages(self, windows: DataFrame) -> DataFrame:
        """Merge adjacent windows with the same ``stretch`` and ``label`` and extract their text."""
        grouped = windows.groupBy("stretch").agg(
            expr("collect_list(struct(position, label)) AS found")
        )
        return map_texts(
            self._distinct.drop("copies").join(grouped, "stretch"),
            partial(_extract_passages, min_words=self._min_words),
            "stretch bigint, digest binary, label bigint, first_word int, n_words int, text string",
        )


def _find_candidate_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    location_cols = [*ROW_KEY, "start", "end"]
    anchors = map_texts(
        texts,
        partial(_anchor_windows, min_words=min_words),
        f"anchor bigint, {ROW_KEY_SCHEMA}, start int, end int",
    )
    unique_spans = (
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("n"), *(F.min(name).alias(name) for name in location_cols)
        )
        .filter("n = 1")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(expr("collect_list(struct(start, end)) AS found"))
    )
    return map_texts(
        texts.join(unique_spans, ROW_KEY, "left"),
        partial(_extract_stretches, min_words=min_words),
        f"{ROW_KEY_SCHEMA}, first_word int, text string",
    ).withColumn("digest", unhex(sha2("text", 256)))


def _anchor_windows(chunk: pa.RecordBatch, min_words: int) -> Columns:
    """Return one row per run of consecutive windows that share a minimizer n-gram."""
    words = Words(chunk["text"])
    minimizers, hashes = words.winnow(-(-min_words // 3), min_words)
    starts, ends = find_equal_runs(minimizers)
    window_starts = words.windows(min_words)[starts]
    relative_starts = words.within_text(window_starts)
    return {
        "anchor": hashes[starts],
        **row_keys(chunk, words.owners[window_starts]),
        "start": relative_starts,
        "end": relative_starts + ends - starts,
    }


def _extract_stretches(chunk: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(chunk["text"])
    rows, starts, ends = unnest(chunk["found"], "start", "end")
    is_candidate = np.zeros(len(words), bool)
    is_candidate[words.windows(min_words)] = True
    is_candidate &= ~spans_to_mask(
        len(words), words.first[rows] + starts, words.first[rows] + ends
    )
    starts, ends = find_true_runs(is_candidate, words.owners)
    return {
        **row_keys(chunk, words.owners[starts]),
        "first_word": words.within_text(starts),
        "text": words.phrases(starts, ends + min_words - 1),
    }


def _fingerprint_windows(chunk: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(chunk["text"])
    window_starts = words.windows(min_words)
    hashes = (
        words.gram_hashes(min_words, multiplier)[window_starts]
        for multiplier in MULTIPLIERS
    )
    return {
        **dict(zip(FINGERPRINT, hashes)),
        **{
            name: chunk[name].take(words.owners[window_starts])
            for name in ("stretch", "copies")
        },
        "position": words.within_text(window_starts),
    }


def _extract_passages(chunk: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(chunk["text"])
    rows, positions, labels = unnest(chunk["found"], "position", "label")
    order = np.lexsort((positions, rows, labels))
    rows, window_starts, labels = (
        rows[order],
        (words.first[rows] + positions)[order],
        labels[order],
    )
    run_starts, run_ends = find_equal_runs(
        labels, rows, window_starts - np.arange(len(window_starts))
    )
    starts = window_starts[run_starts]
    ends = window_starts[run_ends - 1] + min_words
    return {
        **{
            name: chunk[name].take(words.owners[starts])
            for name in ("stretch", "digest")
        },
        "label": labels[run_starts],
        "first_word": words.within_text(starts),
        "n_words": ends - starts,
        "text": words.phrases(starts, ends),
    }
