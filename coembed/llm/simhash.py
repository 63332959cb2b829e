"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Grouping reads the text once and never shuffles it. Fingerprints are deduplicated before the
similarity search, so a set of exact duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, md5
from xxhash import xxh64_intdigest

from coembed.functions.names import quoted_columns
from coembed.llm.arrays import counts_to_offsets, concat_ranges
from coembed.llm.components import connected_components
from coembed.llm.frames import (
    Columns,
    annotate,
    look_up,
    store,
    temp_column_name,
    sanitize_text,
)
from coembed.llm.hamming import N_BITS, build_hamming_edges
from coembed.llm.words import WHITESPACE_LOWER_TABLE, Words

# Matches the seed of Spark's ``xxhash64`` so that fingerprints can be reproduced in SQL.
SEED = 42


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column: the bitwise majority vote of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts,
    and a tie sets the bit to 0. A text with fewer than ``shingle_words`` words is a single shingle.
    A null or empty text has fingerprint 0.
    """
    return annotate(
        docs,
        partial(_compute_simhash, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words get
    no special treatment. Duplicate rows and rows with null ids are preserved; a component with only
    null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = store(fingerprints, "fingerprints")
    members, representatives = _find_components(
        fingerprints, col("doc_id"), max_distance
    )
    component_ids = look_up(members, representatives, "root").selectExpr(
        "fingerprint", "first AS component_id"
    )
    grouped = look_up(fingerprints, store(component_ids, "components"), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash
    of the text. If rows have the same id and text, an arbitrary one is kept.
    """
    doc_id_str = coalesce(col("doc_id").cast("string"), lit(""))
    # Use a single flat join key so the join reuses the partitioning and the text is shuffled once.
    dedup_key = concat(md5(sanitize_text()), doc_id_str)
    fingerprints = add_fingerprints(
        docs.select("doc_id", "text", dedup_key.alias("key")), shingle_words
    )
    order = expr("struct(doc_id IS NULL AS lacks_id, doc_id, key)")
    _, representatives = _find_components(
        store(fingerprints.drop("text"), "fingerprints"), order, max_distance
    )
    key_col = temp_column_name()
    return (
        docs.withColumn(key_col, dedup_key)
        .dropDuplicates([key_col])
        .join(representatives.select(col("first.key").alias(key_col)), key_col)
        .selectExpr(*quoted_columns(docs))
    )


def _find_components(
    fingerprints: DataFrame, order: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``root`` of each ``fingerprint``, and each root's minimum ``order`` as ``first``."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    distinct = store(distinct, "distinct-fingerprints")
    roots = connected_components(build_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = store(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        ),
        "members",
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    return members.drop("first"), store(representatives, "firsts")


def _compute_simhash(chunk: pa.RecordBatch, shingle_words: int) -> Columns:
    words = Words(chunk["text"], WHITESPACE_LOWER_TABLE)
    has_words = words.counts > 0
    shingle_lengths = np.minimum(words.counts[has_words], shingle_words)
    shingle_counts = words.counts[has_words] - shingle_lengths + 1
    starts = concat_ranges(words.first[:-1][has_words], shingle_counts)
    shingles = words.phrases(
        starts, starts + np.repeat(shingle_lengths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )

    fingerprints = np.zeros(len(chunk), np.uint64)
    doc_offsets = counts_to_offsets(shingle_counts)[:-1]
    for bit in range(N_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, doc_offsets)
        fingerprints[has_words] |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}
