"""Predefined report queries, each taking a Spark session and a data directory.

Each report applies one operator to a full table and replaces long outputs with digests, so runs are
cheap to compare. See the operators' docstrings for edge-case handling.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    xxhash64,
)

from coembed.llm.decontamination import find_contamination
from coembed.llm.frames import sanitize_text
from coembed.llm.language import identify_languages, learn_profiles
from coembed.llm.licenses import LICENSE_NAMES, scan_licenses
from coembed.llm.packing import SequenceLimits, pack_examples
from coembed.llm.pii import find_personal_data, train_on_patterns
from coembed.llm.pii_patterns import CHECKED_KINDS
from coembed.llm.quality import clean_lines
from coembed.llm.sharding import assign_shards
from coembed.llm.simhash import near_duplicate_groups
from coembed.llm.substrings import remove_repeated_spans
from coembed.llm.tables import read_documents, read_table
from coembed.llm.urls import ListEntry, apply_url_list, filter_urls, mine_block_rules

N_SHARDS = 40
# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Curated URL allowlist and blocklist.
URL_LIST = (
    ListEntry("allow", "com", "/"),
    ListEntry("block", "example.com", "/en/"),
    ListEntry("allow", "www.example.com", "/en/"),
    ListEntry("block", "net", "/es/"),
    ListEntry("block", "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, drug and spam sites.
SPAM_WORDS = (
    "adult bet bets betting casino escort gambling jackpot lottery payday pills poker porn slots"
    " spam viagra warez xxx"
).split()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only exact matches of the four
    common license names. ``score`` is the similarity of the best match, or 0 if there is none.
    """
    names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(names)
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("base", exact_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("notices").alias("labels"),
            coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
            _listed(col("notices"), "label").alias("spans"),
        )
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level filtering."""
    return clean_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_share",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-grams and return per-document word counts and a digest of the rest."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_spans(_read_texts(spark, data_dir), min_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts.

    Changing the shard count reassigns documents from scratch, so ``grown_shard`` is always null.
    """
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    sharded = assign_shards(
        sizes, sizes.size, sizes.text_hash, n_shards=N_SHARDS, order=["doc_id"]
    )
    strategy = "'bytes' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and its matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, with a tagger that learns from the corpus's own shapes.

    The counts and ``base_sha256`` cover the spans that the patterns confirm; ``spans`` has all.
    """
    texts = _read_texts(spark, data_dir)
    annotated = find_personal_data(texts, train_on_patterns(texts))
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in CHECKED_KINDS
    )
    return annotated.withColumn(
        "base", F.filter("spans", lambda span: span.checked)
    ).select(
        "doc_id",
        *counts,
        sha2(_listed(col("base"), "kind"), 256).alias("base_sha256"),
        _listed(col("spans"), "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in packed 4096-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents for pretraining, where loss covers every token and splits are acceptable.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_examples(
        docs, tokenizer_path, END_OF_DOCUMENT, SequenceLimits(), max_gap=16
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the curated list, falling back to mined rules.

    The pages are unlabelled, so rules are mined from weak labels: the list's verdict if there is
    one, otherwise whether the hostname contains one of the ``SPAM_WORDS``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_spam = arrays_overlap(split("host", "[^a-z]+"), lit(SPAM_WORDS))
    is_blocked = coalesce(col("verdict") == "block", is_spam)
    labelled = apply_url_list(pages, URL_LIST).select(
        "url", is_blocked.alias("blocked")
    )
    return filter_urls(pages, URL_LIST, mine_block_rules(labelled)).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(mined_rule, ' ') AS mined_rule",
        "confidence",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group, linking pairs at Hamming distance <= 4."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the 75% that are not ``held_out``.

    Rows with a null id are excluded from both the training and held-out splits.
    """
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _listed(spans: Column, field: str) -> Column:
    """Format spans as comma-separated ``field:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[field], span.start, span.end)
    )
    return array_join(entries, ",")
