"""Compare each report with its reference implementation on generated, edge-case and empty tables."""

import re
import struct
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from tokenizers import Tokenizer

from coembed.llm import queries, queries_sql
from coembed.llm.licenses import LICENSE_NAMES
from tests.llm import plain
from tests.llm.corpus import read_rows


def read_texts(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def assert_leading_columns_equal(rows, expected):
    """Assert that the leading columns of `rows` equal `expected`, ignoring row order."""
    expected = list(expected)
    n_columns = len(expected[0]) if expected else 0
    assert Counter(tuple(row[:n_columns]) for row in rows) == Counter(expected)


@pytest.mark.parametrize("report", [queries.repeated_spans, queries.benchmark_overlap])
def test_report_matches_reference_sql(spark, odd_corpus, report):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{odd_corpus}/{name}.parquet'")
        expected = conn.sql(getattr(queries_sql, report.__name__.upper()))
        result_df = report(spark, odd_corpus)
        assert result_df.columns == expected.columns
        assert_leading_columns_equal(result_df.collect(), expected.fetchall())


def test_license_notices(spark, folder):
    def build_expected_row(doc_id, text):
        matches = plain.find_license_positions(text, LICENSE_NAMES)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({x for _, x in matches}))
        bounds = min(starts, default=None), max(starts, default=None)
        return doc_id, len(plain.bare_words(text)), len(matches), *bounds, labels

    rows = queries.license_notices(spark, folder).collect()
    assert_leading_columns_equal(
        rows, (build_expected_row(*row) for row in read_texts(folder))
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1
        assert (row.score > 0) == bool(row.labels)


def test_line_quality(spark, folder):
    rows = queries.line_quality(spark, folder).collect()
    assert_leading_columns_equal(
        rows,
        ((doc_id, *plain.quality_counts(text)) for doc_id, text in read_texts(folder)),
    )
    assert not any(row.base_failed and row.kept for row in rows)


def test_repeated_spans(spark, folder):
    docs = read_texts(folder)
    expected = (
        (
            doc_id,
            n := len(plain.spaced_words(text)),
            n - len(retained_words),
            plain.digest(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            docs, plain.without_repeats([x for _, x in docs], 35)
        )
    )
    assert_leading_columns_equal(
        queries.repeated_spans(spark, folder).collect(), expected
    )


def test_byte_balanced_shards(spark, folder):
    rows = queries.byte_balanced_shards(spark, folder).collect()
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in read_texts(folder))
    assert_leading_columns_equal(
        rows, ((doc_id, len(x) + 16, zlib.crc32(x), "bytes") for doc_id, x in encoded)
    )
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[row.size, row.text_crc32].add(row.shard)
    assert slots_by_shard.keys() <= set(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert all(row.grown_shard is None for row in rows)


def test_shard_sizes_are_balanced(spark, small_dir):
    shard_sizes_df = (
        queries.byte_balanced_shards(spark, small_dir).groupBy("shard").sum("size")
    )
    sizes = [size for _, size in shard_sizes_df.collect()]
    assert len(sizes) == 40
    assert max(sizes) < 1.01 * min(sizes)


def test_benchmark_overlap(spark, folder):
    docs = read_texts(folder)
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = (
        (
            doc_id,
            n,
            len(overlap),
            len(ids),
            plain.digest(",".join(ids)),
            bool(overlap) and 20 * len(overlap) >= n,
        )
        for (doc_id, _), (n, overlap, ids) in zip(
            docs, plain.compute_contamination([x for _, x in docs], items)
        )
    )
    assert_leading_columns_equal(
        queries.benchmark_overlap(spark, folder).collect(), expected
    )


def test_personal_data(spark, folder):
    expected, spans_by_digest = [], {}
    for doc_id, text in read_texts(folder):
        spans = plain.find_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS)
        expected.append((doc_id, *counts, plain.digest(",".join(serialized_spans))))
        spans_by_digest[expected[-1][-1]] = serialized_spans
    rows = queries.personal_data(spark, folder).collect()
    assert_leading_columns_equal(rows, expected)
    for row in rows:
        base_spans = spans_by_digest[row.base_sha256]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_packed_pieces(spark, folder, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings_by_key = defaultdict(list)
    remaining_tokens = Counter()
    for doc_id, text in read_texts(folder):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        encodings_by_key[doc_id, len(ids)].append(ids)
        remaining_tokens.update((doc_id, len(ids), pos) for pos in range(len(ids)))
    sequence_lengths = Counter()
    for row in queries.packed_pieces(spark, folder).orderBy("offset").collect():
        key, end = (row.doc_id, row.doc_tokens), row.start + row.length
        pieces = (
            struct.pack(f"<{row.length}I", *ids[row.start : end])
            for ids in encodings_by_key[key]
        )
        assert row.ids_crc32 in map(zlib.crc32, pieces)
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        remaining_tokens.subtract((*key, pos) for pos in range(row.start, end))
    assert not any(remaining_tokens.values())
    assert max(sequence_lengths.values(), default=0) <= 4096
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 4096 + 1


def test_url_verdicts(spark, folder):
    verdicts = {entry.host + entry.path: entry.verdict for entry in queries.URL_LIST}

    def build_expected_row(page_id, url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        labels = (host := host.translate(plain.LOWER)).split(".")
        suffixes = [".".join(labels[start:]) + path for start in range(len(labels))]
        matching_rules = (
            rule
            for rule in verdicts
            if any(suffix.startswith(rule) for suffix in suffixes)
        )
        return page_id, host, path, max(matching_rules, key=len, default=None)

    rows = queries.url_verdicts(spark, folder).collect()
    pages = read_rows(folder, "pages", "page_id", "url")
    assert_leading_columns_equal(rows, (build_expected_row(*page) for page in pages))
    for row in rows:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.mined_rule else "allow"
        )


def test_simhash_groups(spark, folder):
    fingerprints = [
        (doc_id, plain.simhash(text)) for doc_id, text in read_texts(folder)
    ]
    components = plain.hamming_components([value for _, value in fingerprints], 4)

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        )
        return min(ids, default=None)

    expected = (
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert_leading_columns_equal(
        queries.simhash_groups(spark, folder).collect(), expected
    )


def test_predicted_languages(spark, folder):
    docs = read_rows(folder, "documents", "doc_id", "text", "lang")
    rows = queries.predicted_languages(spark, folder).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in rows
    ) == Counter(
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2,
            any(map(str.isalpha, x or "")),
        )
        for doc_id, x, _ in docs
    )
    assert all(0 <= row.score <= 1 for row in rows)
    labels = {doc_id: lang for doc_id, _, lang in docs if lang}
    is_correct = [
        x.lang_pred == labels[x.doc_id]
        for x in rows
        if x.held_out and x.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
