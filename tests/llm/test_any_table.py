"""Test every operator and pipeline stage on long texts, invalid UTF-8 and column name collisions."""

import pytest
from pyspark.sql.functions import col, concat, create_map, lit, octet_length

from coembed.llm.decontamination import find_contamination
from coembed.llm.frames import CHUNK_BYTES
from coembed.llm.language import identify_languages, learn_profiles
from coembed.llm.licenses import scan_licenses
from coembed.llm.pii import find_personal_data, train_on_patterns
from coembed.llm.quality import clean_lines
from coembed.llm.queries import URL_LIST, pack_documents
from coembed.llm.sharding import assign_shards
from coembed.llm.simhash import drop_near_duplicates, near_duplicate_groups
from coembed.llm.substrings import remove_repeated_spans
from coembed.llm.urls import filter_urls, mine_block_rules
from coembed.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    BENCHMARK_ITEMS,
    SCHEMAS,
    documents,
    collect_sorted,
    random_sentence,
)

LONG_DOC_WORDS = 200_000
# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    "N_Words found id_hash text_hash spans kept score fingerprint root first identity row size"
    " group order shard slot place pool draw parts prompt start host rule tokens confidence _salt"
    " _parts _hot_key _parts_needed _range _position a.b `"
).split()


def benchmark(docs):
    return create_small_dataframe(
        docs.sparkSession, BENCHMARK_ITEMS, SCHEMAS["benchmark"]
    )


# Each operator is paired with a check that it processed the long text to the end.
OPERATORS = {
    "licenses": (
        scan_licenses,
        lambda row: row.notices[0].first_word == LONG_DOC_WORDS + 70,
    ),
    "quality": (clean_lines, lambda row: row.n_repeat_words == 80),
    "substrings": (remove_repeated_spans, lambda row: row.n_removed == 80),
    "sharding": (
        lambda docs: assign_shards(
            docs, octet_length("text"), col("text"), capacity=1000
        ),
        lambda row: (row.shard, row.slot) == (0, 0),
    ),
    "decontamination": (
        lambda docs: find_contamination(docs, benchmark(docs)),
        lambda row: row.n_hit == 30,
    ),
    "personal data": (
        lambda docs: find_personal_data(docs, train_on_patterns(docs)),
        lambda row: row.masked_text.endswith("MIT License [EMAIL]"),
    ),
    "urls": (
        lambda docs: filter_urls(docs, URL_LIST, mine_block_rules(docs)),
        lambda row: row.path.endswith("example.org") and row.verdict == "block",
    ),
    "near duplicates": (
        drop_near_duplicates,
        lambda row: row.text.endswith("example.org"),
    ),
    "languages": (
        lambda docs: identify_languages(docs, learn_profiles(docs)),
        lambda row: row.lang_pred == "aa",
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    # The email address is synthetic.
    parts = (
        random_sentence(1, 40),
        random_sentence(0, LONG_DOC_WORDS - 40),
        random_sentence(1, 40),
        BENCHMARK_ITEMS[0][1],
    )
    assert (
        len(long_text := " ".join(parts) + " MIT License a@example.org") > CHUNK_BYTES
    )
    invalid_utf8_df = spark.sql("SELECT 3L, string(X'61FF2062C3')")
    return (
        documents(spark, [long_text, None, random_sentence(2, 30)])
        .union(invalid_utf8_df)
        .select(
            "*",
            lit("aa").alias("lang"),
            concat(lit("http://a.net/es/"), "text").alias("url"),
            lit(True).alias("blocked"),
            *(
                create_map(lit("own"), lit(name)).alias(name)
                for name in CONFLICTING_COLUMNS
            ),
        )
    )


@pytest.mark.parametrize(
    ("operator", "finds_the_end"), OPERATORS.values(), ids=OPERATORS
)
def test_processes_full_text_and_preserves_extra_columns(docs, operator, finds_the_end):
    result = operator(docs)
    rows = collect_sorted(result)
    assert [row.doc_id for row in rows] == [0, 1, 2, 3]
    assert finds_the_end(rows[0])
    output_cols = [name.lower() for name in result.columns]
    assert len(set(output_cols)) == len(output_cols)
    assert {name.lower() for name in docs.columns} <= set(output_cols)
    passthrough_cols = [
        name for name, dtype in result.dtypes if dtype.startswith("map")
    ]
    assert len(passthrough_cols) >= len(CONFLICTING_COLUMNS) - 3
    assert all(row[name] == {"own": name} for row in rows for name in passthrough_cols)


def test_grouping_and_packing_ignore_extra_columns(docs):
    assert [
        row.component_id for row in collect_sorted(near_duplicate_groups(docs))
    ] == [0, 1, 2, 3]
    lengths = pack_documents(docs).groupBy("doc_id", "doc_tokens").sum("length")
    assert [n_tokens == n_packed for _, n_tokens, n_packed in lengths.collect()] == [
        True
    ] * 4
