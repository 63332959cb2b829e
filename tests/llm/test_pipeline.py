"""The stages from documents to sequences. The planted junk and personal data are made up."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from coembed.llm.tables import read_table
from coembed.llm.tokens import ID_TYPE
from tests.llm import corpus, plain
from tests.llm.corpus import random_sentence

FILTERS = dict(corpus_pipeline.STAGES[:-1])
CONFLICTING_COLUMNS = (
    "kept clean_text n_words row contaminated found spans masked_text first a.b".split()
)


def test_packed_token_ids_reflect_every_stage(spark, tmp_path, tokenizer_file):
    benchmark_text = random_sentence("item", 30)
    texts = {
        1: random_sentence(1, 3000),
        2: random_sentence(1, 3000) + " Changed.",
        3: f"Home | News | Shop\n{random_sentence(3, 50)}",
        4: random_sentence(3, 50),
        5: "BUY!! " * 50,
        6: f"{random_sentence(6, 100)} {benchmark_text}",
        7: f"{random_sentence(7, 30)} jo.doe@mail.example {random_sentence(8, 30)}",
        8: None,
    }
    expected_texts = {
        1: texts[1],
        3: random_sentence(3, 50),
        7: f"{random_sentence(7, 30)} [EMAIL] {random_sentence(8, 30)}",
    }
    docs = [(doc_id, text, "aa", "web", 0) for doc_id, text in texts.items()]
    data_dir = corpus.write_folder(
        tmp_path, {"documents": docs, "benchmark": [(1, benchmark_text)]}
    )
    packed_ids = {}
    for row in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        packed_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE).tolist()
        )
    encode = Tokenizer.from_file(tokenizer_file).encode
    assert packed_ids == {
        doc_id: [*encode(text).ids, 2] for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, odd_corpus, name
):
    docs = read_table(spark, odd_corpus, "documents").select(
        "*", *(lit(column).alias(column) for column in CONFLICTING_COLUMNS)
    )
    result_df = FILTERS[name](spark, docs, odd_corpus)
    input_rows = docs.collect()
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    texts = [row.text for row in input_rows]
    if name == "quality_rules":
        assert {random_sentence("twice", 50), random_sentence("no id", 50)} <= {
            row.text for row in rows
        }
        assert all(row.n_chars == len(row.text) > 0 for row in rows)
    elif name == "simhash_near_dedup":
        groups = plain.hamming_components(list(map(plain.simhash, texts)), 4)
        retained_group_ids = sorted(
            min(groups[plain.simhash(row.text)]) for row in rows
        )
        assert retained_group_ids == sorted({min(group) for group in groups.values()})
    elif name == "benchmark_decontamination":
        row_overlaps = zip(
            input_rows, plain.compute_contamination(texts, corpus.BENCHMARK_ITEMS)
        )
        clean_rows = (
            row
            for row, (n_words, overlap, _) in row_overlaps
            if not overlap or 20 * len(overlap) < n_words
        )
        assert Counter(rows) == Counter(clean_rows)
    else:
        assert Counter((x.doc_id, x.text is None) for x in rows) == Counter(
            (x.doc_id, x.text is None) for x in input_rows
        )
        assert not any(plain.find_pii_spans(row.text) for row in rows)
