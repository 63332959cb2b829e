"""Tests for tokenization and vector bin packing. The prompts and answers are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coembed.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    pack_sequences,
    pack_examples,
)
from coembed.llm.tokens import ID_TYPE, Encoder
from coembed.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_sentence

END = 2
FRAGMENTS = [*"aZé'sSß1.!- \n\xa0\xad\x85\x1cµİΣ́<|>😀", "'ll", "'RE", "<|endoftext|>"]


def make_piece(doc_id, n_prompt, n_loss):
    return Piece(
        0, doc_id, n_prompt + n_loss, 0, n_prompt, np.arange(n_prompt + n_loss)
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def check(texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
            x.ids for x in expected
        ]

    return check


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_token_ids_match_reference_tokenizer(assert_same_ids, texts):
    assert_same_ids(texts)


def test_token_ids_match_for_latin_characters_and_edge_cases(assert_same_ids):
    assert_same_ids([f"{char} a{char}b 1{char}." for char in map(chr, range(0x250))])
    assert_same_ids(EDGE_CASE_TEXTS[1:])


def test_dot_product_heuristic_pairs_complementary_pieces():
    pieces = [make_piece("prompt", 4, 1)] * 2 + [make_piece("answer", 0, 5)] * 2
    sequences = pack_sequences(
        pieces, SequenceLimits(tokens=10, segments=4, loss_tokens=6)
    )
    assert [[x.doc_id for x in sequence] for sequence in sequences] == [
        ["answer", "prompt"]
    ] * 2


def test_splits_examples_to_fill_gaps_only_when_max_gap_is_set():
    pieces = [make_piece(n, 0, 6) for n in range(5)]
    limits = SequenceLimits(10, 4, 10)
    assert len(list(pack_sequences(pieces, limits))) == 5
    assert len(list(pack_sequences(pieces, limits, max_gap=0))) == 3


@pytest.mark.parametrize("max_gap", [None, 2])
def test_instruction_packing_respects_limits_and_preserves_tokens(
    spark, tokenizer_file, max_gap
):
    rng = random.Random(7)
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    rows = [
        (
            f"q{n}",
            *(random_sentence(n, rng.randrange(word_limit)) for word_limit in (40, 20)),
        )
        for n in range(90)
    ]
    rows += [("no prompt", None, "yes"), ("no answer", "well?", None)]
    df = create_small_dataframe(
        spark, rows, "doc_id string, question string, text string"
    )
    pieces_df, repartitioned_pieces_df = (
        pack_examples(
            df.repartition(n), tokenizer_file, END, limits, "question", max_gap, 30
        )
        for n in (1, 5)
    )
    pieces = sorted(pieces_df.collect())
    assert pieces == sorted(repartitioned_pieces_df.collect())

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for row in sequences.values():
        assert (
            len(row.ids)
            == 4 * sum(segment.length for segment in row.segments)
            <= 4 * limits.tokens
        )
        assert len(row.segments) <= limits.segments
        assert (
            sum(segment.loss_tokens for segment in row.segments) <= limits.loss_tokens
        )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, *texts in rows:
        prompt, answer = (
            tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts
        )
        masked_ids, loss_ids = [], []
        for piece in (piece for piece in pieces if piece.doc_id == doc_id):
            ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[
                piece.offset :
            ].tolist()
            masked_ids += ids[: piece.length - piece.loss_tokens]
            loss_ids += ids[piece.length - piece.loss_tokens : piece.length]
        assert (masked_ids, loss_ids) == (prompt, [*answer, END])


@pytest.mark.parametrize(
    ("text", "ending"), [("a b", [END, 9, 9, 9]), ("a b c", [END])]
)
def test_pads_sequences_unless_length_is_a_power_of_two(
    spark, tokenizer_file, text, ending
):
    pieces_df = pack_examples(documents(spark, [text]), tokenizer_file, END)
    (row,) = assemble_sequences(pieces_df, pad_to=6, pad_id=9).collect()
    assert np.frombuffer(row.ids, ID_TYPE)[len(text.split()) :].tolist() == ending


@pytest.mark.usefixtures("large_plans")
def test_duplicate_rows_are_all_packed_and_distributed_across_pools(
    spark, tokenizer_file
):
    duplicates_df = spark.range(0, 200, 1, 8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    pieces = pack_examples(
        duplicates_df, tokenizer_file, END, pool_examples=20
    ).collect()
    assert len(pieces) == 200
    assert len({row.sequence_id >> 32 for row in pieces}) > 2
