"""Tests for the PII tagger and patterns. All names, addresses, numbers and keys are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coembed.llm.pii import find_personal_data, label_by_pattern, train_pii_tagger
from coembed.llm.pii_patterns import (
    CHECKED_KINDS,
    KINDS,
    find_pattern_matches,
    is_valid,
)
from coembed.llm.tables import read_table
from coembed.llm.tagger import CORE_CHARS, MARGIN_CHARS, N_SYMBOLS, Tagger, viterbi
from coembed.llm.tagger_training import TaggerSettings, loss_and_gradients
from coembed.sources.tables import create_small_dataframe
from tests.llm import plain
from tests.llm.corpus import documents, collect_sorted, random_sentence

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def labelled_text(seed):
    """Generate text with one labelled PII span.

    The offset is random so that many spans cross a window boundary.
    """
    rng = random.Random(seed)

    def random_digits(n):
        return "".join(rng.choices("0123456789", k=n))

    kind, value = rng.choice(
        [
            (
                "email",
                f"{random_sentence(seed, 1)}{random_digits(2)}@{random_sentence(-seed, 1)}org",
            ),
            ("ip", ".".join(str(rng.randrange(256)) for _ in range(4))),
            ("card", random_digits(16)),
            ("phone", f"+{random_digits(2)} {random_digits(3)}-{random_digits(5)}"),
            ("secret", f"sk_{rng.getrandbits(96):x}"),
        ]
    )
    prefix = f"In {random_digits(4)} {random_sentence(seed, rng.randrange(80), rng.choice(['aa', 'bb']))[:-1]} "
    return f"{prefix}{value} {random_sentence(seed, 9)}", [
        (kind, len(prefix), len(prefix) + len(value))
    ]


def text_with_a_person(seed):
    """Generate text with a labelled name or street address.

    The surrounding text includes a capitalized word and a number that are not PII.
    """
    rng = random.Random(seed)
    first_name, last_name = random_sentence(-seed, 2).rstrip(".").title().split()
    street = f"{rng.randrange(1, 300)} {first_name} Street"
    kind, value = rng.choice(
        [("name", f"{first_name} {last_name}"), ("street", street)]
    )
    prefix = (
        f"In {rng.randrange(2000)} {random_sentence(seed, rng.randrange(1, 80))[:-1]} "
    )
    return f"{prefix}{value} {random_sentence(seed, 9)}", [
        (kind, len(prefix), len(prefix) + len(value))
    ]


def random_tagger(seed, n_tags=5):
    rng = np.random.default_rng(seed)
    shapes = (3, N_SYMBOLS), (2, 8, 6), (2, n_tags, 3), (n_tags, n_tags)
    return Tagger(*(rng.normal(size=shape) for shape in shapes))


def predict_spans(tagger, texts):
    return set(zip(*(column.tolist() for column in tagger.find_spans(pa.array(texts)))))


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_tagger(
        create_small_dataframe(
            spark, list(map(labelled_text, range(600))), LABELLED_SCHEMA
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = random_tagger(0)
    symbols = rng.integers(4, size=(6, 3))
    tags = rng.integers(5, size=(6, 3))
    _, gradients = loss_and_gradients(tagger, symbols, tags)
    for name, weights, gradient in zip(Tagger._fields, tagger, gradients):
        step = 1e-6 * rng.normal(size=weights.shape)
        perturbed_taggers = (
            tagger._replace(**{name: weights + sign * step}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(x, symbols, tags)[0] for x in perturbed_taggers
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        ), name


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    boundaries = np.array([0, 1, 6, 9, 14, 16])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    tags = viterbi(scores, boundaries[:-1], boundaries[1:], transitions)
    for start, end in pairwise(boundaries):
        path_scores = {
            path: scores[range(start, end), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(tags[start:end]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("lead", [0.0, 1.5, 2.5])
def test_skipping_non_pii_text_matches_full_viterbi_decoding(lead):
    tagger = random_tagger(2)
    text = random_sentence(0, 150)
    tagger.output[:, 0, -1] += lead
    tagger.transitions[:] *= 0.3
    padded = np.frombuffer(f"{' ' * MARGIN_CHARS}{text:<2000}".encode(), np.uint8)
    starts = range(0, len(text), CORE_CHARS)
    windows = np.stack(
        [padded[start : start + CORE_CHARS + 2 * MARGIN_CHARS] for start in starts]
    )
    core_scores = tagger.run(windows.T)[MARGIN_CHARS:-MARGIN_CHARS]
    scores = core_scores.transpose(2, 0, 1).reshape(-1, 5)[: len(text)]
    tags = viterbi(scores, np.array([0]), np.array([len(text)]), tagger.transitions)
    kinds = np.full(len(text), -1)
    for row, kind, start, end in predict_spans(
        tagger, ["a neighbour", "", text, "another"]
    ):
        if row == 2:
            kinds[start:end] = kind
    assert kinds.tolist() == ((tags - 1) // 2).tolist()


def test_tagger_alone_predicts_exact_held_out_spans(model):
    texts, labels = zip(*map(labelled_text, range(1000, 1400)))
    expected = {
        (row, KINDS.index(kind), *span) for row, [(kind, *span)] in enumerate(labels)
    }
    predicted = predict_spans(model.tagger, texts)
    assert len(predicted & expected) >= 0.95 * len(predicted | expected)
    assert any(
        start // CORE_CHARS < (end - 1) // CORE_CHARS
        for *_, start, end in predicted & expected
    )


def test_masks_both_pattern_and_tagger_spans(spark, model):
    texts = [
        "é kakito 4111111111111112 tomari sk_9f3a77c01b5de2468a0c13f5 rokima a@b.example tamiro",
        "kakito 1.2.3.4@5.6.7.8 tomari",
        random_sentence(1, 50),
        None,
    ]
    rows = collect_sorted(find_personal_data(documents(spark, texts), model))
    assert [row.masked_text for row in rows] == [
        "é kakito [CARD] tomari [SECRET] rokima [EMAIL] tamiro",
        "kakito [EMAIL] tomari",
        texts[2],
        "",
    ]
    assert [span.checked for span in rows[0].spans] == [True, False, False]
    assert [span.kind for span in rows[1].spans] == ["email", "ip", "ip"]


def test_learns_pii_kinds_without_patterns_from_labels(spark):
    labelled_df = create_small_dataframe(
        spark, list(map(text_with_a_person, range(1, 600))), LABELLED_SCHEMA
    )
    model = train_pii_tagger(labelled_df, kinds=["name", "street"])
    texts, labels = zip(*map(text_with_a_person, range(1000, 1200)))
    mixed_text = (
        "kakito Tomari Rokima tamiro 12 Kakito Street rokima a@b.example tomari"
    )
    *rows, mixed_row = collect_sorted(
        find_personal_data(documents(spark, [*texts, mixed_text]), model)
    )
    n_exact = sum(
        [span[:3] for span in row.spans] == spans for row, spans in zip(rows, labels)
    )
    assert n_exact >= 0.95 * len(rows)
    assert (
        mixed_row.masked_text == "kakito [NAME] tamiro [STREET] rokima [EMAIL] tomari"
    )
    assert [span.kind for span in mixed_row.spans] == ["email", "name", "street"]


def test_held_out_documents_without_pii_are_unchanged(spark, small_dir):
    labelled_df = label_by_pattern(read_table(spark, small_dir, "documents"))
    model = train_pii_tagger(labelled_df.filter("doc_id < 500"))
    clean_df = labelled_df.filter("doc_id >= 500 AND size(spans) = 0")
    assert (
        find_personal_data(clean_df, model).filter("masked_text != text").count() == 0
    )


def test_training_is_partition_independent_and_tolerates_invalid_labels(spark):
    fast_settings = TaggerSettings(examples_per_group=5, n_steps=3)
    rows = list(map(labelled_text, range(40)))
    rows += [
        (None, None),
        ("abc", [("ip", -5, 99), ("name", 0, 1), ("ip", None, 2), None]),
    ]
    df = create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    taggers = (
        train_pii_tagger(df.repartition(n), fast_settings).tagger for n in (1, 5)
    )
    for first, second in zip(*taggers):
        np.testing.assert_array_equal(first, second)


FRAGMENTS = [*"a@.-+( é07", "25.", "256", "x.y", "+1 234", "4111111111111111", "0000 "]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_linear_time_search_matches_reference_patterns(text):
    matches = find_pattern_matches(pa.array([text]), CHECKED_KINDS)
    assert [
        span for _, span, x in matches if is_valid(span.kind, x)
    ] == plain.find_pii_spans(text)


def test_search_avoids_quadratic_backtracking():
    texts = [
        "a" * 500_000 + " a@b.c",
        "1" * 500_000 + " 1.2.3.4",
        "0" * 9000 + ".1.2.3",
    ]
    matches = find_pattern_matches(pa.array(texts), CHECKED_KINDS)
    assert [row for row, span, value in matches if is_valid(span.kind, value)] == [
        0,
        1,
        2,
    ]
