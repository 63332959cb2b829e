"""Test language identification with rank-order n-gram profiles and the out-of-place distance."""

import re

import pytest

from coembed.llm import language
from coembed.llm.language import identify_languages, learn_profiles
from coembed.sources.tables import create_small_dataframe
from tests.llm.corpus import SYLLABLES, documents, collect_sorted, random_sentence

LABELLED_SCHEMA = "lang string, text string"


def predict(spark, train_rows, texts, **settings):
    profiles = learn_profiles(
        create_small_dataframe(spark, train_rows, LABELLED_SCHEMA), **settings
    )
    return [
        row[-2:]
        for row in collect_sorted(identify_languages(documents(spark, texts), profiles))
    ]


def test_profile_contains_distinct_ngrams_of_padded_words(spark):
    text = "Ab, aBc!  é1ab\nabcde"
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = {
        word[k : k + n]
        for word in padded_words
        for n in range(1, 5)
        for k in range(len(word))
    }
    profiles = learn_profiles(
        create_small_dataframe(spark, [("x", text), ("x", "ab")], LABELLED_SCHEMA)
    )
    assert len(profiles.grams[0]) == len(ngrams - {" "})


def test_truncated_profile_is_prefix_of_full_ranking(spark):
    train_df = create_small_dataframe(
        spark,
        [(lang, random_sentence(1, 300, lang)) for lang in SYLLABLES],
        LABELLED_SCHEMA,
    )
    for truncated, full in zip(
        *(learn_profiles(train_df, size).grams for size in (50, 10_000))
    ):
        assert truncated.tolist() == full[:50].tolist()


def test_distance_sums_rank_differences(spark):
    train_rows = [("up", "aaa bb c"), ("down", "ccc bb a")]
    predictions = predict(
        spark, train_rows, ["AAAbbc", "bbbcca", "cccczzb"], size=10, max_chars=1
    )
    assert predictions == [("up", 1), ("down", 1 - 2 / 30), ("down", 1 - 11 / 30)]


def test_handles_ties_and_texts_without_letters(spark):
    train_rows = [
        ("b", "same"),
        ("a", "same"),
        (None, "same"),
        ("0", "123"),
        ("1", None),
    ]
    assert predict(spark, train_rows, ["same", "ж", None, "", "12 ́"]) == [
        ("a", 1),
        ("a", 0),
        *[("und", 0)] * 3,
    ]
    assert predict(spark, [], ["text"]) == [("und", 0)]


def test_identifies_short_held_out_texts_and_trailing_majority_language(spark):
    train_rows = [
        (lang, random_sentence(n, 100, lang)) for lang in SYLLABLES for n in range(5)
    ]
    texts = [random_sentence(100 + n, 3, lang) for lang in SYLLABLES for n in range(30)]
    texts.append(random_sentence(1, 3000, "aa") + random_sentence(2, 30_000, "bb"))
    expected = [lang for lang in SYLLABLES for _ in range(30)] + ["bb"]
    assert [lang for lang, _ in predict(spark, train_rows, texts)] == expected


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="right column"):
        learn_profiles(
            create_small_dataframe(
                spark, [(name, name) for name in "abc"], LABELLED_SCHEMA
            )
        )
