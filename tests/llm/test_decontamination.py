"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random

import pytest

from coembed.llm.decontamination import HIT_BATCH_SIZE, find_contamination
from coembed.sources.tables import create_small_dataframe
from tests.llm import plain
from tests.llm.corpus import SCHEMAS, documents, collect_sorted, random_sentence


def run_contamination_check(spark, texts, items):
    benchmark = create_small_dataframe(spark, items, SCHEMAS["benchmark"])
    return collect_sorted(find_contamination(documents(spark, texts), benchmark))


@pytest.mark.usefixtures("either_plan")
def test_finds_all_shared_ngrams_for_any_item_length(spark):
    rng = random.Random(5)
    items = [
        (n, " ".join(rng.choices("ab" if n > 6 else "abcd", k=n))) for n in range(2, 30)
    ]
    items += [(1, "e"), (30, "a " * 20)]
    texts = ["e", "a " * 12, "a " * 40]
    for _, item in items * 3:
        start = rng.choice([0, 0, 1, 5])
        noise = (rng.choices("abcdx", k=rng.randrange(9)) for _ in range(2))
        texts.append(
            " ".join(next(noise) + item.split()[start : start + 13] + next(noise))
        )
    expected = plain.compute_contamination(texts, items)
    for row, (n_words, hit_positions, item_ids) in zip(
        run_contamination_check(spark, texts, items), expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {pos for span in row.hit_spans for pos in range(*span)} == hit_positions


@pytest.mark.usefixtures("either_plan")
def test_shared_instruction_matches_all_benchmark_items(spark):
    instruction = random_sentence("instruction", 20)
    items = [(n, f"{instruction} question {n}") for n in range(300)]
    texts = [
        f"text {n} {instruction} end" for n in range(2 * HIT_BATCH_SIZE // len(items))
    ]
    expected = 20, sorted(str(n) for n, _ in items)
    rows = run_contamination_check(spark, [" ".join(texts), *texts], items)
    assert (rows[0].n_hit / len(texts), rows[0].item_ids) == expected
    assert all((row.n_hit, row.item_ids) == expected for row in rows[1:])


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = random_sentence("item", 13)
    rows = run_contamination_check(
        spark, [f"{random_sentence(1, n)} {item}" for n in (247, 248)], [(1, item)]
    )
    assert [(row.n_hit, row.contaminated) for row in rows] == [(13, True), (13, False)]


def test_empty_benchmark_has_no_matches(spark):
    assert [
        (row.n_words, row.n_hit) for row in run_contamination_check(spark, ["a b"], [])
    ] == [(2, 0)]
