"""Tests for URL rule mining and matching. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from coembed.llm.queries import url_verdicts
from coembed.llm.urls import ListEntry, filter_urls, mine_block_rules, url_tokens
from coembed.sources.tables import create_small_dataframe
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = [(None, True), ("http://free.org/bonus", None)]
    for n in range(400):
        site = rng.choice(["free", "news", "shop", "casino"])
        page = rng.choice(["bonus", "help"])
        should_block = site == "casino" or (site, page) == ("free", "bonus")
        url = f"http://{site}.{rng.choice(['org', 'net'])}/{page}/{n}"
        rows.append((url, should_block != (n % 40 == 0)))
    return create_small_dataframe(
        spark, rows + [("http://rare.org", True)] * 4, "url string, blocked boolean"
    )


def test_tokens_are_prefixed_with_url_component(spark):
    urls_df = create_small_dataframe(
        spark, [("https://A-b.org/a/p12.html?a=é#c",), (None,)], "url string"
    )
    assert [" ".join(row[0]) for row in urls_df.select(url_tokens()).collect()] == [
        "host:a host:b host:org path:a path:html path:p0 query:a query:é",
        "",
    ]


def mine_rules_brute_force(labelled_df, min_confidence):
    """Return the confidence of each minimal rule by counting every token subset of every URL."""
    baskets = (
        labelled_df.dropna(subset="blocked").select(url_tokens(), "blocked").collect()
    )
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in baskets:
        itemsets = [
            itemset
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    frequent = {
        itemset: n / total_counts[itemset]
        for itemset, n in blocked_counts.items()
        if n >= 5
    }
    rules = {
        itemset: confidence
        for itemset, confidence in frequent.items()
        if confidence >= min_confidence
    }
    return {
        itemset: x
        for itemset, x in rules.items()
        if not any(set(y) < set(itemset) for y in rules)
    }


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(labelled):
    expected = mine_rules_brute_force(labelled, 0.9)
    rules = mine_block_rules(labelled, min_confidence=0.9).collect()
    assert {tuple(rule.tokens): rule.confidence for rule in rules} == pytest.approx(
        expected
    )
    assert expected.keys() == {("host:casino",), ("host:free", "path:bonus")}


@pytest.mark.parametrize("basket_tokens", [2, 6])
def test_finds_all_rules_when_urls_exceed_fp_growth_basket_limit(spark, basket_tokens):
    rng, rows = random.Random(3), []
    for n in range(300):
        words = set(rng.sample("abcdefghij", rng.randint(1, 8)))
        should_block = {"a", "b", "c"} <= words or {"d", "e"} <= words
        rows.append(
            (f"http://site/{'/'.join(sorted(words))}", should_block != (n % 50 == 0))
        )
    labelled_df = create_small_dataframe(spark, rows, "url string, blocked boolean")
    expected = mine_rules_brute_force(labelled_df, 0.9)
    rules = mine_block_rules(
        labelled_df, min_confidence=0.9, basket_tokens=basket_tokens
    ).collect()
    assert len(rules) == len(expected)
    assert {tuple(rule.tokens): rule.confidence for rule in rules} == pytest.approx(
        expected
    )
    assert ("path:a", "path:b", "path:c") in expected


def collect_mined_rules(spark, rows, **mining_options):
    rules_df = mine_block_rules(
        create_small_dataframe(spark, rows, "url string, blocked boolean"),
        **mining_options,
    )
    return {
        " ".join(rule.tokens): (rule.confidence, rule.support)
        for rule in rules_df.collect()
    }


def test_mines_rule_for_host_with_only_long_urls(spark):
    path = "/".join("abcdefghijklmnopqrstuvwxyz")
    rows = [
        (f"http://{site}.org/{path}", site == "slots") for site in ("slots", "news")
    ] * 6
    assert collect_mined_rules(spark, rows) == {"host:slots": (1.0, 0.5)}


def test_rule_with_low_confidence_on_full_data_is_replaced_by_superset(spark):
    # Only the long URLs, which are excluded from FP-growth, show that "free" alone should not block.
    rows = [("http://free/bonus", True)] * 6 + [("http://news/bonus", False)] * 6
    rows += [("http://spam/x", True), ("http://spam/y", True)] * 12
    rows += [("http://free/x/y", False)] * 4
    assert collect_mined_rules(spark, rows, basket_tokens=2) == {
        "host:free path:bonus": (1.0, 6 / 40),
        "host:spam": (1.0, 24 / 40),
    }


def test_keeps_rule_matching_exactly_min_urls(spark):
    rows = [("http://slots", True)] * 7 + [("http://news", False)] * 18
    assert 7 / 25 * 25 > 7
    assert collect_mined_rules(spark, rows, min_urls=7) == {"host:slots": (1.0, 7 / 25)}


@pytest.mark.usefixtures("either_plan")
def test_list_entries_take_precedence_and_mined_rules_require_all_tokens(
    spark, labelled
):
    expected = {
        "http://new.free.info/"
        + "/".join("abcdefghijklmnopqrstuvwxyz")
        + "/bonus": "block",
        "http://free.info/help": "allow",
        "http://bonus.info/free": "allow",
        "http://free-casino.info/bonus": "block",
        "http://casino.org/museum/": "allow",
        "http://news.org/ads/": "block",
        None: "allow",
    }
    entries = [
        ListEntry("allow", "casino.org", "/museum/"),
        ListEntry("block", "org", "/"),
    ]
    pages_df = create_small_dataframe(
        spark, [(url,) for url in expected] * 10, "url string"
    )
    result_df = filter_urls(
        pages_df, entries, mine_block_rules(labelled, min_confidence=0.9)
    )
    assert Counter(result_df.select("url", "verdict").collect()) == dict.fromkeys(
        expected.items(), 10
    )


def test_no_python_runs_on_executors(spark, tiny_dir):
    plan = get_executed_plan(url_verdicts(spark, tiny_dir))
    assert not any(
        name in plan for name in ("Python", "Pandas", "InArrow", "Cartesian", "html")
    )
