"""URL filtering with a curated list and association rules mined from labelled URLs.

Uses only DataFrame expressions and Spark's built-in FP-growth, so no Python runs on executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from coembed.llm.frames import look_up, passthrough_columns, store, sanitize_text
from coembed.plans.lineage import run_with_metrics
from coembed.plans.lookup import lookup_join

# Basket item representing the label. It cannot collide with URL tokens, which all contain a colon.
BLOCKED = "blocked"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
LEAVE_ONE_OUT_EXPR = (
    "explode(transform(tokens, token -> array_remove(tokens, token))) AS shorter"
)


class ListEntry(NamedTuple):
    """A verdict for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def apply_url_list(pages: DataFrame, entries: Sequence[ListEntry]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and ``verdict``.

    Uses the longest matching entry, breaking ties by list order; if none matches, ``rule`` and
    ``verdict`` are null. Only A-Z in the host is lowercased. A null URL, or one without ``://``,
    has an empty host and path. Rows are evaluated independently, and existing columns with these
    four names are overwritten.
    """
    host, path = col("host"), col("path")
    match_exprs = (
        when(
            concat(lit("."), host).endswith(f".{entry.host}")
            & path.startswith(entry.path),
            array(lit(entry.host + entry.path), lit(entry.verdict)),
        )
        for entry in sorted(entries, key=lambda entry: -len(entry.host + entry.path))
    )
    best_match = coalesce(*match_exprs, lit(None).cast("array<string>"))
    other_columns = passthrough_columns(pages, ["host", "path", "rule", "verdict"])
    return pages.select(
        *other_columns, _extract_host().alias("host"), _extract_path().alias("path")
    ).select("*", best_match[0].alias("rule"), best_match[1].alias("verdict"))


def url_tokens() -> Column:
    """Tokenize ``url`` into sorted, distinct ``host:word``, ``path:word`` and ``query:word`` items.

    Tokens are lowercased, and each run of digits is normalized to 0.
    """
    query = regexp_extract(sanitize_text("url"), HOST_AND_PATH + r"\??([^#]*)", 3)

    def tokenize(prefix: str, component: Column) -> Column:
        normalized = regexp_replace(lower(component), "[0-9]+", "0")
        words = regexp_extract_all(normalized, lit(r"[\p{L}0]+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    token_arrays = (
        tokenize("host:", _extract_host()),
        tokenize("path:", _extract_path()),
        tokenize("query:", query),
    )
    return sort_array(array_distinct(concat(*token_arrays)))


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    basket_tokens: int = 14,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict ``blocked`` for a labelled ``url``.

    A rule's ``support`` is the fraction of examples that contain its tokens and are blocked; there
    must also be at least ``min_urls`` of them. Its ``confidence`` is the fraction of matching
    examples that are blocked. Both are exact over all tokens of all examples. Rows with a null
    label are ignored, and rows are not deduplicated.

    FP-growth enumerates every subset of a frequent basket, so it only receives URLs with at most
    ``basket_tokens`` frequent tokens. Longer URLs are mined with a level-wise search that prunes
    itemsets that cannot be minimal. The result does not depend on ``basket_tokens``.
    """
    is_long_expr = f"size(tokens) > {basket_tokens}"
    examples, metrics = run_with_metrics(
        labelled_urls.filter(col("blocked").isNotNull())
        .select(url_tokens().alias("tokens"), "blocked")
        .withColumn("example", monotonically_increasing_id()),
        partial(store, purpose="url-examples"),
        n="count(1)",
        n_long=f"count_if({is_long_expr})",
    )
    n_examples = max(metrics["n"], 1)
    support_threshold = max(min_support, min_urls / n_examples)
    if not metrics["n_long"]:
        return _filter_minimal_rules(
            _mine_rules_fp_growth(examples, support_threshold, min_confidence)
        )

    examples = _drop_rare_tokens(examples, is_long_expr, n_examples, support_threshold)
    baskets = examples.selectExpr(
        f"if({is_long_expr}, array(), tokens) AS tokens", "blocked"
    )
    candidates = _mine_rules_fp_growth(
        baskets, support_threshold, min_confidence
    ).unionByName(
        _mine_rules_levelwise(
            examples, is_long_expr, n_examples, support_threshold, min_confidence
        )
    )
    candidates = store(candidates.dropDuplicates(["tokens"]), "url-rules")
    # A rule may fail once long URLs are counted. Removing it can make its supersets minimal.
    while True:
        rules = _recompute_rule_metrics(
            _filter_minimal_rules(candidates), examples, n_examples
        )
        rejected_rules = rules.filter(col("confidence") < min_confidence).select(
            "tokens"
        )
        if rejected_rules.isEmpty():
            return rules
        candidates = store(
            candidates.join(rejected_rules, "tokens", "left_anti"), "url-rules"
        )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the tokens (``mined_rule``) and ``confidence`` of the best rule matching each ``url``.

    A rule matches if the URL contains all its tokens. Matches are ranked by confidence, support and
    tokens, all descending. Both columns are null if no rule matches, e.g. for a null URL. All input
    rows are preserved, and other columns pass through unless they have one of these two names.
    """
    best_matches = (
        _join_matching_rules(
            pages.select(url_tokens().alias("tokens")).distinct(), rules
        )
        .groupBy(array_join("tokens", " ").alias("key"))
        .agg(F.max("rule").alias("best"))
    )
    keyed_pages = pages.select(
        struct(*passthrough_columns(pages, ["mined_rule", "confidence"])).alias("row"),
        array_join(url_tokens(), " ").alias("key"),
    )
    joined = look_up(keyed_pages, store(best_matches, "url-matches"), "key", "left")
    return joined.selectExpr("row.*", "best.tokens AS mined_rule", "best.confidence")


def filter_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Set each page's ``verdict`` from the list, else ``block`` if a rule matches, else ``allow``.

    The result includes the columns added by :func:`apply_url_list` and :func:`match_rules`.
    """
    mined_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    annotated_pages = apply_url_list(match_rules(pages, rules), entries)
    return annotated_pages.withColumn("verdict", coalesce("verdict", mined_verdict))


def _drop_rare_tokens(
    examples: DataFrame, is_long_expr: str, n_examples: int, min_support: float
) -> DataFrame:
    """Drop tokens below ``min_support`` from long examples, leaving other examples unchanged."""
    frequent_tokens = (
        examples.filter("blocked")
        .select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .filter(col("count") / n_examples >= min_support)
    )
    tokens = examples.filter(is_long_expr).selectExpr(
        "example", "blocked", "explode(tokens) AS token"
    )
    pruned_examples = (
        lookup_join(tokens, store(frequent_tokens, "url-tokens"), "token", "left")
        .groupBy("example", "blocked")
        .agg(expr("sort_array(collect_list(if(count IS NULL, NULL, token))) AS tokens"))
    )
    return store(
        examples.filter(f"NOT {is_long_expr}").unionByName(pruned_examples),
        "url-examples",
    )


def _mine_rules_levelwise(
    examples: DataFrame,
    is_long_expr: str,
    n_examples: int,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine minimal rules from subsets of long blocked examples, counting over all examples.

    An itemset is extended one token at a time while it is frequent but below ``min_confidence``,
    and some URL containing it is blocked often enough for a superset to reach that threshold.
    """
    count_exprs = expr("count_if(blocked) AS n_blocked"), expr("count(1) AS n")
    baskets = store(examples.groupBy("tokens").agg(*count_exprs), "url-baskets")
    prefixes = baskets.selectExpr("*", "array() AS stem", "tokens AS later")
    frontier = None
    rules = []
    while True:
        itemsets = (
            prefixes.withColumn("token", explode("later"))
            .groupBy(expr("concat(stem, array(token)) AS grown"))
            .agg(
                expr("sum(n_blocked) / sum(n) AS confidence"),
                expr(f"sum(n_blocked) / {n_examples} AS support"),
                expr("sum(n - n_blocked) AS n_allowed"),
                expr("max(n_blocked / n) AS best"),
                expr(f"any(n_blocked > 0 AND {is_long_expr}) AS is_wanted"),
            )
            .filter(
                f"is_wanted AND support >= {min_support}D AND best >= {min_confidence}D"
            )
            .selectExpr("grown AS tokens", "confidence", "support", "n_allowed")
        )
        itemsets = store(
            itemsets if frontier is None else _prune_itemsets(itemsets, frontier),
            "url-sets",
        )
        rules.append(
            itemsets.filter(col("confidence") >= min_confidence).drop("n_allowed")
        )
        frontier = itemsets.filter(col("confidence") < min_confidence)
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, rules)
        prefixes = _join_matching_rules(baskets, frontier).selectExpr(
            "*",
            "rule.tokens AS stem",
            "filter(tokens, t -> t > array_max(rule.tokens)) AS later",
        )


def _prune_itemsets(itemsets: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in ``frontier`` and match more allowed examples.

    A token that excludes no allowed example cannot raise the confidence of any superset either.
    """
    return (
        itemsets.selectExpr("*", LEAVE_ONE_OUT_EXPR)
        .join(
            frontier.selectExpr("tokens AS shorter", "n_allowed AS n_before"), "shorter"
        )
        .filter("n_before > n_allowed")
        .groupBy(*itemsets.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _mine_rules_fp_growth(
    baskets: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth on ``baskets`` to find all sets of ``tokens`` that predict ``blocked``."""
    transactions = baskets.selectExpr(
        f"if(blocked, array_append(tokens, '{BLOCKED}'), tokens) AS items"
    )
    # FP-growth rounds minSupport up to a count, which floating-point error could make one too high.
    relaxed_support = min(min_support, 1.0) * (1 - 1e-12)
    model = FPGrowth(minSupport=relaxed_support, minConfidence=min_confidence).fit(
        transactions
    )
    return store(
        model.associationRules.filter(col("consequent")[0] == BLOCKED)
        .filter(col("support") >= min_support)
        .select(sort_array("antecedent").alias("tokens"), "confidence", "support"),
        "url-rules",
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's."""
    # Nearly all non-minimal rules extend another by one token. Remove those with an equi-join
    # first, since the inverted index would join all the subsets of a basket with each other.
    subsets = rules.selectExpr("tokens", LEAVE_ONE_OUT_EXPR)
    extensions = subsets.join(
        rules.selectExpr("tokens AS shorter"), "shorter", "left_semi"
    )
    rules = store(
        rules.join(extensions.select("tokens"), "tokens", "left_anti"), "url-rules"
    )
    supersets = _join_matching_rules(rules.select("tokens"), rules).filter(
        "size(rule.tokens) < size(tokens)"
    )
    return store(
        rules.join(supersets.select("tokens"), "tokens", "left_anti"), "url-rules"
    )


def _recompute_rule_metrics(
    rules: DataFrame, examples: DataFrame, n_examples: int
) -> DataFrame:
    """Recompute each rule's ``confidence`` and ``support`` over all ``examples``."""
    n_blocked = count_if("blocked")
    rule_metrics = (
        _join_matching_rules(examples, rules)
        .groupBy(col("rule.tokens").alias("tokens"))
        .agg(n_blocked / count("*"), n_blocked / n_examples)
    )
    return store(rule_metrics.toDF("tokens", "confidence", "support"), "url-rules")


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every ``rule`` that is a subset of its ``tokens``.

    The inverted index stores each rule once, keyed by its token that occurs in the fewest rules.
    """
    rule = struct("confidence", "support", "tokens").alias("rule")
    postings = rules.select(rule, explode("tokens").alias("token"))
    index = (
        postings.join(postings.groupBy("token").count(), "token")
        .groupBy("rule")
        .agg(F.min(struct("count", "token")).token.alias("token"))
        .select("token", "rule.*")
        .selectExpr(
            "token", "confidence", "support", "array_join(tokens, ' ') AS needs"
        )
    )
    rule_expr = "struct(confidence, support, split(needs, ' ') AS tokens) AS rule"
    return (
        lookup_join(
            baskets.withColumn("token", explode("tokens")),
            store(index, "url-index"),
            "token",
        )
        .selectExpr(*baskets.columns, rule_expr)
        .filter("size(array_except(rule.tokens, tokens)) = 0")
    )


def _extract_host() -> Column:
    host = regexp_extract(sanitize_text("url"), HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_path() -> Column:
    return regexp_extract(sanitize_text("url"), HOST_AND_PATH, 2)
