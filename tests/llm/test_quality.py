"""Tests for line-level quality filtering. The low-quality lines are synthetic."""

from coembed.llm.quality import QualityRules, clean_lines
from coembed.llm.tables import read_table
from tests.llm.corpus import documents, collect_sorted, random_sentence
from tests.support import get_executed_plan


def test_each_rule_removes_only_matching_lines(spark):
    first = random_sentence(1, 40)
    second = random_sentence(2, 40)
    lines = [
        "Home | News | About.",
        first,
        "",
        "a heading without an end",
        "BUY!! NOW!! CHEAP$$$",
        second,
        "This site USES COOKIES.",
        "你好。",
        "你好。",
    ]
    (row,) = clean_lines(documents(spark, ["\n".join(lines)])).collect()
    assert row.clean_text == f"{first}\n\n{second}\n你好。"
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 1, 2)
    assert row.kept


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    docs = documents(spark, ["abc.\nwxyz", "abc.\nvwxyz", None])
    rows = collect_sorted(clean_lines(docs, QualityRules(min_words=1, boilerplate=())))
    assert [(row.kept, row.lost_share) for row in rows] == [
        (True, 0.5),
        (False, 5 / 9),
        (False, 0),
    ]


def test_keeps_long_line_containing_boilerplate_phrase(spark):
    text = f"{random_sentence(1, 30)} Read the privacy policy."
    assert clean_lines(documents(spark, [text])).first().clean_text == text


def test_filter_results_agree_with_quality_labels(spark, small_dir):
    cleaned_df = clean_lines(read_table(spark, small_dir, "documents")).filter(
        "NOT base_failed"
    )
    labelled_df = cleaned_df.join(read_table(spark, small_dir, "labels"), "doc_id")
    retention_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[1] > 0.98
    assert retention_by_label[0] < 0.1


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        clean_lines(read_table(spark, tiny_dir, "documents")).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
