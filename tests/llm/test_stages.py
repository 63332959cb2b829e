"""Tests for resuming an interrupted multi-stage run."""

import pytest

from coembed.llm.stages import list_completed_stages, run_stages
from tests.llm import corpus


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs = [
        (doc_id, corpus.random_sentence(doc_id, 5), "aa", "web", 0)
        for doc_id in range(12)
    ]
    return corpus.write_folder(tmp_path_factory.mktemp("numbered"), {"documents": docs})


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


EVEN = make_filter_stage("doc_id % 2 = 0")
LOW = make_filter_stage("doc_id < 5")
FAILING_STAGE = make_filter_stage("if(doc_id = 4, raise_error('stopped midway'), true)")


def test_restart_reruns_only_incomplete_stages(spark, folder, tmp_path):
    output_dir = str(tmp_path)

    def get_progress():
        return (
            list_completed_stages(spark, output_dir)
            .orderBy("place")
            .select("stage", "n_rows")
            .collect()
        )

    assert get_progress() == []
    with pytest.raises(Exception, match="stopped midway"):
        run_stages(spark, [("even", EVEN), ("low", FAILING_STAGE)], folder, output_dir)
    assert get_progress() == [("even", 6)]
    for last_stage in LOW, FAILING_STAGE:
        result_df = run_stages(
            spark, [("even", FAILING_STAGE), ("low", last_stage)], folder, output_dir
        )
        assert sorted(row.doc_id for row in result_df.collect()) == [0, 2, 4]
    assert get_progress() == [("even", 6), ("low", 3)]


def test_rejects_resume_with_different_stages_or_source(
    spark, folder, empty_corpus, tmp_path
):
    run_stages(spark, [("even", EVEN)], folder, str(tmp_path))
    for stages, source in ([("low", LOW)], folder), ([("even", EVEN)], empty_corpus):
        with pytest.raises(ValueError, match="was begun with"):
            run_stages(spark, stages, source, str(tmp_path))
