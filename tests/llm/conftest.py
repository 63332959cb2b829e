"""Shared data directory fixtures for the corpus tests."""

import os

import pytest

from coembed.llm.queries import TOKENIZER_FILE
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return corpus.write_folder(
        tmp_path_factory.mktemp("odd-corpus"), corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return corpus.write_folder(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["tiny_dir", "odd_corpus", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
