"""Shared fixtures for the LLM tests, including edge-case and empty corpus tables."""

import os

import pytest


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_rdds(spark, monkeypatch):
    """Make any use of ``DataFrame.rdd`` fail."""
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the vocabularies"
    )
