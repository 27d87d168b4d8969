"""Corpus folder fixtures: sample data, synthetic edge cases and empty tables."""

import pytest

from tests.llm.support import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample):
    return sample("sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpus folders."""
    return request.getfixturevalue(f"{request.param}_corpus")
