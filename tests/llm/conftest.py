"""Fixtures for the corpus operators."""

import pytest

from haulview.llm.vocabulary import read_ranks
from tests.llm.corpora import write_corpus_table, build_document_table


@pytest.fixture
def documents(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from (id, text) pairs, plus conflicting columns."""
    return lambda rows: write_corpus_table(
        spark, tmp_path_factory.mktemp("corpus"), build_document_table(rows)
    )


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()
