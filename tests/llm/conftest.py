"""Shared document fixtures for the LLM operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, empty and very long texts, a duplicate and clashing columns."""
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])
