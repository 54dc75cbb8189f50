"""Fixtures that build small corpora for the corpus operator tests."""

import pytest

from tests.llm.corpora import add_conflicting_columns


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory for (doc_id, text) DataFrames with extra columns whose names collide with the operators' own."""
    return lambda *rows: add_conflicting_columns(
        table("doc_id long, text string", *rows)
    )
