"""Fixtures for the corpus operators."""

import pytest

from swipewatch.llm import batches
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture
def small_slices(monkeypatch):
    """Reduce the slice size so that even a few short texts span several slices."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)


@pytest.fixture
def awkward(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def nothing(spark):
    return create_documents_df(spark, [])
