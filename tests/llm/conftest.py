"""Shared corpus and vocabulary fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    """Return the directory containing the tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with operator columns."""
    return made_up.with_colliding_columns(
        made_up.documents(spark, made_up.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    """Return an empty DataFrame with the same schema as ``odd_docs``."""
    return odd_docs.limit(0)
