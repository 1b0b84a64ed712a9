"""Helpers for tests on small documents."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

#: Made-up rows with nulls, repeats, ties and texts of odd shapes.
ODD_TEXTS = [
    (1, "The cat sat on the mat and slept.", "a"),
    (2, "the CAT sat on the mat and slept.", "a"),
    (3, None, None),
    (4, "", "b"),
    (5, " \t\n ", "b"),
    (6, "ÉCOLE école \U0001f600 12 's don't 'LL", "c"),
    (6, "ÉCOLE école \U0001f600 12 's don't 'LL", "c"),
    (None, "a row without an id", "a"),
    (7, "word " * 30_000, "a"),
]


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Odd rows, with further columns named like those that the operators work with."""
    rows = [(i, t, s, 1, "x", 2.0) for i, t, s in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, digest string, score double")


@pytest.fixture
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)
