"""Rows for the operators' tests; the Spark session comes from the folder above."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences from a small vocabulary, the same for the same seed."""
    vocabulary = [f"{a}{b}" for a in "ka le mi no ru sa te vo".split() for b in "ban del fir gos lum nex".split()]

    def write(n_words: int, seed: int) -> str:
        r = random.Random(seed)
        return " ".join(r.choice(vocabulary) for _ in range(n_words))

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts; ids count from 0 unless given."""
    def make(texts, ids=None):
        rows = [(i, t, "en", "made", len(t) if t else None)
                for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, DOCS)

    return make
