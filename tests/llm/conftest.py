"""Small hand-made corpora; all texts are invented for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """A documents table from texts; ids count from 0, extra columns are filled."""

    def make(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        rows = zip(ids or range(n), texts, langs or ["en"] * n, sources or ["s"] * n, [len(t or "") for t in texts])
        return spark.createDataFrame(list(rows), DOCS).repartition(3)

    return make


@pytest.fixture()
def prose():
    """Random sentences from a small vocabulary."""

    def write(n_words, seed, words=tuple("abe bod cug dov eft fen gam hob".split())):
        rng = random.Random(seed)
        return " ".join(rng.choice(words) for _ in range(n_words))

    return write
