"""Text counts by their definition, and verdicts on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ledgerflow.llm import outliers


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}))


def test_counts(prose):
    texts = ["", " \n\t", "é # a|b <x>\n\n\né # a|b <x>\n \n", "a " * 50, prose(400, 1, ["a", "b"]), "x\x0by\x0cz\xa0 q\x1c"]
    for text in texts:
        assert outliers.count_text(text)[:5] == plain_counts(text), text
    assert outliers.count_text(None)[:5] == (0,) * 5


def test_junk_goes_and_clean_texts_stay(make_docs, prose):
    clean = [prose(60 + i % 40, i, [f"{a}{b}" for a in ("ka", "lor", "mi") for b in "aeioustn"]) for i in range(400)]
    junk = [" ".join(w + "%%%" for w in clean[i].split()) for i in range(20)] + [clean[i].upper() for i in range(20)]
    odd = [None, "", "short text", "word " * 100]
    n = len(clean) + len(junk) + len(odd)
    docs = make_docs(clean + junk + odd, langs=[("en", "de", None)[i % 3] for i in range(n)], sources=["big"] * (n - 9) + [None] * 9)
    docs = docs.withColumnRenamed("n_chars", "n_words")
    kept = outliers.drop_outliers(docs)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    assert ids <= set(range(len(clean))) and len(ids) > 0.98 * len(clean)


@pytest.mark.parametrize("rows", [0, 3])
def test_few_rows(make_docs, prose, rows):
    docs = make_docs([prose(30, i) for i in range(3)]).limit(rows)
    assert outliers.drop_outliers(docs).count() == rows
