"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from ledgerflow.llm import passages


def plain_search(text, items, window):
    """Hit word positions and item ids by comparing every window."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits, found = set(), set()
    for item, passage in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        for start in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[start : start + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hits.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(words), hits, sorted(found)


@pytest.fixture()
def case(prose):
    rng = random.Random(7)
    items = [(i, prose(rng.randrange(1, 14), i)) for i in range(3, 40)]
    items += [(50, "Fen, GAM"), (51, None), (None, "abe bod"), (52, "  !"), (53, "Éa zz"), (3, prose(9, 99)), items[0]]
    texts = [prose(rng.randrange(0, 90), 100 + i) for i in range(60)]
    texts += [None, "", "!!", "abe " * 700, items[4][1].replace(" ", "-").upper(), "x " + prose(12, 5) + " y", "Éa-zz éa zz"]
    texts += [texts[3]] * 20
    return texts, items


@pytest.mark.parametrize("block_items", [20_000, 9])
def test_equals_plain_search(spark, make_docs, case, monkeypatch, block_items):
    texts, items = case
    monkeypatch.setattr(passages, "BLOCK_ITEMS", block_items)
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = passages.find_passages(make_docs(texts), table, window=5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hits, found = plain_search(texts[row.doc_id], [i for i in items if i[0] is not None], 5)
        assert row.n_words == n_words
        assert {w for s in row.spans for w in range(s.start, s.end)} == hits
        assert row["items"] == found


def test_several_shards_in_a_task(case, monkeypatch):
    import pyarrow as pa

    texts, items = case
    monkeypatch.setattr(passages, "SHARD_WORDS", 150)
    phrases = passages.Phrases([(str(i), t) for i, t in items if i is not None and t], 5)
    batches = [pa.RecordBatch.from_pydict({"text": texts[i : i + 17]}) for i in range(0, len(texts), 17)]
    found = [x for _, codes in passages._shards(iter(batches), "text", phrases) for x in passages._scan(codes, phrases)]
    for text, (spans, ids) in zip(texts, found, strict=True):
        _, hits, expected = plain_search(text, [i for i in items if i[0] is not None], 5)
        assert {w for s, e in spans for w in range(s, e)} == hits and sorted(ids) == expected


def test_removal_cuts_only_the_passage(spark, make_docs):
    docs = make_docs(["Keep é this. One two three! And this.", "clean text", None, "one TWO three"])
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    out = passages.remove_passages(docs, items)
    assert out.columns == docs.columns
    texts = {row.doc_id: row.text for row in out.collect()}
    assert texts == {0: "Keep é this. ! And this.", 1: "clean text", 2: None, 3: ""}


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    row = passages.find_passages(make_docs(["a b"]), items).first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert passages.find_passages(make_docs(["a b"]).limit(0), items).count() == 0
