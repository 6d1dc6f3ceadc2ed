"""The trie against counts in dictionaries, and held-out texts."""

from __future__ import annotations

from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerflow.llm import language_model as lm


def test_elias_fano_returns_every_value():
    rng = np.random.default_rng(1)
    for steps in ([0], rng.integers(0, 3, 500), rng.integers(0, 5000, 300)):
        values = np.cumsum(steps).astype(np.int64)
        assert (lm.elias_fano_get(lm.elias_fano(values), np.arange(len(values))) == values).all()


@pytest.mark.parametrize("shard_bytes, mounted", [(16_000_000, True), (500, True), (500, False)])
def test_scores_equal_definition(make_docs, prose, monkeypatch, shard_bytes, mounted):
    monkeypatch.setattr(lm, "SHARD_BYTES", shard_bytes)
    if not mounted:
        monkeypatch.setattr(lm, "_mounted", lambda file: None)
    texts = [prose(40, i) for i in range(30)] + [None, "", "One one", "ABE bod"]
    trie = lm.train(make_docs(texts))
    split = [[*(text or "").lower().split(), None] for text in texts]
    words = Counter(word for own in split for word in own)
    # After two words, after one; a text's first word follows two ends.
    follows = lambda own: zip([None, None, *own], [None, *own], own)
    triples = Counter(triple for own in split for triple in follows(own))
    pairs = Counter((b, c) for own in split for _, b, c in follows(own))
    total, distinct = sum(words.values()), len(words)
    assert trie[1] == 1 + sum(len(text or "") for text in texts) // shard_bytes

    def after(counts, context, word, shorter):
        own = {key[-1]: n for key, n in counts.items() if key[:-1] == context}
        if not own:
            return shorter
        return (max(0, own.get(word, 0) - lm.DISCOUNT) + lm.DISCOUNT * len(own) * shorter) / sum(own.values())

    def chance(earlier, before, word):
        single = (words[word] + 1) / (total + distinct + 1)
        return after(triples, (earlier, before), word, after(pairs, (before,), word, single))

    for context in ((None, None), (None, "abe"), ("abe", "one"), ("bod", "abe"), ("one", "unseen")):
        assert isclose(sum(chance(*context, word) for word in [*words, "unknown"]), 1)
    fresh = [*texts[:3], None, "zzz abe", prose(50, 777), "one zzz one"]
    for row in lm.score(make_docs(fresh), trie, ["doc_id"]).collect():
        own = [*(fresh[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in words for word in own), total)
        assert isclose(row.base_score, sum(log10((words[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        expected = sum(log10(chance(*triple)) for triple in follows(own))
        assert abs(row.score - expected) < 0.001 * len(own)


def test_nothing_to_learn_from(make_docs):
    trie = lm.train(make_docs(["abe"]).where("false"))
    row = lm.score(make_docs(["abe bod"]), trie, ["doc_id"]).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


def test_code_book_keeps_frequent_values():
    rng = np.random.default_rng(2)
    chances = np.where(rng.random(20_000) < 0.5, 0.25, 10 ** rng.uniform(-6, 0, 20_000))
    numbers, book = lm._code_book(chances)
    errors = np.abs(np.log10(book[numbers] / chances))
    assert len(book) <= 256 and errors[chances == 0.25].max() < 0.001 and errors.max() < 0.1


@pytest.mark.parametrize("text, words", [(" a\tB\x0b\x0c\r\nb ", "a b b"), ("\u00c4 \u00a0x", "\u00c4 \u00a0x"), ("  ", ""), (None, "")])
def test_words_end_at_ascii_white_space(text, words):
    hashes, numbers, sizes = lm._tokens(pa.array(["x", text, "y"], pa.string()))
    expected = [xxhash.xxh64_intdigest(word) for word in words.split(" ") if word]
    assert hashes[numbers].tolist()[2:-2] == [*expected, lm.END] and sizes.tolist() == [2, len(expected) + 1, 2]


def test_small_blocks_change_nothing(make_docs, prose, monkeypatch):
    texts = [None, *(prose(30, i) for i in range(20)), "", prose(400, 5)]
    docs = make_docs(texts)
    whole = {row.doc_id: row.score for row in lm.score(docs, lm.train(docs), ["doc_id"]).collect()}
    monkeypatch.setattr(lm, "COUNT_BYTES", 300)
    monkeypatch.setattr(lm, "SCORE_BYTES", 200)
    parts = {row.doc_id: row.score for row in lm.score(docs, lm.train(docs), ["doc_id"]).collect()}
    assert len(parts) == len(texts) and all(isclose(parts[i], whole[i], rel_tol=1e-9) for i in whole)
