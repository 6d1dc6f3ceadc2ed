"""BPE ids against plain merging and against a reference encoder."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from ledgerflow.llm import byte_pairs as bpe


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    alphabet = "aaabbetho  \n\t'sRE19%éß中Ж​ \x1c\x85\U0001f600"
    yield from ["", " ", "a", "a" * 3001, "ab" * 900, "the" * 700, " " * 90 + "x", "\n\n \n", "<|endoftext|>", "it's IT'S we'll"]
    for _ in range(400):
        yield "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))


def test_ids_equal_reference_and_decode(make_docs, tokens, reference):
    texts = [*odd_texts(), None]
    encoded = bpe.encode(make_docs(texts), tokens)
    rows = bpe.decode(encoded, tokens).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()


def test_small_vocabulary_equals_plain_merging():
    rng = random.Random(2)
    tokens = [bytes([i]) for i in range(256)]
    while len(tokens) < 330:
        pair = rng.choice(tokens[-90:] + [b"a", b"b", b"c"] * 9) + rng.choice([b"a", b"b", b"c", *tokens[256:]])
        if pair not in tokens and set(pair) <= set(b"abc"):
            tokens.append(pair)
    encoder = bpe.Encoder(tuple(tokens))

    def merge(data):
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            ranked = [(encoder.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in encoder.rank]
            if not ranked:
                return tuple(encoder.rank[p] for p in parts)
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    for _ in range(2000):
        piece = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 25)))
        if piece.encode() not in encoder.rank:
            assert encoder.encode_piece(piece) == merge(piece.encode()), piece


def test_empty_table_and_clashing_columns(spark, make_docs, tokens):
    empty = bpe.decode(bpe.encode(make_docs(["x"]).limit(0), tokens), tokens)
    assert empty.count() == 0
    clash = spark.createDataFrame([("x y", "old", "old")], "text string, ids string, decoded string")
    row = bpe.decode(bpe.encode(clash, tokens), tokens).first()
    assert bytes(row.decoded) == b"x y" and len(row.ids) == 2
