"""Removal of repeated strings against looking up every window."""

from __future__ import annotations

import random
from collections import Counter

from ledgerflow.llm import repeats


def plain(texts):
    data = [(text or "").encode() for text in texts]
    windows = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    for x in data:
        gone = set()
        for i in range(len(x) - 199):
            if windows[x[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        yield len(x), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(x) if i not in gone)


def test_equals_definition(spark):
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    passages = [noise(n) for n in (120, 180, 199, 230, 350, 900)]
    texts = [noise(rng.randrange(150)) + rng.choice(passages) + noise(rng.randrange(90)) + rng.choice(passages) for _ in range(50)]
    for text in texts[:20]:  # near copies
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at + 1 :])
    texts += [texts[0]] * 3 + [None, "", "a" * 199, "a" * 200, "b" * 201, "For " * 300, "xyz" * 90, passages[3][:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(4)
    got = {r.row: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs.selectExpr("row", "text", "row AS id"), ["id"]).withColumnRenamed("id", "row").collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts))
    assert repeats.remove_repeats(docs.selectExpr("row", "text", "row AS id").limit(0), ["id"]).count() == 0
