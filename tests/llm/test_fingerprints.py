"""SimHash fingerprints and components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints as fp
from ledgerflow.llm import graph


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, linked):
    """Smallest member of each value's component, comparing all pairs."""
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_equal_definition(prose):
    for text in [None, "", " \n", "One", "a b c", "a b c d", "Ä É a b c", prose(300, 1), "x " * 2000]:
        assert fp.simhash(text) & (1 << 64) - 1 == plain_fingerprint(text), text


def test_links_reach_what_all_pairs_reach(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)] + [0]
    for _ in range(400):  # chains and dense clusters with 1 to 6 bits between neighbours
        value = rng.choice(values[:8] if rng.random() < 0.5 else values)
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            value ^= 1 << bit
        values.append(value)
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    expected = reachable(values, lambda a, b: (a ^ b).bit_count() <= 4)
    marked = spark.createDataFrame(list(zip(range(len(values)), signed)), "doc_id long, fingerprint long")
    got = {row.doc_id: row.component_id for row in fp.near_duplicates(marked).collect()}
    assert [got[i] for i in range(len(values))] == expected


def test_dense_cluster_returns_few_links():
    rng = random.Random(4)
    members = np.array([sum(1 << b for b in rng.sample(range(20), 2)) for _ in range(190)] + [1 << 60 | 1 << 50 | 1 << 40])
    members = np.unique(members)
    links = [pair for a, b in fp._connect(members, members) for pair in zip(a.tolist(), b.tolist())]
    assert len(links) <= fp.LINKS_EACH * len(members) + len(members)


def test_one_document_of_a_group_stays(make_docs, prose):
    base = prose(600, 1)
    texts = [base, base, base + " end", prose(500, 2), None, "", prose(500, 3), "one two"]
    docs = make_docs(texts, ids=[5, 3, 9, 4, 8, 7, 6, 6])
    kept = fp.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == sorted(
        [(3, base), (4, texts[3]), (7, ""), (6, texts[6]), (6, "one two")])
    assert fp.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *star, (2000, 2000), (3000, 2999)], "a long, b long")
    groups = graph.components(links).groupBy("root").agg(F.count("*").alias("n"), F.min("node").alias("least"))
    assert sorted((r.least, r.n) for r in groups.collect()) == [(0, 301), (1000, 400), (2999, 2)]
