"""Source audits against the definition in plain Python.  All documents are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import divergence


def audit(rows, min_docs, top):
    """The definition, term by term, over (text, lang, source) rows."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def values(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        p = {source: values(count) for source, count in groups.items()}
        whole = values(sum(groups.values(), Counter()))
        for source, count in groups.items():
            pairs = [(other.encode(), sum(far(p[source][t], p[other][t]) for t in kept)) for other in groups if other != source]
            terms = [(t, far(p[source][t], whole[t])) for t in kept if count[t] and p[source][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[1], item[0]))
                for rank, (item, value) in enumerate(items[: top if part == "term" else None], 1):
                    result.add((lang, source, part, item.decode(), value, rank))
    return result


@pytest.mark.parametrize("block, pairs", [(5, 3), (250_000, 1_000_000)])
def test_definition(spark, block, pairs, monkeypatch):
    rng = random.Random(3)
    words = "Abe bod Éa éa cug's dov eft-fen x9y 漢字 zz".split()
    rows = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(0, 40))), rng.choice(["en", "de", None]), rng.choice("abcdé"))
            for _ in range(150)]
    rows += [(None, "en", "a"), ("", "en", "empty"), ("!?", "fr", None), ("once", "fr", "b"), ("bod " * 5000, "en", None)] + rows[:20]
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "PAIRS_HELD", pairs)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, source string, term string").repartition(3)
    found = [tuple(r) for r in divergence.audit_sources(docs, 4, 3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == audit(rows, 4, 3)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
