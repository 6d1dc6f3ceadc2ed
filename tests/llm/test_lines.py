"""Edit joins of lines against comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm import lines
from ledgerflow.llm.graph import components


def distance(a, b):
    row = list(range(len(a) + 1))
    for j, y in enumerate(b, 1):
        last, row[0] = row[0], j
        for i, x in enumerate(a, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits, letters="abé "):
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", rng.choice(letters)]) + line[at + rng.randrange(2) :]
    return line


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(0, 12)))
        b = edited(rng, a, rng.randrange(5), "ab")
        for edits in (1, 2, 3):
            assert lines.within(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_all_close_lines_are_connected(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(40, 60))) for _ in range(40)]
    texts += [edited(rng, rng.choice(texts[:12]), rng.randrange(1, 4)) for _ in range(160)]
    texts = list(dict.fromkeys(texts))
    table = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    roots = {r.node: r.root for r in components(lines.line_links(table)).collect()}
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and distance(texts[i], texts[j]) <= lines.EDITS:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    pairs = {(label[i], roots.get(i, i)) for i in range(len(texts))}
    assert len(pairs) == len(set(label)) == len({root for _, root in pairs})


def test_boilerplate_goes_once_and_rare_copies_stay(make_docs, prose):
    notice = "This page may be copied for any purpose, number {}."
    own = [prose(20, i) for i in range(14)]
    texts = [f"{own[i]}\n{notice.format(i % 10)}\n---" for i in range(14)] + [own[0], None, "", notice.format(3)]
    docs = make_docs(texts)
    out = lines.remove_repeated_lines(docs, 10)
    assert out.columns == docs.columns
    got = {row.doc_id: row.text for row in out.collect()}
    assert sum("number" in (text or "") for text in got.values()) == 1
    assert all(got[i].startswith(own[i]) and got[i].endswith("\n---") for i in range(14))
    assert got[14] == own[0] and got[15] is None and got[16] == ""
    assert lines.remove_repeated_lines(docs.where(F.lit(False))).count() == 0


def test_short_lines_go_only_as_exact_copies(make_docs, prose):
    own = [prose(20, i) for i in range(12)]
    docs = make_docs([f"Top\n{own[i]}\nPart {i}\n}}\nAll rights reserved." for i in range(12)])
    got = {row.doc_id: row.text for row in lines.remove_repeated_lines(docs).collect()}
    assert got.pop(0) == f"Top\n{own[0]}\nPart 0\n}}\nAll rights reserved."
    assert got == {i: f"{own[i]}\nPart {i}\n}}" for i in range(1, 12)}
