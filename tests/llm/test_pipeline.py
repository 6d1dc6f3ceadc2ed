"""The corpus stages and queries on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import jobs

LINE = "Subscribe to our weekly letter and never miss a story again."


@pytest.fixture()
def folder(spark, tmp_path):
    """Documents with outliers, boilerplate, copies and a benchmark passage, and columns of any name."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    item = " ".join(rng.sample(words, 14))
    texts = ["\n".join(" ".join(rng.choices(words, k=30)) + "." for _ in range(4)) for _ in range(60)]
    texts = [f"{text}\n{LINE}" if i < 20 else text for i, text in enumerate(texts)]
    texts[30] += f"\n{item} and more"
    texts += [texts[40], texts[41] + " also", "too short", None, "", "again and again " * 60]
    rows = [(i, text, "en", "s", len(text or ""), i, "x", [i], "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, n_words long, document string, removed array<long>, _row string")
    docs.withColumns({"items": F.lit("i"), "spans": F.lit("s")}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts, item


def test_stages_in_order(spark, folder):
    path, texts, item = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, given = docs.columns, {row.doc_id: row for row in docs.collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "test-stage")
        assert docs.columns == columns
        rows = {row.doc_id: row for row in docs.collect()}
        for doc_id, row in rows.items():
            assert row.n_chars == len(row.text)
            assert all(row[c] == given[doc_id][c] for c in columns if c not in ("text", "n_chars"))
        kept.append({doc_id: row.text for doc_id, row in rows.items()})
    clean, lines, unlike, final = kept
    assert set(clean) == set(range(62))
    assert sum(LINE in text for text in lines.values()) == 1 and set(lines) == set(clean)
    assert set(unlike) == set(range(60))
    assert item not in final[30] and final[30].endswith("and more")
    assert all(final[i] == texts[i] for i in range(20, 60) if i != 30)


def test_lines_of_two_documents(spark, folder):
    path, texts, _ = folder
    rows = {row.doc_id: row for row in jobs.repeated_document_lines(spark, path).collect()}
    assert len(rows) == len(texts) and rows[60].n_removed == 4 and rows[40].n_removed == 0
    assert rows[40].kept_sha256 == hashlib.sha256(texts[40].encode()).hexdigest()
    assert [rows[i].n_removed for i in range(20)].count(1) == 19


def test_benchmark_counts(spark, folder):
    path, texts, _ = folder
    rows = {row.doc_id: row for row in jobs.benchmark_passages(spark, path).collect()}
    assert len(rows) == len(texts) and [i for i, row in rows.items() if row.contaminated] == [30]
    assert (rows[30].n_hit, rows[30].n_items, rows[30].items_sha256) == (14, 1, hashlib.sha256(b"b1").hexdigest())
