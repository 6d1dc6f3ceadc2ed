"""Round trip through WARC archives."""

from __future__ import annotations

from ledgerflow.llm import archives


def test_round_trip(spark, tmp_path):
    long = "é<p>漢字\r\n\r\n</p>" * 9000  # several segments, cut between characters
    pages = [(7, "http://a", "x"), (3, "http://b", "x"), (3, "http://b", "x"), (9, None, long), (8, "u v\nw", long),
             (1, "u", None), (2, "u", ""), (None, "u", "only"), (None, "u", "x"), (5, "u", "WARC/1.1\r\n\r\n\r\n\r\n")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    archives.write_archives(table.repartition(3), str(tmp_path / "a"))
    rows = archives.read_archives(spark, str(tmp_path / "a")).collect()
    got = [(r.page_id, r.record_type, r.refers_to, None if r.payload is None else r.payload.decode()) for r in rows]
    assert sorted(got, key=str) == sorted([
        (7, "revisit", 3, None), (3, "response", None, "x"), (3, "revisit", 3, None), (9, "revisit", 8, None),
        (8, "response", None, long), (1, "response", None, ""), (2, "revisit", 1, None),
        (None, "response", None, "only"), (None, "revisit", 3, None), (5, "response", None, pages[-1][2]),
    ], key=str)


def test_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(table, str(tmp_path / "a"))
    assert archives.read_archives(spark, str(tmp_path / "a")).count() == 0
