"""Hub, event history, keys, lineage and user daily totals on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import CREATED, d, make_raw, rows_of, ts
from ledgerflow.functions.keys import timestamp_text
from ledgerflow.plans import staging


def test_hub_is_distinct_triples(spark, hand_raw):
    hub = staging.account_hub(hand_raw.created)
    assert hub.count() == 8
    assert hub.columns == ["account_id_hashed", "user_id_hashed", "account_type", "technical_metadata"]


def test_hub_keeps_conflicts_and_exact_text(spark):
    # Made-up creation rows: a repeat, a conflicting type and a padded type.
    created = CREATED + [
        ("a1", "u1", "retail", ts(8, 1, 9)),
        ("a2", "u2", " retail", ts(8, 1, 9)),
        ("a5", None, "retail", ts(8, 1, 9)),
    ]
    hub = staging.account_hub(make_raw(spark, created=created).created)
    assert hub.count() == 10
    assert hub.where(F.col("account_id_hashed") == "a2").count() == 2


def test_history_keys_and_count(spark, hand_raw):
    hist = staging.event_history(hand_raw)
    assert hist.count() == 15
    keys = {r[0] for r in hist.select("unique_event_id").collect()}
    assert "a1-created-2020-08-01 09:00:00+00" in keys
    assert "a8-created-2020-08-10 00:00:00.120+00" in keys
    assert "a6-closed-2020-08-09 00:00:00+00" in keys


def test_timestamp_text_fractions(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2020, 8, 1, 9, 0, 0, 0),),
            (dt.datetime(2020, 8, 1, 9, 0, 0, 120_000),),
            (dt.datetime(2020, 8, 1, 9, 0, 0, 123_456),),
            (dt.datetime(2020, 8, 1, 9, 0, 0, 1_000),),
            (dt.datetime(2020, 8, 1, 9, 0, 0, 1),),
            (None,),
        ],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(timestamp_text("t")).collect()]
    assert got == [
        "2020-08-01 09:00:00+00",
        "2020-08-01 09:00:00.120+00",
        "2020-08-01 09:00:00.123456+00",
        "2020-08-01 09:00:00.001+00",
        "2020-08-01 09:00:00.000001+00",
        None,
    ]


def test_history_keeps_nulls_and_repeats(spark):
    closed = [("a2", ts(8, 8, 12)), ("a2", ts(8, 8, 12)), (None, ts(8, 9)), ("a3", None)]
    raw = make_raw(spark, closed=closed, reopened=[])
    hist = staging.event_history(raw)
    assert hist.count() == 8 + 4
    assert hist.where(F.col("unique_event_id").isNull()).count() == 2
    uniq = staging.event_history_unique(raw)
    assert uniq.count() == 9


def test_lineage_json(spark, hand_raw):
    load = dt.datetime(2020, 8, 13)
    meta = json.loads(staging.account_hub(hand_raw.created, "raw", load).first()["technical_metadata"])
    assert meta == {
        "load_timestamp": "2020-08-13T00:00:00.000000Z",
        "pipeline_name": "dim_account daily",
        "source_table": "raw.account_created",
    }
    tx = staging.user_daily_transactions(hand_raw.transactions, hand_raw.created, "ns", load)
    meta = json.loads(tx.first()["technical_metadata"])
    assert meta["source_tables"] == ["ns.account_transactions", "ns.account_created"]
    assert meta["pipeline_name"] == "fact_7d_active_users"


def test_user_daily_totals(spark, hand_raw):
    tx = staging.user_daily_transactions(hand_raw.transactions, hand_raw.created)
    assert tx.count() == 8
    u5 = tx.where(F.col("user_daily_transaction_id") == "u5-2020-08-07").first()
    assert u5["total_transactions"] == 6
    assert tx.where(F.col("user_id_hashed").isNull()).count() == 0


def test_duplicate_creation_doubles_totals(spark):
    created = CREATED + [CREATED[0]]
    raw = make_raw(spark, created=created)
    tx = staging.user_daily_transactions(raw.transactions, raw.created)
    got = dict(rows_of(tx.where(F.col("user_id_hashed") == "u1"), "transaction_date", "total_transactions"))
    assert got == {dt.date(2020, 7, 30): 2, dt.date(2020, 7, 31): 4, d(8, 12): 2}
    assert staging.account_hub(raw.created).count() == 8


def test_all_null_counts_total_null(spark):
    raw = make_raw(spark, transactions=[("a1", d(8, 1), None), ("a1", d(8, 1), None), ("a2", d(8, 1), None), ("a2", d(8, 1), 0)])
    tx = staging.user_daily_transactions(raw.transactions, raw.created)
    got = dict(rows_of(tx, "user_id_hashed", "total_transactions"))
    assert got == {"u1": None, "u2": 0}
