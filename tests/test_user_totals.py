"""Stored user totals: comparing and merging them shuffles each side once.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from conftest import d, make_raw, rows_of, shuffles

from ledgerflow.functions.keys import packed_id, unpacked_id
from ledgerflow.plans import incremental, metrics, monitoring, staging
from ledgerflow.sources.schemas import USER_TRANSACTIONS

KEYS = ["user_id_hashed", "transaction_date", "total_transactions"]


@pytest.fixture()
def totals(spark):
    def of(*rows):
        made = [(f"{user}-{day}" if user and day else None, user, day, total, lineage) for user, day, total, lineage in rows]
        return spark.createDataFrame(made, USER_TRANSACTIONS)

    stored = of(("u1", d(8, 1), 1, "old"), ("u1", d(8, 3), 2, "old"), ("u2", d(8, 1), None, "old"), ("u3", None, 5, "old"))
    new = of(("u1", d(8, 1), 1, "new"), ("u1", d(8, 2), 7, "new"), ("u1", d(8, 4), 3, "new"), ("u2", d(8, 1), 4, "new"),
             ("u4", d(8, 1), 6, "new"), ("u4", None, 8, "new"), (None, d(8, 1), 9, "new"))
    return stored, new


def test_drift_groups_both_sides_once(totals):
    drift = monitoring.user_totals_drift(*totals)
    assert shuffles(drift) == 1
    assert rows_of(drift) == rows_of(drift.sparkSession.createDataFrame([
        ("u1", d(8, 2), None, 7), ("u1", d(8, 3), 2, None), ("u1", d(8, 4), None, 3), ("u2", d(8, 1), None, 4), ("u3", None, 5, None),
        ("u4", d(8, 1), None, 6), ("u4", None, None, 8), (None, d(8, 1), None, 9)], drift.schema))


def test_merge_as_written_deals_rows_by_user_once(totals):
    stored, new = totals
    merged = incremental.merge_totals_as_written(stored, new)
    assert shuffles(merged) <= 2
    added = new.where("user_id_hashed = 'u4' OR transaction_date = '2020-08-04'")
    assert rows_of(merged) == rows_of(stored.unionByName(added))


def test_lossless_merge_keeps_rows_with_the_right_total(totals):
    stored, new = totals
    merged = incremental.merge_totals(stored, new)
    assert shuffles(merged) == 1
    kept = stored.where("NOT user_id_hashed <=> 'u2'")
    assert rows_of(merged) == rows_of(kept.unionByName(new.where("NOT (user_id_hashed <=> 'u1' AND transaction_date <=> '2020-08-01')")))


def test_packed_ids_come_back_and_stay_different(spark):
    ids = [None, "", "h", "t", "00", "0", "abc", "0abc", "ABCD", "abcd", "user-1", "\u00e9", "d41d8cd98f00b204e9800998ecf8427e"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    found = rows.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in found] == ids
    assert len({r.packed for r in found}) == len(ids)
    assert len(found[-1].packed) == 17


def test_metric_takes_packed_owners(spark):
    raw = make_raw(spark)
    days, events = staging.user_daily_transactions(raw.transactions, raw.created), staging.event_history_unique(raw)
    found = [
        rows_of(metrics.active_users_7d_documented(days, events, hub, d(8, 12)).drop("technical_metadata"))
        for hub in (staging.account_hub(raw.created), staging.packed_hub(raw.created))]
    assert found[0] == found[1] and len(found[0]) == 7
