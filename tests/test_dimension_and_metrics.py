"""Dimensions and metrics on the hand-made lifecycle, against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import CLOSED, CREATED, TRANSACTIONS, d, make_raw, rows_of, ts
from ledgerflow.plans import dimension, metrics, staging

END = d(8, 12)


def _built(raw):
    hub = staging.account_hub(raw.created)
    hist = staging.event_history(raw)
    utx = staging.user_daily_transactions(raw.transactions, raw.created)
    dim = dimension.account_dimension(hist, hub)
    return hub, hist, utx, dim


def test_dimension_as_written(spark, hand_raw):
    _, _, _, dim = _built(hand_raw)
    got = {r[0]: tuple(r[1:]) for r in rows_of(dim, "account_id_hashed", "account_status", "is_open", "latest_update_ts")}
    for a in ("a1", "a5", "a7", "a8"):
        assert got[a] == ("open", True, None)
    for a in ("a2", "a6"):
        assert got[a] == ("closed", False, None)
    assert got["a3"] == ("reopened", True, ts(8, 7, 10))
    assert got["a4"] == ("reopened", True, ts(8, 10, 15))


def test_dimension_documented(spark, hand_raw):
    hub = staging.account_hub(hand_raw.created)
    dim = dimension.account_dimension_current(staging.event_history_unique(hand_raw), hub)
    got = {r[0]: tuple(r[1:]) for r in rows_of(dim, "account_id_hashed", "account_status", "latest_update_ts")}
    assert got["a1"] == ("open", ts(8, 1, 9))
    assert got["a2"] == ("closed", ts(8, 8, 12))
    assert got["a3"] == ("reopened", ts(8, 7, 10))
    assert got["a4"] == ("closed", ts(8, 10, 15))
    assert got["a8"] == ("open", ts(8, 10, 0, 0, 120_000))


def test_simultaneous_events_rank(spark):
    # Made-up: a creation and a closure at the same instant, then a closure
    # and a reopening at the same instant.
    raw = make_raw(
        spark,
        created=[("x1", "u1", "retail", ts(8, 1)), ("x2", "u2", "retail", ts(8, 1))],
        closed=[("x1", ts(8, 1)), ("x2", ts(8, 3))],
        reopened=[("x2", ts(8, 3))],
        transactions=[],
    )
    dim = dimension.account_dimension_current(staging.event_history_unique(raw), staging.account_hub(raw.created))
    got = dict(rows_of(dim, "account_id_hashed", "account_status"))
    assert got == {"x1": "closed", "x2": "reopened"}


def test_as_of_dimension(spark, hand_raw):
    hub = staging.account_hub(hand_raw.created)
    dim = dimension.account_dimension_as_of(staging.event_history_unique(hand_raw), hub, ts(8, 5))
    got = dict(rows_of(dim, "account_id_hashed", "account_status"))
    assert got == {"a1": "open", "a2": "open", "a3": "closed", "a4": "reopened", "a5": "open", "a6": "open"}


EXPECTED = {
    # date: (active, open as written, open documented, active and open)
    d(8, 6): (3, 3, 4, 3),
    d(8, 7): (3, 3, 4, 3),
    d(8, 8): (4, 3, 5, 4),
    d(8, 9): (4, 2, 4, 3),
    d(8, 10): (4, 2, 5, 3),
    d(8, 11): (4, 3, 5, 2),
    d(8, 12): (4, 3, 5, 3),
}


def test_metric_as_written(spark, hand_raw):
    _, hist, utx, dim = _built(hand_raw)
    fact = metrics.active_users_7d(utx, dim, hist, END)
    got = {r[0]: tuple(r[1:]) for r in rows_of(fact, "date_key", "active_users_count", "open_users_count", "7d_active_users")}
    assert set(got) == set(EXPECTED)
    for day, (active, opened, _, _) in EXPECTED.items():
        assert got[day][:2] == (active, opened)
        assert got[day][2] == pytest.approx(active / opened)


def test_metric_documented(spark, hand_raw):
    hub = staging.account_hub(hand_raw.created)
    utx = staging.user_daily_transactions(hand_raw.transactions, hand_raw.created)
    fact = metrics.active_users_7d_documented(utx, staging.event_history_unique(hand_raw), hub, END)
    got = {
        r[0]: tuple(r[1:])
        for r in rows_of(fact, "date_key", "active_users_count", "open_users_count", "active_open_users_count")
    }
    assert got == {k: (v[0], v[2], v[3]) for k, v in EXPECTED.items()}


def test_row_rule_only_closed_user(spark):
    raw = make_raw(
        spark,
        created=[CREATED[1]],
        closed=[CLOSED[0]],
        reopened=[],
        transactions=[t for t in TRANSACTIONS if t[0] == "a2"],
    )
    _, hist, utx, dim = _built(raw)
    fact = metrics.active_users_7d(utx, dim, hist, END)
    assert [r[0] for r in rows_of(fact, "date_key")] == [d(8, 6), d(8, 7), d(8, 8)]


def test_row_rule_nothing_opened_yet(spark):
    raw = make_raw(spark, created=[CREATED[6]], closed=[], reopened=[], transactions=[])
    _, hist, utx, dim = _built(raw)
    fact = metrics.active_users_7d(utx, dim, hist, END)
    got = {r[0]: (r[1], r[2]) for r in rows_of(fact, "date_key", "open_users_count", "7d_active_users")}
    assert got == {
        d(8, 6): (0, None), d(8, 7): (0, None), d(8, 8): (0, None), d(8, 9): (0, None),
        d(8, 10): (1, 0.0), d(8, 11): (1, 0.0), d(8, 12): (1, 0.0),
    }


def test_open_intervals_and_merge(spark, hand_raw):
    uniq = staging.event_history_unique(hand_raw)
    iv = metrics.account_open_intervals(uniq)
    got = rows_of(iv.where(F.col("account_id_hashed") == "a4"), "open_from", "open_until")
    assert got == [(ts(8, 1, 9), ts(8, 2, 10)), (ts(8, 4, 10), ts(8, 10, 15))]
    users = metrics.user_open_intervals(iv, staging.account_hub(hand_raw.created))
    u5 = rows_of(users.where(F.col("user_id_hashed") == "u5"), "open_from", "open_until")
    assert u5 == [(ts(8, 1, 9), None)]


def test_touching_intervals_merge(spark):
    # Made-up: two accounts of one user, one closing exactly when the other opens.
    raw = make_raw(
        spark,
        created=[("x1", "u1", "retail", ts(8, 1)), ("x2", "u1", "retail", ts(8, 5))],
        closed=[("x1", ts(8, 5)), ("x2", ts(8, 9))],
        reopened=[],
        transactions=[],
    )
    uniq = staging.event_history_unique(raw)
    users = metrics.user_open_intervals(metrics.account_open_intervals(uniq), staging.account_hub(raw.created))
    assert rows_of(users, "open_from", "open_until") == [(ts(8, 1), ts(8, 9))]


def test_open_accounts_by_type(spark, hand_raw):
    uniq = staging.event_history_unique(hand_raw)
    out = metrics.open_accounts_by_day(uniq, staging.account_hub(hand_raw.created), d(8, 9), d(8, 10))
    got = {(r[0], r[1], r[2]): r[3] for r in out.collect()}
    # 08-09: a1 a3 a4 a5 open (a2 closed 08-08, a6 closed at midnight still counts).
    assert got[(d(8, 9), True, None)] == 5
    assert got[(d(8, 9), False, "savings")] == 1
    # 08-10: a7 created exactly at midnight counts, a8 (00:00:00.120) not yet.
    assert got[(d(8, 10), True, None)] == 5
    assert (d(8, 10), False, "savings") not in got


def test_active_by_type_and_windows(spark, hand_raw):
    by_type = metrics.active_users_by_account_type(hand_raw.transactions, hand_raw.created, END)
    got = {(r[0], r[1]): r[2] for r in by_type.collect()}
    assert got[(d(8, 7), "savings")] == 1
    assert got[(d(8, 7), "retail")] == 3
    utx = staging.user_daily_transactions(hand_raw.transactions, hand_raw.created)
    wide = dict(rows_of(metrics.active_users_by_day(utx, d(8, 6), END, 28), "date_key", "active_users_count"))
    assert wide[d(8, 6)] == 3 and wide[END] == 5


def test_approx_matches_exact_on_small_sets(spark, hand_raw):
    utx = staging.user_daily_transactions(hand_raw.transactions, hand_raw.created)
    approx = dict(rows_of(metrics.approx_active_users_by_day(utx, d(7, 20), END), "date_key", "active_users_estimate"))
    exact = dict(rows_of(metrics.active_users_by_day(utx, d(7, 20), END), "date_key", "active_users_count"))
    for day, count in exact.items():
        assert abs(approx[day] - count) <= 1
        if count == 0:
            assert approx[day] == 0.0
