"""Survival estimates and reconciled accounts against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import make_raw, rows_of, ts

from ledgerflow.plans import reconcile, retention, staging


@pytest.mark.parametrize("seed", [1, 2])
def test_survival(spark, seed):
    rng = random.Random(seed)

    def time():
        return dt.datetime(2020, 8, 1) + dt.timedelta(hours=rng.randrange(400))

    accounts = [f"a{i}" for i in range(30)]
    created = [(rng.choice(accounts), "u", rng.choice(["x", "y", None]), rng.choice([None, time(), time()])) for _ in range(45)]
    closed = [(rng.choice(accounts), time()) for _ in range(30)]
    raw = make_raw(spark, created, closed + closed[:3], [], [])
    end = dt.date(2020, 8, 12)
    lives = []
    for account in accounts:
        starts = [t for a, _, _, t in created if a == account and t and t.date() <= end]
        if starts:
            ends = [t for a, t in closed if a == account and min(starts) <= t and t.date() <= end]
            days = ((min(ends).date() if ends else end) - min(starts).date()).days
            lives += [(kind, days, bool(ends)) for kind in {k for a, _, k, _ in created if a == account}]
    expected = {}
    for kind in {k for k, _, _ in lives}:
        survival = 1.0
        for days in sorted({d for k, d, ended in lives if k == kind and ended}):
            closures = sum((k, d, e) == (kind, days, True) for k, d, e in lives)
            at_risk = sum(k == kind and d >= days for k, d, _ in lives)
            survival *= 1 - closures / at_risk
            expected[kind, days] = (at_risk, closures, pytest.approx(survival))
    found = retention.account_survival(staging.event_history_unique(raw), staging.account_hub(raw.created), end).collect()
    assert {(r.account_type, r.days_open): (r.at_risk, r.closures, r.survival) for r in found} == expected


def test_master_and_overruled_values(spark):
    created = [
        ("a", "u1", "x", ts(8, 1), ts(8, 2)), ("a", "u2", None, ts(8, 3), ts(8, 4)), ("a", "u0", "X", None, ts(8, 3)),
        ("b", "u2", "é", None, ts(8, 2)), ("b", "u1", "z", None, ts(8, 2)), ("b", None, "", None, ts(8, 1)), ("c", None, None, None, ts(8, 1))]
    raw = make_raw(spark, created + created[:2], [], [], []).created
    master = reconcile.account_master(raw)
    assert rows_of(master) == [
        ("a", "u2", "X", ts(8, 3), 3), ("b", "u1", "z", None, 2), ("c", None, None, None, 0)]
    assert rows_of(reconcile.overruled_values(raw, master)) == [
        ("a", "account_type", "x"), ("a", "created_ts", "2020-08-01 00:00:00"), ("a", "user_id_hashed", "u0"), ("a", "user_id_hashed", "u1"),
        ("b", "account_type", ""), ("b", "account_type", "é"), ("b", "user_id_hashed", "u2")]


def test_type_spellings(spark):
    types = ["Café", "\t\u00a0 CAFÉ\u3000\n", "a\u2003b", " \u2003", "", None, None]
    raw = make_raw(spark, [(f"a{i // 2}", "u", kind, None) for i, kind in enumerate(types)], [], [], []).created
    found = {r.raw_type: (r.normalised_type, r.spellings, r.creation_rows, r.accounts) for r in reconcile.account_type_spellings(raw).collect()}
    assert found == {
        "Café": ("café", 2, 1, 1), "\t\u00a0 CAFÉ\u3000\n": ("café", 2, 1, 1), "a\u2003b": ("a\u2003b", 1, 1, 1),
        " \u2003": ("", 2, 1, 1), "": ("", 2, 1, 1), None: (None, 1, 2, 2)}
