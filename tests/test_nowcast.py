"""Estimates of active users against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import make_raw

from ledgerflow.plans.nowcast import active_users_nowcast, first_landings

FIRST, LAST = dt.date(2020, 7, 20), dt.date(2020, 7, 24)
FULL_AGE, RECENT = 9, 8


def _feed(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)

    def landing(day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=rng.choice([1, 1, 1, 2, 5, 12]), hours=rng.choice([0, 7]))

    accounts = [f"a{i}" for i in range(12)]
    created = [(a, rng.choice(["u1", "u2", "u3", "u4", "u5", None]), "x", None, landing(dt.date(2020, 6, 25))) for a in accounts[:10] * 2]
    days = [dt.date(2020, 6, 20) + dt.timedelta(days=rng.randrange(35)) for _ in range(70)]
    moved = [(rng.choice([*accounts, None]), day, rng.choice([0, 1, None]), landing(day)) for day in days]
    return created, moved + moved[:5] + [("a1", None, 1, landing(days[0]))]


def _count(created: list, moved: list, day: dt.date, before: dt.date) -> int:
    limit = dt.datetime.combine(before, dt.time())
    known = [(c[0], c[1]) for c in created if c[1] and c[4] < limit]
    active = {m[0] for m in moved if m[0] and m[1] and 0 <= (day - m[1]).days < 7 and m[3] < limit}
    return len({user for account, user in known if account in active})


def _estimate(created: list, moved: list, day: dt.date, run: dt.date) -> float:
    estimate = _count(created, moved, day, run)
    for age in range((run - day).days, FULL_AGE):
        dates = [run - dt.timedelta(days=age + 1 + back) for back in range(RECENT)]
        before = sum(_count(created, moved, d, d + dt.timedelta(days=age)) for d in dates)
        after = sum(_count(created, moved, d, d + dt.timedelta(days=age + 1)) for d in dates)
        estimate *= after / before if before else 1
    return estimate


def _nowcast(spark, created: list, moved: list) -> dict:
    found = active_users_nowcast(make_raw(spark, created, [], [], moved), FIRST, LAST, full_age=FULL_AGE, recent_days=RECENT).collect()
    assert len(found) == 35
    return {(r.run_day, r.date_key): (r.landed_active_users, r.estimated_active_users, r.final_active_users) for r in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_and_estimates(spark, seed):
    created, moved = _feed(seed)
    for (run, day), row in _nowcast(spark, created, moved).items():
        assert row == (
            _count(created, moved, day, run), pytest.approx(_estimate(created, moved, day, run)), _count(created, moved, day, dt.date(2021, 1, 1)))


def test_later_landings_change_no_estimate(spark):
    created, moved = _feed(3)
    limit = dt.datetime(2020, 7, 22)
    whole = _nowcast(spark, created, moved)
    known = _nowcast(spark, [c for c in created if c[4] < limit], [m for m in moved if m[3] < limit])
    early = [key for key in whole if key[0] <= limit.date()]
    assert [whole[key][:2] for key in early] == [(known[key][0], pytest.approx(known[key][1])) for key in early]
    assert all(estimate >= landed for landed, estimate, _ in whole.values())


def test_empty_feed(spark):
    assert set(_nowcast(spark, [], []).values()) == {(0, 0.0, 0)}


def test_users_are_dealt_once_and_not_once_per_date(spark):
    created, moved = _feed(4)
    plan = first_landings(make_raw(spark, created, [], [], moved), FIRST, LAST)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id_hashed" in line and "date" in line] == []
