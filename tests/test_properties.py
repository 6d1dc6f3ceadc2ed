"""Randomised checks against brute-force Python versions of the definitions.

The generated lifecycles are made up for the tests: a handful of accounts
and users, events on and around midnights, repeats, NULL times, NULL users,
closures of unknown accounts and transactions with NULL counts.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import make_raw, rows_of
from ledgerflow.operators.intervals import merge_intervals
from ledgerflow.plans import dimension, metrics, staging

LO, HI = dt.date(2020, 8, 6), dt.date(2020, 8, 12)
RANK = {"created": 0, "closed": 1, "reopened": 2}
ACCOUNTS = [f"a{i}" for i in range(6)]
USERS = ["u0", "u1", "u2", "u3", None]

instants = st.builds(
    lambda day, hour, minute: dt.datetime(2020, 8, 1) + dt.timedelta(days=day, hours=hour, minutes=minute),
    st.integers(0, 11),
    st.sampled_from([0, 0, 9, 23]),
    st.sampled_from([0, 0, 30]),
)
maybe_instant = st.one_of(instants, instants, instants, st.none())
created_rows = st.lists(
    st.tuples(st.sampled_from(ACCOUNTS), st.sampled_from(USERS), st.sampled_from(["retail", "savings"]), maybe_instant),
    min_size=1,
    max_size=8,
)
event_rows = st.lists(st.tuples(st.sampled_from(ACCOUNTS + ["zz"]), maybe_instant), max_size=6)
tx_rows = st.lists(
    st.tuples(
        st.sampled_from(ACCOUNTS),
        st.builds(lambda k: dt.date(2020, 7, 30) + dt.timedelta(days=k), st.integers(0, 14)),
        st.one_of(st.integers(0, 5), st.none()),
    ),
    max_size=12,
)


def _days():
    return [LO + dt.timedelta(days=i) for i in range((HI - LO).days + 1)]


def _midnight(day):
    return dt.datetime.combine(day, dt.time())


def _active(created, tx, day, window=7):
    users = set()
    for a, date, _ in tx:
        if day - dt.timedelta(days=window - 1) <= date <= day:
            users |= {u for ca, u, _, _ in created if ca == a and u is not None}
    return users


def _documented(created, closed, reopened, tx):
    events = {(a, "created", t) for a, _, _, t in created if t is not None}
    events |= {(a, "closed", t) for a, t in closed if t is not None}
    events |= {(a, "reopened", t) for a, t in reopened if t is not None}
    owners = {(a, u) for a, u, _, _ in created if u is not None}
    out = {}
    for day in _days():
        m = _midnight(day)
        open_accounts = set()
        for acc in {e[0] for e in events}:
            seen = sorted(
                (t, RANK[k], k) for a, k, t in events if a == acc and (t < m or (t == m and k != "closed"))
            )
            if seen and seen[-1][2] != "closed":
                open_accounts.add(acc)
        opened = {u for a, u in owners if a in open_accounts}
        active = _active(created, tx, day)
        out[day] = (len(active), len(opened), len(active & opened))
    return out


def _as_written(created, closed, reopened, tx):
    history = [(a, "created", t) for a, _, _, t in created]
    history += [(a, "closed", t) for a, t in closed] + [(a, "reopened", t) for a, t in reopened]
    hub = {(a, u) for a, u, _, _ in created}
    accounts = {a for a, _, _ in history if a is not None}
    users_of = {a: ([u for b, u in hub if b == a] or [None]) for a in accounts}
    ue = [(u, k, t) for a, k, t in history if a is not None and t is not None for u in users_of[a]]
    out = {}
    for day in _days():
        m = _midnight(day)
        openings = [(u, t) for u, k, t in ue if k != "closed" and t <= m]
        closed_users = {u for u, k, t in ue if k == "closed" and t < m}
        opened = {u for u, _ in openings if u is not None} - closed_users
        if opened or not openings or any(u is None for u, _ in openings):
            out[day] = (len(_active(created, tx, day)), len(opened))
    return out


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(created=created_rows, closed=event_rows, reopened=event_rows, tx=tx_rows)
def test_documented_metric_matches_definition(spark, created, closed, reopened, tx):
    raw = make_raw(spark, created=created, closed=closed, reopened=reopened, transactions=tx)
    utx = staging.user_daily_transactions(raw.transactions, raw.created)
    got = metrics.active_users_documented(utx, staging.event_history_unique(raw), staging.account_hub(raw.created), LO, HI)
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(got, "date_key", "active_users_count", "open_users_count", "active_open_users_count")}
    assert got == _documented(created, closed, reopened, tx)


@SETTINGS
@given(created=created_rows, closed=event_rows, reopened=event_rows, tx=tx_rows)
def test_as_written_metric_matches_definition(spark, created, closed, reopened, tx):
    raw = make_raw(spark, created=created, closed=closed, reopened=reopened, transactions=tx)
    hist = staging.event_history(raw)
    dim = dimension.account_dimension(hist, staging.account_hub(raw.created))
    utx = staging.user_daily_transactions(raw.transactions, raw.created)
    got = metrics.active_users_as_written(utx, dim, hist, LO, HI)
    got = {r[0]: (r[1], r[2]) for r in rows_of(got, "date_key", "active_users_count", "open_users_count")}
    assert got == _as_written(created, closed, reopened, tx)


def _merge_py(intervals):
    far = dt.datetime(9999, 12, 31)
    out = []
    for s, e in sorted((s, e or far) for s, e in intervals):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return sorted((s, None if e == far else e) for s, e in out)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["k1", "k2"]), instants, st.one_of(st.integers(0, 60), st.none())),
        min_size=1,
        max_size=15,
    ),
    buckets=st.sampled_from([0, 4]),
)
def test_merge_intervals_matches_definition(spark, rows, buckets):
    data = [(k, s, None if h is None else s + dt.timedelta(hours=h)) for k, s, h in rows]
    df = spark.createDataFrame(data, "k string, open_from timestamp_ntz, open_until timestamp_ntz")
    got = rows_of(merge_intervals(df, ["k"], salt_buckets=buckets), "k", "open_from", "open_until")
    want = sorted(
        ((k, s, e) for k in {r[0] for r in data} for s, e in _merge_py([(s, e) for kk, s, e in data if kk == k])),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == want
