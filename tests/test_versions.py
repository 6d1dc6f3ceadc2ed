"""Stored versions against the dimension as each run day knew it.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import make_raw, rows_of

from ledgerflow.plans import dimension, reconcile, staging, versions
from ledgerflow.sources.readers import RawTables


@pytest.fixture(scope="module")
def landings(spark):
    rng = random.Random(5)

    def time(day: int | None = None) -> dt.datetime:
        return dt.datetime(2020, 8, 1) + dt.timedelta(days=rng.randrange(5) if day is None else day, hours=rng.choice([0, 0, 7, 23]))

    accounts = [f"a{i}" for i in range(8)]
    created = [(rng.choice(accounts), rng.choice(["u1", "u2", None]), rng.choice(["x", "X", None]), rng.choice([None, time(), time()]), time())
               for _ in range(25)]
    closed, reopened = ([(rng.choice([*accounts, "unknown", None]), rng.choice([None, time(), time()]), time()) for _ in range(15)] for _ in range(2))
    return make_raw(spark, created + created[:3], closed + closed[:2], reopened, [])


def _known_on(raw: RawTables, day: dt.date) -> list[tuple]:
    early = RawTables(*[log.where(f"loaded_ts < TIMESTAMP_NTZ'{day} 00:00:00'") for log in (raw.created, raw.closed, raw.reopened)], raw.transactions)
    master = reconcile.account_master(early.created).select("account_id_hashed", "user_id_hashed", "account_type")
    current = dimension.account_dimension_current(staging.event_history_unique(early), master)
    return rows_of(current, "account_id_hashed", *versions.STATE)


def test_versions_repeat_the_dimension_of_every_day(spark, landings):
    found = versions.account_versions(landings).cache()
    for day in (dt.date(2020, 8, 2 + i) for i in range(6)):
        held = found.where(f"valid_from <= DATE'{day}' AND (valid_to > DATE'{day}' OR valid_to IS NULL)")
        assert rows_of(held, "account_id_hashed", *versions.STATE) == _known_on(landings, day), day
    previous = {}
    for row in found.orderBy("account_id_hashed", "valid_from").collect():
        state = tuple(row[name] for name in versions.STATE)
        assert previous.get(row.account_id_hashed) != (state, row.valid_from), "neighbouring versions must differ"
        previous[row.account_id_hashed] = (state, row.valid_to)


def test_extending_day_by_day_equals_one_build(landings):
    first = dt.date(2020, 8, 2)
    stored = versions.account_versions(landings, first)
    ended = rows_of(versions.account_versions(landings, first + dt.timedelta(2)).where("valid_to IS NOT NULL"))
    for i in (2, 4):
        stored = versions.extend_versions(stored, landings, first + dt.timedelta(i - 2), first + dt.timedelta(i))
    assert rows_of(stored) == rows_of(versions.account_versions(landings))
    assert set(ended) <= set(rows_of(stored))
