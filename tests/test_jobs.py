"""Stored and incremental jobs on the shared sf0.01 tables.

Lossless refreshes must end equal to full rebuilds, backfills must equal
the per-date definitions, and approximations must stay within their bounds.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from conftest import rows_of
from ledgerflow import jobs
from ledgerflow.plans import metrics, staging
from ledgerflow.sources.readers import RawTables

TABLES = ["account_created", "account_closed", "account_reopened", "account_transactions"]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return con


def _rows(df):
    return rows_of(df.drop("technical_metadata") if "technical_metadata" in df.columns else df)


def _duck_rows(con, sql):
    return sorted(
        (tuple(r) for r in con.sql(sql).fetchall()), key=lambda r: tuple((x is None, str(x)) for x in r)
    )


@pytest.mark.parametrize(
    "refresh, full",
    [
        ("lossless_event_history_refresh", "event_history_unique"),
        ("lossless_user_transactions_refresh", "user_daily_transactions"),
        ("lossless_dimension_refresh", "account_dimension_current"),
        ("chained_daily_refresh_lossless", "account_dimension_current"),
    ],
)
def test_lossless_jobs_equal_full_rebuild(spark, sf, refresh, full):
    assert _rows(getattr(jobs, refresh)(spark, sf)) == _rows(getattr(jobs, full)(spark, sf))


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def _same_metric(got, want):
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert all(_close(g[-1], w[-1]) for g, w in zip(got, want))


def test_documented_series_matches_definition(spark, sf, duck):
    got = _rows(jobs.active_users_documented_series(spark, sf))
    want = _duck_rows(duck, metrics.active_users_documented_sql("2019-01-01", "2020-08-12"))
    _same_metric(got, want)


def test_backfill_matches_definition(spark, sf, duck):
    got = _rows(jobs.active_users_backfill(spark, sf))
    want = _duck_rows(duck, metrics.active_users_as_written_sql("2019-01-01", "2020-08-12"))
    _same_metric(got, want)


def test_refresh_by_date(spark, sf, duck):
    got = _rows(jobs.active_users_refresh(spark, sf))
    want = _duck_rows(duck, metrics.active_users_as_written_sql("2020-07-30", "2020-08-12"))
    _same_metric(got, want)


def test_lossless_metric_refresh_and_daily_run(spark, sf):
    raw = RawTables.load(spark, sf)

    def documented(tables, end):
        return _rows(
            metrics.active_users_7d_documented(
                staging.user_daily_transactions(tables.transactions, tables.created),
                staging.event_history_unique(tables),
                staging.account_hub(tables.created),
                end,
            )
        )

    got = _rows(jobs.lossless_active_users_refresh(spark, sf))
    early = documented(raw.loaded_before(dt.datetime(2020, 7, 1)), dt.date(2020, 8, 5))
    late = documented(raw, dt.date(2020, 8, 12))
    assert got == sorted(early + late, key=lambda r: str(r[0]))
    daily = _rows(jobs.daily_run(spark, sf))
    assert daily == documented(raw.loaded_before(dt.date(2020, 8, 13)), dt.date(2020, 8, 12))


def test_full_refresh_counts(spark, sf):
    counts = {r["relation"]: r["row_count"] for r in jobs.full_refresh_all(spark, sf).collect()}
    assert counts["stg_account_hub"] == jobs.account_hub(spark, sf).count()
    assert counts["stg_account_event_history"] == jobs.event_history(spark, sf).count()
    assert counts["stg_user_transactions"] == jobs.user_daily_transactions(spark, sf).count()
    assert counts["dim_account"] == jobs.account_dimension(spark, sf).count()
    assert counts["fact_7d_active_users"] == jobs.active_users_7d(spark, sf).count()


def test_approximations_within_bounds(spark, sf):
    exact = dict(rows_of(jobs.active_users_daily_series(spark, sf)))
    approx = dict(rows_of(jobs.active_users_daily_series_approx(spark, sf)))
    assert set(exact) == set(approx)
    for day, n in exact.items():
        bound = 1 if n < 50 else 0.02 * n
        assert abs(approx[day] - n) <= bound
        assert n != 0 or approx[day] == 0
    doc = {r[0]: r for r in jobs.active_users_7d_documented(spark, sf).collect()}
    for r in jobs.active_users_7d_approx(spark, sf).collect():
        e = doc[r["date_key"]]
        assert abs(r["active_users_estimate"] - e["active_users_count"]) <= max(1, 0.02 * e["active_users_count"])
        assert abs(r["open_users_estimate"] - e["open_users_count"]) <= max(1, 0.02 * e["open_users_count"])


def test_as_written_history_refresh_is_ambiguous(spark, sf):
    from ledgerflow.sources.store import MergeAmbiguityError

    with pytest.raises(MergeAmbiguityError):
        jobs.event_history_refresh_as_written(spark, sf)


def test_user_totals_drift_is_the_difference(spark, sf):
    stored = {(r[0], r[1]): r[2] for r in jobs.user_transactions_refresh_as_written(spark, sf).select(
        "user_id_hashed", "transaction_date", "total_transactions").collect()}
    rebuilt = {(r[0], r[1]): r[2] for r in jobs.user_daily_transactions(spark, sf).select(
        "user_id_hashed", "transaction_date", "total_transactions").collect()}
    drift = {(r[0], r[1]): (r[2], r[3]) for r in jobs.user_totals_refresh_drift(spark, sf).collect()}
    keys = set(stored) | set(rebuilt)
    expected = {k: (stored.get(k), rebuilt.get(k)) for k in keys if k not in stored or k not in rebuilt or stored[k] != rebuilt[k]}
    assert drift == expected
