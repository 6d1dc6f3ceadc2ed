"""Stored tables, upserts and incremental refreshes."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import CLOSED, CREATED, REOPENED, TRANSACTIONS, make_raw, rows_of, ts
from ledgerflow.functions.dates import ntz_literal
from ledgerflow.plans import dimension, incremental, pipeline, staging
from ledgerflow.sources.schemas import EVENT_HISTORY
from ledgerflow.sources.store import MergeAmbiguityError, TableStore, _fmt, upsert_by_key


def _store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def _no_meta(df):
    return df.drop("technical_metadata")


def test_store_versions_and_segments(spark):
    store = _store(spark)
    assert not store.exists("t")
    store.overwrite("t", spark.createDataFrame([(1,)], "x int"))
    store.append("t", spark.createDataFrame([(2,)], "x int"))
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2]
    store.overwrite("t", spark.createDataFrame([(3,)], "x int"))
    assert [r[0] for r in store.read("t").collect()] == [3]
    assert store.versions("t") == [0, 1]
    # Replaying an explicit segment number keeps the committed segment.
    store.append("t", spark.createDataFrame([(4,)], "x int"), segment=5)
    store.append("t", spark.createDataFrame([(4,)], "x int"), segment=5)
    assert sorted(r[0] for r in store.read("t").collect()) == [3, 4]
    assert sorted(r[0] for r in store.read("t", below_segment=5).collect()) == [3]


def test_upsert_semantics(spark):
    target = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("k2", 20), ("k4", 40), (None, 30)], "k string, v int")
    got = rows_of(upsert_by_key(target, batch, ["k"]))
    assert got == [("k1", 1), ("k2", 20), ("k4", 40), (None, 3), (None, 30)]
    got = rows_of(upsert_by_key(target, batch, ["k"], null_safe=True, check_ambiguous=False))
    assert got == [("k1", 1), ("k2", 20), ("k4", 40), (None, 30)]
    with pytest.raises(MergeAmbiguityError):
        upsert_by_key(target, spark.createDataFrame([("k1", 5), ("k1", 6)], "k string, v int"), ["k"])


def _as_written_store(spark, raw):
    store = _store(spark)
    store.overwrite("h", staging.event_history(raw))
    return store


def test_history_as_written_replaces_the_account(spark):
    raw = make_raw(spark)
    store = _as_written_store(spark, raw)
    later = make_raw(spark, closed=CLOSED + [("a1", ts(8, 11, 9))])
    out = incremental.refresh_event_history_as_written(store, "h", later)
    assert out.count() == 15
    a1 = rows_of(out.where(F.col("account_id_hashed") == "a1"), "event_type")
    assert a1 == [("closed",)]


def test_history_as_written_replaces_every_stored_row(spark):
    store = _as_written_store(spark, make_raw(spark))
    later = make_raw(spark, closed=CLOSED + [("a3", ts(8, 11, 9))])
    out = incremental.refresh_event_history_as_written(store, "h", later)
    a3 = rows_of(out.where(F.col("account_id_hashed") == "a3"), "event_type", "event_timestamp")
    assert a3 == [("closed", ts(8, 11, 9))] * 3


def test_literals_ignore_the_machines_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(ntz_literal(ts(7, 1)).alias("t")).selectExpr("string(t) AS t").first()
        raw = make_raw(spark, closed=[("a1", ts(8, 1), ts(7, 1)), ("a2", ts(8, 1), ts(7, 1, 2))])
        loaded = raw.loaded_from(ts(7, 1, 1)).closed.select("account_id_hashed").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert row.t == "2020-07-01 00:00:00" and [r[0] for r in loaded] == ["a2"]


def test_progress_survives_a_file_left_by_a_stop(spark):
    store = _store(spark)
    fs, left = store._fs_path(f"{store.table_path('p')}/_m={_fmt(0)}.tmp")
    fs.create(left, False).close()
    store.write_text("p", "done")
    assert store.read_text("p") == "done"


def test_history_as_written_fails_when_ambiguous(spark):
    raw = make_raw(spark)
    store = _as_written_store(spark, raw)
    later = make_raw(spark, closed=CLOSED + [("a1", ts(8, 11, 9))], reopened=REOPENED + [("a1", ts(8, 11, 10))])
    with pytest.raises(MergeAmbiguityError):
        incremental.refresh_event_history_as_written(store, "h", later)
    assert store.read("h").count() == 15


def test_history_as_written_drops_events_at_the_mark(spark):
    raw = make_raw(spark)
    store = _as_written_store(spark, raw)
    later = make_raw(spark, closed=CLOSED + [("a5", ts(8, 10, 15))])
    assert incremental.refresh_event_history_as_written(store, "h", later).count() == 15


def test_user_totals_as_written_lose_late_rows(spark):
    raw = make_raw(spark)
    store = _store(spark)
    store.overwrite("u", staging.user_daily_transactions(raw.transactions, raw.created))
    later = make_raw(spark, transactions=TRANSACTIONS + [("a5", dt.date(2020, 8, 7), 1), ("a8", dt.date(2020, 8, 11), 2)])
    out = incremental.refresh_user_transactions_as_written(store, "u", later)
    got = dict(rows_of(out, "user_daily_transaction_id", "total_transactions"))
    assert got["u5-2020-08-07"] == 6
    assert got["u7-2020-08-11"] == 2


def test_dimension_as_written_misses_updates_below_table_max(spark):
    raw = make_raw(spark)
    store = _store(spark)
    hist = staging.event_history(raw)
    store.overwrite("d", dimension.account_dimension(hist, staging.account_hub(raw.created)))
    later = make_raw(spark, closed=CLOSED + [("a3", ts(8, 9, 9))])
    out = incremental.refresh_dimension_as_written(store, "d", later)
    a3 = rows_of(out.where(F.col("account_id_hashed") == "a3"), "account_status", "closed_ts")
    assert a3 == [("reopened", ts(8, 3, 10))]


def test_dimension_as_written_fails_when_an_updated_account_has_two_owners(spark):
    raw = make_raw(spark)
    store = _store(spark)
    store.overwrite("d", dimension.account_dimension(staging.event_history(raw), staging.account_hub(raw.created)))
    before = rows_of(store.read("d"))
    later = make_raw(
        spark, created=CREATED + [("a3", "u9", "retail", ts(8, 1, 9))], reopened=REOPENED + [("a3", ts(8, 12, 9))])
    with pytest.raises(MergeAmbiguityError):
        incremental.refresh_dimension_as_written(store, "d", later)
    assert rows_of(store.read("d")) == before


# Landing times spread over several days, so that a cutoff splits the rows.
def _landed(rows, width, start):
    return [tuple(r) + (start + dt.timedelta(hours=7 * i),) for i, r in enumerate(rows)]


def _spread_raw(spark):
    base = dt.datetime(2020, 8, 1)
    return make_raw(
        spark,
        created=_landed(CREATED + [CREATED[0]], 4, base),
        closed=_landed(CLOSED + [("a1", ts(8, 11, 9)), ("zz", ts(8, 2))], 2, base + dt.timedelta(hours=3)),
        reopened=_landed(REOPENED + [("a1", ts(8, 11, 10))], 2, base + dt.timedelta(hours=5)),
        transactions=_landed(TRANSACTIONS + [("a5", dt.date(2020, 8, 7), 1), ("a1", None, 3)], 3, base),
    )


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.integers(min_value=1, max_value=120), min_size=1, max_size=3, unique=True))
def test_lossless_refresh_equals_full_rebuild(spark, cuts):
    raw = _spread_raw(spark)
    wh = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    base = dt.datetime(2020, 8, 1)
    since = None
    for hours in sorted(cuts):
        cut = base + dt.timedelta(hours=hours)
        pipeline.lossless_refresh(wh, raw.loaded_before(cut), since)
        since = cut
    rel = pipeline.lossless_refresh(wh, raw, since)
    hub = staging.account_hub(raw.created)
    full_hist = staging.event_history_unique(raw)
    assert rows_of(_no_meta(rel[pipeline.HISTORY])) == rows_of(_no_meta(full_hist))
    assert rows_of(_no_meta(rel[pipeline.USER_TX])) == rows_of(_no_meta(staging.user_daily_transactions(raw.transactions, raw.created)))
    assert rows_of(_no_meta(rel[pipeline.DIM])) == rows_of(_no_meta(dimension.account_dimension_current(full_hist, hub)))


def test_lossless_history_is_idempotent(spark):
    raw = make_raw(spark)
    store = _store(spark)
    incremental.refresh_event_history_lossless(store, "h", raw)
    incremental.refresh_event_history_lossless(store, "h", raw)
    assert store.read("h", schema=EVENT_HISTORY).count() == 15


def _stop(*args, **kwargs):
    raise InterruptedError


def test_replay_lossless_restarts(spark):
    raw = _spread_raw(spark)
    wh = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    # A first replay over the rows landed so far, one that stops early, one that
    # stops after writing changes but before recording a day, then a restart.
    pipeline.replay_lossless(wh, raw.loaded_before(dt.datetime(2020, 8, 3)))
    pipeline.replay_lossless(wh, raw, stop_after=1)
    record, wh.store.write_text = wh.store.write_text, _stop
    with pytest.raises(InterruptedError):
        pipeline.replay_lossless(wh, raw)
    wh.store.write_text = record
    final = pipeline.replay_lossless(wh, raw)
    full_hist = staging.event_history_unique(raw)
    expected = dimension.account_dimension_current(full_hist, staging.account_hub(raw.created))
    totals = staging.user_daily_transactions(raw.transactions, raw.created)
    assert rows_of(_no_meta(final)) == rows_of(_no_meta(expected))
    assert rows_of(_no_meta(wh.read(pipeline.HISTORY))) == rows_of(_no_meta(full_hist))
    assert rows_of(_no_meta(wh.read(pipeline.USER_TX))) == rows_of(_no_meta(totals))
    # The state of an earlier day stays readable.
    early = raw.loaded_before(dt.datetime(2020, 8, 3))
    totals = staging.user_daily_transactions(early.transactions, early.created)
    assert rows_of(_no_meta(pipeline.replayed_state(wh, pipeline.USER_TX, dt.date(2020, 8, 2)))) == rows_of(_no_meta(totals))


def test_replay_as_written_matches_plain_loop(spark):
    raw = _spread_raw(spark)
    wh = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    pipeline.replay_as_written(wh, raw)
    plain = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    for i, day in enumerate(pipeline.load_days(raw)):
        landed = raw.loaded_before(day + dt.timedelta(days=1))
        if i == 0:
            hist = plain.overwrite(pipeline.HISTORY, staging.event_history(landed))
            plain.overwrite(pipeline.USER_TX, staging.user_daily_transactions(landed.transactions, landed.created))
            plain.overwrite(pipeline.DIM, dimension.account_dimension(hist, staging.account_hub(landed.created)))
            continue
        for rel, refresh in (
            (pipeline.HISTORY, incremental.refresh_event_history_as_written),
            (pipeline.USER_TX, incremental.refresh_user_transactions_as_written),
            (pipeline.DIM, incremental.refresh_dimension_as_written),
        ):
            more = {"history": plain.read(pipeline.HISTORY)} if rel == pipeline.DIM else {}
            try:
                refresh(plain.store, plain.name(rel), landed, **more)
            except MergeAmbiguityError:
                pass
    for rel in (pipeline.HISTORY, pipeline.USER_TX, pipeline.DIM):
        assert rows_of(_no_meta(wh.read(rel))) == rows_of(_no_meta(plain.read(rel)))


def test_membership_operators(spark):
    from ledgerflow.operators.membership import attach_high_water_mark, known_keys, unseen_keys

    rows = spark.createDataFrame([("k1", 1), ("k3", 3), (None, 4)], "k string, v int")
    target = spark.createDataFrame([("k1", 10), ("k2", 20), ("k1", 15)], "k string, m int")
    assert rows_of(known_keys(rows, target, "k")) == [("k1", 1)]
    assert rows_of(unseen_keys(rows, target, "k")) == [("k3", 3)]
    with_null = target.unionByName(spark.createDataFrame([(None, 1)], "k string, m int"))
    assert rows_of(unseen_keys(rows, with_null, "k")) == []
    empty = spark.createDataFrame([], "k string, m int")
    assert len(rows_of(unseen_keys(rows, empty, "k"))) == 3
    keyed = rows_of(attach_high_water_mark(rows, target, "m", key="k"), "k", "mark")
    assert keyed == [("k1", 15), ("k3", None), (None, None)]
    table = rows_of(attach_high_water_mark(rows, target, "m"), "k", "mark")
    assert table == [("k1", 20), ("k3", 20), (None, 20)]
