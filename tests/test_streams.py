"""Streams over landing folders, compared with the batch builds.

The hand-made rows land as several files; a first run reads part of them,
more files land, and a restarted run on the same checkpoint finishes.  The
final stored state must equal the batch result over all rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame

from conftest import CLOSED, CREATED, REOPENED, TRANSACTIONS, make_raw, rows_of, ts
from ledgerflow.plans import dimension, metrics, pipeline, staging
from ledgerflow.streaming import streams

# Made-up late and dirty rows: a creation landing after its account's
# transactions, a repeated delivery, an unknown account later created, and
# a closure without a time.
LATE_CREATED = [("a9", "u8", "retail", ts(8, 6))]
EXTRA_CLOSED = [CLOSED[0], ("a5", None), ("a9", ts(8, 10))]


def _land(spark, folder: str, raw, parts: int) -> None:
    for name, df in raw.by_name().items():
        df.repartition(parts).write.mode("append").parquet(f"{folder}/{name}")


def _two_landings(spark, names):
    """Folders with a first landing; returns (paths, second raw, full raw)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    first = make_raw(spark, reopened=REOPENED[:1])
    second = make_raw(spark, created=LATE_CREATED, closed=EXTRA_CLOSED, reopened=REOPENED[1:], transactions=TRANSACTIONS[:3])
    _land(spark, folder, first, 3)
    full = make_raw(
        spark,
        created=CREATED + LATE_CREATED,
        closed=CLOSED + EXTRA_CLOSED,
        reopened=REOPENED,
        transactions=TRANSACTIONS + TRANSACTIONS[:3],
    )
    return folder, {n: f"{folder}/{n}" for n in names}, second, full


def _no_meta(df: DataFrame) -> DataFrame:
    return df.drop("technical_metadata")


def _run_twice(spark, names, run):
    folder, paths, second, full = _two_landings(spark, names)
    wh = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    ck = f"{folder}/_checkpoint"
    run(wh, paths, ck)
    _land(spark, folder, second, 2)
    return run(wh, paths, ck), full


LIFECYCLE = ["account_created", "account_closed", "account_reopened"]


def test_event_history_stream(spark):
    folder, paths, second, full = _two_landings(spark, LIFECYCLE)
    out, ck = f"{folder}/_out", f"{folder}/_ck"
    streams.event_history_stream(spark, paths, out, ck, max_files_per_trigger=1)
    _land(spark, folder, second, 2)
    got = streams.event_history_stream(spark, paths, out, ck, max_files_per_trigger=1)
    assert rows_of(_no_meta(got)) == rows_of(_no_meta(staging.event_history_unique(full)))


def test_user_daily_totals_stream(spark):
    got, full = _run_twice(
        spark,
        ["account_created", "account_transactions"],
        lambda wh, paths, ck: streams.user_daily_totals_stream(wh, paths, ck, max_files_per_trigger=1),
    )
    expected = staging.user_daily_transactions(full.transactions, full.created)
    assert rows_of(_no_meta(got)) == rows_of(_no_meta(expected))


def test_account_state_stream(spark):
    got, full = _run_twice(
        spark, LIFECYCLE, lambda wh, paths, ck: streams.account_state_stream(wh, paths, ck, max_files_per_trigger=1)
    )
    expected = dimension.account_dimension_current(staging.event_history_unique(full), staging.account_hub(full.created))
    assert rows_of(_no_meta(got)) == rows_of(_no_meta(expected))


def test_active_users_stream(spark):
    lo, hi = dt.date(2020, 7, 25), dt.date(2020, 8, 14)
    got, full = _run_twice(
        spark,
        ["account_created", "account_transactions"],
        lambda wh, paths, ck: streams.active_users_stream(wh, paths, ck, lo, hi, max_files_per_trigger=1),
    )
    expected = metrics.active_users_by_day(staging.user_daily_transactions(full.transactions, full.created), lo, hi)
    assert rows_of(got) == rows_of(expected)


def test_user_totals_take_only_what_a_batch_adds(spark):
    """A later micro-batch does not sum earlier user-days again, and a repeated one is not counted twice."""
    folder, paths, second, full = _two_landings(spark, ["account_created", "account_transactions"])
    wh = pipeline.warehouse_at(spark, tempfile.mkdtemp(prefix="wh-"))
    # A made-up total of an earlier build is not added to.
    wh.overwrite(pipeline.USER_TX, staging.user_daily_transactions(full.transactions, full.created))
    archive = streams.Archive(wh.store, ["account_created", "account_transactions"])
    first = make_raw(spark)
    archive.write(first, 1)
    streams.add_batch_to_totals(wh, archive, 1)
    archive.write(second, 2)
    for _ in range(2):
        totals, added = streams.add_batch_to_totals(wh, archive, 2)
        before = staging.user_daily_transactions(first.transactions, first.created)
        after = staging.user_daily_transactions(full.transactions, full.created)
        assert rows_of(_no_meta(totals)) == rows_of(_no_meta(after))
        changed = _no_meta(after).exceptAll(_no_meta(before))
        assert added.where("total_transactions != 0").count() == changed.count() < after.count()
