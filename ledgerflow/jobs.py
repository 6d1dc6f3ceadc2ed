"""Entry points: one ``(spark, data_dir)`` function per published query.

Each job reads the four landing tables below ``data_dir`` (files named
``<table>.parquet``) with their declared schemas and returns a lazy
DataFrame.  Jobs that store relations write them to a fresh folder below
the session's ``spark.checkpoint.dir`` (see :mod:`ledgerflow.session`), so
repeated runs never collide, and return what they stored.

Parameters follow the project's defaults: metric end date 2020-08-12, data
span 2019-01-01 .. 2020-08-12, incremental load cutoff 2020-07-01, audit
instant 2020-01-01, scheduled run day 2020-08-13, table prefix ``acct`` and
target schema ``analytics``.  The library functions they call take all of
these as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import dimension, incremental, metrics, monitoring, nowcast, pipeline, quality, reconcile, reports, retention, schedule, staging, versions
from ledgerflow.session import configure, new_run_folder
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import ACCOUNT_DIMENSION, EVENT_HISTORY, USER_TRANSACTIONS
from ledgerflow.sources.store import publish_view

END_DATE = dt.date(2020, 8, 12)
PREVIOUS_END_DATE = dt.date(2020, 8, 5)
SPAN_START = dt.date(2019, 1, 1)
SPAN_END = dt.date(2020, 8, 12)
CUTOFF = dt.datetime(2020, 7, 1)
AS_OF = dt.datetime(2020, 1, 1)
RUN_DAY = dt.date(2020, 8, 13)
FIRST_RUN_DAY = dt.date(2020, 8, 6)
FIRST_NOWCAST_DAY = dt.date(2020, 7, 1)
PREFIX = "acct"
SCHEMA = "analytics"


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    configure(spark)
    return RawTables.load(spark, data_dir)


def _warehouse(spark: SparkSession, label: str) -> pipeline.Warehouse:
    return pipeline.warehouse_at(spark, new_run_folder(spark, label), SCHEMA, prefix=PREFIX)


def _relations(raw: RawTables) -> dict[str, DataFrame]:
    return pipeline.build_relations(raw, END_DATE)


def _unique(raw: RawTables) -> DataFrame:
    return staging.event_history_unique(raw)


def _hub(raw: RawTables) -> DataFrame:
    return staging.account_hub(raw.created)


def _user_tx(raw: RawTables) -> DataFrame:
    return staging.user_daily_transactions(raw.transactions, raw.created)


def _dim_current(raw: RawTables) -> DataFrame:
    return dimension.account_dimension_current(_unique(raw), _hub(raw))


# ------------------------------------------------------------------ staging


def account_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account, user, type) triples, published as ``acct_stg_account_hub``."""
    raw = _raw(spark, data_dir)
    return publish_view(_hub(raw), f"{PREFIX}_stg_account_hub")


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full event history, written as ``acct_stg_account_event_history``."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "event_history")
    return wh.overwrite(pipeline.HISTORY, staging.event_history(raw), EVENT_HISTORY)


def event_history_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated event history, written as a table."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "event_history_unique")
    return wh.overwrite(pipeline.HISTORY, _unique(raw), EVENT_HISTORY)


def user_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per user, written as ``acct_stg_user_transactions``."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "user_daily_transactions")
    return wh.overwrite(pipeline.USER_TX, _user_tx(raw), USER_TRANSACTIONS)


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written dimension, built after storing the history and the hub view."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "account_dimension")
    hub = wh.hub_view(raw.created)
    history = wh.overwrite(pipeline.HISTORY, staging.event_history(raw), EVENT_HISTORY)
    return wh.overwrite(pipeline.DIM, dimension.account_dimension(history, hub), ACCOUNT_DIMENSION)


def account_dimension_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented dimension: status follows each account's latest event."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "account_dimension_current")
    hub = wh.hub_view(raw.created)
    history = wh.overwrite(pipeline.HISTORY, _unique(raw), EVENT_HISTORY)
    return wh.overwrite(pipeline.DIM, dimension.account_dimension_current(history, hub), ACCOUNT_DIMENSION)


def account_dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's documented state as of 2020-01-01 00:00."""
    raw = _raw(spark, data_dir)
    return dimension.account_dimension_as_of(_unique(raw), _hub(raw), AS_OF)


# ------------------------------------------------------------------ metrics


def active_users_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written 7-day metric for the seven dates ending 2020-08-12, stored."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "active_users_7d")
    pipeline.full_refresh(wh, raw, END_DATE)
    return wh.read(pipeline.FACT)


def active_users_7d_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented 7-day metric for the seven dates ending 2020-08-12, merged by date."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "active_users_7d_documented")
    return pipeline.active_users_documented_series(wh, raw, *metrics.trailing_dates(END_DATE))


def open_users_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an open account at the start of each of the seven dates."""
    raw = _raw(spark, data_dir)
    lo, hi = metrics.trailing_dates(END_DATE)
    return metrics.open_users_documented(_unique(raw), _hub(raw), lo, hi)


def active_users_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day active users for the seven dates ending 2020-08-12."""
    raw = _raw(spark, data_dir)
    lo, hi = metrics.trailing_dates(END_DATE)
    return metrics.active_users_by_day(_user_tx(raw), lo, hi, window_days=28)


def active_users_by_account_type_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day active users per date and account type."""
    raw = _raw(spark, data_dir)
    return metrics.active_users_by_account_type(raw.transactions, raw.created, END_DATE)


def active_users_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day active users for every date of the data span."""
    raw = _raw(spark, data_dir)
    return metrics.active_users_by_day(_user_tx(raw), SPAN_START, SPAN_END)


def open_users_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an open account at the start of every date of the span."""
    raw = _raw(spark, data_dir)
    return metrics.open_users_documented(_unique(raw), _hub(raw), SPAN_START, SPAN_END)


def open_accounts_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open accounts at the start of every date, overall and per account type."""
    raw = _raw(spark, data_dir)
    return metrics.open_accounts_by_day(_unique(raw), _hub(raw), SPAN_START, SPAN_END)


def account_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's open periods from its ordered lifecycle events."""
    raw = _raw(spark, data_dir)
    return metrics.account_open_intervals(_unique(raw))


def user_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's maximal periods with at least one open account."""
    raw = _raw(spark, data_dir)
    return metrics.user_open_intervals(metrics.account_open_intervals(_unique(raw)), _hub(raw))


def active_users_documented_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented metric for every date of the span, merged by date."""
    raw = _raw(spark, data_dir)
    return pipeline.active_users_documented_series(_warehouse(spark, "active_users_documented_series"), raw, SPAN_START, SPAN_END)


def active_users_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written metric for every date of the span, merged by date."""
    raw = _raw(spark, data_dir)
    return pipeline.active_users_backfill(_warehouse(spark, "active_users_backfill"), raw, SPAN_START, SPAN_END)


def active_users_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written metric stored for 2020-08-05, then merged for 2020-08-12."""
    raw = _raw(spark, data_dir)
    return pipeline.active_users_refresh(_warehouse(spark, "active_users_refresh"), raw, PREVIOUS_END_DATE, END_DATE)


def active_users_daily_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 7-day active users for every date of the span."""
    raw = _raw(spark, data_dir)
    return metrics.approx_active_users_by_day(_user_tx(raw), SPAN_START, SPAN_END)


def active_users_7d_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based documented metric for the seven dates ending 2020-08-12."""
    raw = _raw(spark, data_dir)
    return metrics.active_users_7d_approx(_user_tx(raw), _unique(raw), _hub(raw), END_DATE)


def open_users_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: the as-written and the documented open-user counts."""
    raw = _raw(spark, data_dir)
    lo, hi = metrics.trailing_dates(END_DATE)
    rel = _relations(raw)
    written = metrics.open_users_as_written(
        metrics.user_events(rel[pipeline.HISTORY], rel[pipeline.DIM]), lo, hi
    ).select("date_key", F.col("open_users_count").alias("written_open"))
    documented = metrics.open_users_documented(_unique(raw), _hub(raw), lo, hi).select(
        "date_key", F.col("open_users_count").alias("documented_open")
    )
    return written.join(documented, "date_key").select(
        "date_key", "written_open", "documented_open", (F.col("documented_open") - F.col("written_open")).alias("difference")
    )


# ---------------------------------------------------------- incremental runs


def _stored_before_cutoff(wh: pipeline.Warehouse, raw: RawTables) -> None:
    early = raw.loaded_before(CUTOFF)
    history = wh.overwrite(pipeline.HISTORY, staging.event_history(early), EVENT_HISTORY)
    wh.overwrite(pipeline.USER_TX, _user_tx(early), USER_TRANSACTIONS)
    wh.overwrite(pipeline.DIM, dimension.account_dimension(history, _hub(early)), ACCOUNT_DIMENSION)


def event_history_refresh_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-written history refresh after the 2020-07-01 cutoff; raises if the merge is ambiguous."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "event_history_refresh_as_written")
    wh.overwrite(pipeline.HISTORY, staging.event_history(raw.loaded_before(CUTOFF)), EVENT_HISTORY)
    return incremental.refresh_event_history_as_written(wh.store, wh.name(pipeline.HISTORY), raw)


def user_transactions_refresh_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-written user-total refresh after the 2020-07-01 cutoff."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "user_transactions_refresh_as_written")
    wh.overwrite(pipeline.USER_TX, _user_tx(raw.loaded_before(CUTOFF)), USER_TRANSACTIONS)
    return incremental.refresh_user_transactions_as_written(wh.store, wh.name(pipeline.USER_TX), raw)


def account_dimension_refresh_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-written dimension refresh after the 2020-07-01 cutoff; raises if ambiguous."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "account_dimension_refresh_as_written")
    early = raw.loaded_before(CUTOFF)
    history = staging.event_history(early)
    wh.overwrite(pipeline.DIM, dimension.account_dimension(history, _hub(early)), ACCOUNT_DIMENSION)
    return incremental.refresh_dimension_as_written(wh.store, wh.name(pipeline.DIM), raw)


def lossless_event_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless history refresh after the 2020-07-01 cutoff."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "lossless_event_history_refresh")
    wh.overwrite(pipeline.HISTORY, _unique(raw.loaded_before(CUTOFF)), EVENT_HISTORY)
    incremental.refresh_event_history_lossless(wh.store, wh.name(pipeline.HISTORY), raw.loaded_from(CUTOFF))
    return wh.read(pipeline.HISTORY, EVENT_HISTORY)


def lossless_user_transactions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless user-total refresh after the 2020-07-01 cutoff."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "lossless_user_transactions_refresh")
    wh.overwrite(pipeline.USER_TX, _user_tx(raw.loaded_before(CUTOFF)), USER_TRANSACTIONS)
    return incremental.refresh_user_transactions_lossless(wh.store, wh.name(pipeline.USER_TX), raw, since=CUTOFF)


def lossless_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless dimension refresh after the 2020-07-01 cutoff."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "lossless_dimension_refresh")
    pipeline.lossless_refresh(wh, raw.loaded_before(CUTOFF))
    return pipeline.lossless_refresh(wh, raw, since=CUTOFF)[pipeline.DIM]


def lossless_active_users_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented metric stored for 2020-08-05 before the cutoff, then refreshed for 2020-08-12."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "lossless_active_users_refresh")
    return pipeline.lossless_active_users_refresh(wh, raw, CUTOFF, PREVIOUS_END_DATE, END_DATE)


def chained_daily_refresh_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing day replayed through the as-written refreshes; the final dimension."""
    raw = _raw(spark, data_dir)
    return pipeline.replay_as_written(_warehouse(spark, "chained_daily_refresh_as_written"), raw)


def chained_daily_refresh_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing day replayed through the lossless refreshes; the final dimension."""
    raw = _raw(spark, data_dir)
    return pipeline.replay_lossless(_warehouse(spark, "chained_daily_refresh_lossless"), raw)


def full_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five relations under ``acct_`` in ``analytics``; rows written per relation."""
    raw = _raw(spark, data_dir)
    return pipeline.full_refresh(_warehouse(spark, "full_refresh_all"), raw, END_DATE)


def _lasting(spark: SparkSession, folder: str | None, label: str) -> pipeline.Warehouse:
    return pipeline.warehouse_at(spark, folder, SCHEMA, prefix=PREFIX) if folder else _warehouse(spark, label)


def daily_run(spark: SparkSession, data_dir: str, folder: str | None = None, run_day: dt.date = RUN_DAY) -> DataFrame:
    """The scheduled run for ``run_day``: the stored metric rows for the seven days before it.

    ``folder`` holds a warehouse that lasts; without it the run starts from empty tables.
    """
    return schedule.daily_run(_lasting(spark, folder, "daily_run"), _raw(spark, data_dir), run_day)


def warehouse_catch_up(
    spark: SparkSession, data_dir: str, folder: str | None = None,
    first_day: dt.date = FIRST_RUN_DAY, last_day: dt.date = RUN_DAY,
) -> DataFrame:
    """Every metric row that the daily runs through ``last_day`` published.

    The warehouse in ``folder`` goes on after its last completed run.  Without ``folder`` a new
    one is started with ``first_day`` and opened again for the days after it.
    """
    raw = _raw(spark, data_dir)
    if folder is None:
        folder = new_run_folder(spark, "warehouse")
        schedule.catch_up(_lasting(spark, folder, ""), raw, first_day, first_day)
    return schedule.catch_up(_lasting(spark, folder, ""), raw, first_day, last_day)


# --------------------------------------------------- retention, reconciliation


def user_activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the week up to each date who are active again in the week after it."""
    last = SPAN_END - dt.timedelta(days=7)
    return retention.activity_retention(_user_tx(_raw(spark, data_dir)), SPAN_START, last)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the month of their first account, and the share that transacts in each later month."""
    raw = _raw(spark, data_dir)
    return retention.cohort_retention(raw.transactions, raw.created, SPAN_START, SPAN_END)


def account_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts of each type still open after each number of days."""
    raw = _raw(spark, data_dir)
    return retention.account_survival(_unique(raw), _hub(raw), END_DATE)


def account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed row per account; overruled values are stored beside it for review."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "account_master")
    master = wh.overwrite("account_master", reconcile.account_master(raw.created))
    wh.overwrite("account_master_overruled", reconcile.overruled_values(raw.created, master))
    return master


def account_dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every account with its run days: stored up to the load cutoff, then extended by the later days."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "account_versions")
    stored = wh.overwrite("dim_account_versions", versions.account_versions(raw, CUTOFF.date()))
    return wh.overwrite("dim_account_versions", versions.extend_versions(stored, raw, CUTOFF.date()))


def transaction_feed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed, unowned, repeated and reported transactions of each date."""
    raw = _raw(spark, data_dir)
    return monitoring.feed_balance(raw.transactions, raw.created, _user_tx(raw))


def account_type_normalisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an account type with its trimmed lower-case form."""
    return reconcile.account_type_spellings(_raw(spark, data_dir).created)


# ----------------------------------------------------------------- quality


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 declared assertions on the five stored relations, with failure counts."""
    raw = _raw(spark, data_dir)
    rel = pipeline.stored_relations(_warehouse(spark, "quality_report"), raw, END_DATE)
    return quality.quality_report(rel, raw.created)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failing assertions; the run status is stored with them."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "quality_gate")
    rel = pipeline.stored_relations(wh, raw, END_DATE)
    failing = quality.failing_assertions(quality.quality_report(rel, raw.created))
    stored = wh.overwrite(pipeline.ASSERTION_FAILURES, failing.withColumn("evaluated_at", F.current_timestamp()))
    n = stored.count()
    wh.overwrite(
        pipeline.RUN_STATUS,
        spark.createDataFrame([("failed" if n else "passed", n)], "status string, failed_assertions bigint").withColumn(
            "recorded_at", F.current_timestamp()
        ),
    )
    return stored.select(*quality.REPORT_COLUMNS)


def dimension_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows breaking the four lifecycle rules, one row per rule broken."""
    raw = _raw(spark, data_dir)
    return quality.dimension_rule_violations(_relations(raw)[pipeline.DIM])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-unique key values that repeat in the built relations."""
    raw = _raw(spark, data_dir)
    return quality.duplicate_key_report(_relations(raw))


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types and statuses outside their allowed sets, in the stored tables."""
    raw = _raw(spark, data_dir)
    wh = _warehouse(spark, "accepted_values_violations")
    rel = pipeline.stored_relations(wh, raw, END_DATE)
    return quality.accepted_values_violations(rel[pipeline.HISTORY], rel[pipeline.DIM])


def orphan_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids used by closures, reopenings, transactions or the dimension without a creation row."""
    raw = _raw(spark, data_dir)
    return quality.orphan_account_references(raw.closed, raw.reopened, raw.transactions, _relations(raw)[pipeline.DIM], raw.created)


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot take part in the builds, written to a quarantine table.

    The passing rows of each table are stored unchanged as ``passed_<table>``
    for the builds downstream.
    """
    raw = _raw(spark, data_dir)
    return pipeline.store_quarantine(_warehouse(spark, "source_quarantine"), raw)


def creation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose creation rows disagree on owner, type or creation time."""
    raw = _raw(spark, data_dir)
    return quality.creation_conflicts(raw.created)


# -------------------------------------------------------------- monitoring


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marks the as-written refreshes filter on, over the full builds."""
    raw = _raw(spark, data_dir)
    rel = _relations(raw)
    return monitoring.high_water_marks(rel[pipeline.HISTORY], rel[pipeline.USER_TX], rel[pipeline.DIM])


def late_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle rows landed after 2020-07-01 at or before their type's mark."""
    return monitoring.late_lifecycle_events(_raw(spark, data_dir), CUTOFF)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows landed after 2020-07-01 for already-loaded account days."""
    return monitoring.late_transactions(_raw(spark, data_dir).transactions, CUTOFF)


def active_users_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed, estimated and final active users of the week before each run day since 2020-07-01."""
    return nowcast.active_users_nowcast(_raw(spark, data_dir), FIRST_NOWCAST_DAY, RUN_DAY)


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source and day of landing delay."""
    return monitoring.load_delay_profile(_raw(spark, data_dir))


def transactions_before_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction days before the account's earliest creation day."""
    raw = _raw(spark, data_dir)
    return monitoring.transactions_before_creation(raw.transactions, raw.created)


def status_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose status or openness differs between the two rule sets."""
    raw = _raw(spark, data_dir)
    return monitoring.status_rule_differences(_relations(raw)[pipeline.DIM], _dim_current(raw))


def user_totals_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the as-written user-total refresh loses against a full rebuild."""
    raw = _raw(spark, data_dir)
    stored = user_transactions_refresh_as_written(spark, data_dir)
    return monitoring.user_totals_drift(stored, _user_tx(raw))


# ----------------------------------------------------------------- reports


def account_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per account type and documented status."""
    return reports.account_status_summary(_dim_current(_raw(spark, data_dir)))


def user_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: accounts, open accounts, first creation, last update and lifetime transactions."""
    raw = _raw(spark, data_dir)
    return reports.user_account_summary(_dim_current(raw), _user_tx(raw))


def daily_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: total transactions and transacting users."""
    return reports.daily_transaction_totals(_user_tx(_raw(spark, data_dir)))


def lifecycle_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event type: distinct events and accounts."""
    return reports.lifecycle_events_daily(_unique(_raw(spark, data_dir)))


def activity_on_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dated after the final closure of closed accounts."""
    raw = _raw(spark, data_dir)
    return reports.activity_on_closed_accounts(_dim_current(raw), raw.transactions)


def user_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct account event paired with each owner of the account."""
    raw = _raw(spark, data_dir)
    return reports.user_event_log(_unique(raw), _hub(raw))
