"""Every state that the account dimension has had, and the run days on which it held.

A run on day R knows the rows that were loaded before 00:00 of R.  An account's state can
therefore change only on the day after one of its rows was loaded, so each account needs one
running aggregate over those days and no copy of the dimension for every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rules import event_rank, status_of_event
from ledgerflow.plans.reconcile import latest_value
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.store import upsert_by_key

STATE = (
    "user_id_hashed", "account_type", "account_status", "is_open", "created_ts", "closed_ts", "reopened_ts", "latest_update_ts",
)


def _landed(raw: RawTables) -> DataFrame:
    """Rows of the three lifecycle logs with the first run day that knows them."""
    logs = (("created", raw.created), ("closed", raw.closed), ("reopened", raw.reopened))
    rows = None
    for kind, log in logs:
        owner = [F.col(name) if kind == "created" else F.lit(None).cast("string").alias(name) for name in ("user_id_hashed", "account_type")]
        part = log.select(
            "account_id_hashed", *owner, F.lit(kind).alias("event_type"), F.col(f"{kind}_ts").alias("event_timestamp"), "loaded_ts")
        rows = part if rows is None else rows.unionByName(part)
    known = rows.where("account_id_hashed IS NOT NULL AND loaded_ts IS NOT NULL")
    return known.withColumn("run_day", F.date_add(F.to_date("loaded_ts"), 1))


def _versions(landed: DataFrame) -> DataFrame:
    def latest(kind: str) -> F.Column:
        return F.max(F.when(F.col("event_type") == kind, F.col("event_timestamp")))

    event = F.struct("event_timestamp", event_rank(F.col("event_type")).alias("rank"), "event_type")
    days = landed.groupBy("account_id_hashed", "run_day").agg(
        latest_value("user_id_hashed").alias("owner"), latest_value("account_type").alias("type"),
        *[latest(kind).alias(f"{kind}_ts") for kind in ("created", "closed", "reopened")],
        F.max(F.when(F.col("event_timestamp").isNotNull(), event)).alias("event"))
    in_order = Window.partitionBy("account_id_hashed").orderBy("run_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        "account_id_hashed", "run_day", *[F.min(name).over(so_far).alias(name) for name in ("owner", "type")],
        *[F.max(name).over(so_far).alias(name) for name in ("created_ts", "closed_ts", "reopened_ts", "event")])
    status = status_of_event(F.col("event.event_type"))
    states = running.where("event IS NOT NULL").select(
        "account_id_hashed", "run_day", F.col("owner.value").alias("user_id_hashed"), F.col("type.value").alias("account_type"),
        status.alias("account_status"), (status != "closed").alias("is_open"), "created_ts", "closed_ts", "reopened_ts",
        F.col("event.event_timestamp").alias("latest_update_ts"))
    changed = states.withColumn("before", F.lag(F.struct(*STATE)).over(in_order)).where(~F.struct(*STATE).eqNullSafe(F.col("before")))
    return changed.select(
        "account_id_hashed", *STATE, F.col("run_day").alias("valid_from"), F.lead("run_day").over(in_order).alias("valid_to"))


def account_versions(raw: RawTables, through: dt.date | None = None) -> DataFrame:
    """One row per account and unbroken run of days with one state, as known on run day ``through``.

    ``valid_from`` is the first of these days and ``valid_to`` the first day after them, NULL while
    the state holds.  Owner and type follow the latest delivery that names them, status the latest event.
    """
    landed = _landed(raw)
    return _versions(landed if through is None else landed.where(F.col("run_day") <= F.lit(through)))


def extend_versions(stored: DataFrame, raw: RawTables, after: dt.date, through: dt.date | None = None) -> DataFrame:
    """``stored``, which is complete up to run day ``after``, with the versions of later days.

    Only accounts with new rows are worked out again.  Their current version ends where a new one
    begins; versions that had ended by ``after`` stay as they are.
    """
    landed = _landed(raw)
    if through is not None:
        landed = landed.where(F.col("run_day") <= F.lit(through))
    touched = landed.where(F.col("run_day") > F.lit(after)).select("account_id_hashed").distinct()
    later = _versions(landed.join(touched, "account_id_hashed", "left_semi")).where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(after)))
    return upsert_by_key(stored, later, ["account_id_hashed", "valid_from"], check_ambiguous=False)


ACCOUNT_VERSIONS_SQL = """
WITH landed AS (
    SELECT account_id_hashed, user_id_hashed, account_type, 'created' AS kind, 1 AS place, created_ts AS ts, loaded_ts FROM account_created
    UNION ALL SELECT account_id_hashed, NULL, NULL, 'closed', 2, closed_ts, loaded_ts FROM account_closed
    UNION ALL SELECT account_id_hashed, NULL, NULL, 'reopened', 3, reopened_ts, loaded_ts FROM account_reopened
), days AS (
    SELECT DISTINCT account_id_hashed, CAST(loaded_ts AS DATE) + 1 AS run_day FROM landed
), states AS (
    SELECT account_id_hashed, run_day,
           FIRST(user_id_hashed ORDER BY loaded_ts DESC, encode(user_id_hashed)) FILTER (user_id_hashed IS NOT NULL) AS user_id_hashed,
           FIRST(account_type ORDER BY loaded_ts DESC, encode(account_type)) FILTER (account_type IS NOT NULL) AS account_type,
           FIRST(CASE kind WHEN 'created' THEN 'open' ELSE kind END ORDER BY ts DESC, place DESC) FILTER (ts IS NOT NULL) AS account_status,
           MAX(ts) FILTER (kind = 'created') AS created_ts, MAX(ts) FILTER (kind = 'closed') AS closed_ts,
           MAX(ts) FILTER (kind = 'reopened') AS reopened_ts, MAX(ts) AS latest_update_ts
    FROM days JOIN landed USING (account_id_hashed) WHERE loaded_ts < run_day GROUP BY ALL
), compared AS (
    SELECT *, LAG(row(user_id_hashed, account_type, account_status, created_ts, closed_ts, reopened_ts)) OVER by_day AS before
    FROM states WHERE latest_update_ts IS NOT NULL WINDOW by_day AS (PARTITION BY account_id_hashed ORDER BY run_day)
)
SELECT account_id_hashed, user_id_hashed, account_type, account_status, account_status <> 'closed' AS is_open,
       created_ts, closed_ts, reopened_ts, latest_update_ts, run_day AS valid_from,
       LEAD(run_day) OVER (PARTITION BY account_id_hashed ORDER BY run_day) AS valid_to
FROM compared
WHERE before IS DISTINCT FROM row(user_id_hashed, account_type, account_status, created_ts, closed_ts, reopened_ts)
"""
