"""How long users and accounts stay: retention by week and by cohort, and account survival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, date_spine
from ledgerflow.functions.rules import safe_ratio
from ledgerflow.operators.intervals import fill_days, running_totals
from ledgerflow.plans.metrics import active_user_ranges, two_state_changes


def activity_retention(user_tx: DataFrame, lo, hi, window_days: int = 7) -> DataFrame:
    """Users active in the window up to each date, and those of them active in the next window.

    Activity moved back by one window turns "active in the next window" into "active in
    this one", so both are day ranges per user and are counted in one pass.
    """
    later = user_tx.withColumn("transaction_date", F.date_sub("transaction_date", window_days))
    names = ["active_users_count", "_later", "retained_users_count"]
    changes = two_state_changes(active_user_ranges(user_tx, lo, hi, window_days), active_user_ranges(later, lo, hi, window_days), hi, names)
    counts = fill_days(date_spine(user_tx.sparkSession, lo, hi), running_totals(changes, hi, names), *names)
    return counts.select("date_key", "active_users_count", "retained_users_count", safe_ratio(
        F.col("retained_users_count"), F.col("active_users_count")).alias("retention_rate"))


def _months(day: F.Column, first: dt.date) -> F.Column:
    return (F.year(day) - first.year) * 12 + F.month(day) - first.month


def cohort_retention(transactions: DataFrame, created: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Users by the month of their first account, and how many transact in each month from then on.

    A user's active months are the bits of one number, so a hot account or user reaches each
    shuffle as one row per task.  The span may have up to 63 months.
    """
    lo, hi = as_date(lo), as_date(hi)
    span = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    if span > 63:
        raise ValueError("more than 63 months")
    month = _months(F.col("date"), lo)
    accounts = (
        transactions.where(F.col("account_id_hashed").isNotNull() & month.between(0, span - 1))
        .groupBy("account_id_hashed").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), month)).alias("months")))
    named = created.where(F.col("user_id_hashed").isNotNull())
    owned = named.where(F.col("account_id_hashed").isNotNull()).select("account_id_hashed", "user_id_hashed").distinct()
    activity = accounts.join(owned, "account_id_hashed").groupBy("user_id_hashed").agg(F.bit_or("months").alias("months"))
    users = named.groupBy("user_id_hashed").agg(F.min("created_ts").alias("first")).withColumn("cohort", _months(F.col("first"), lo))
    counts = users.where(F.col("cohort").between(0, span - 1)).join(activity, "user_id_hashed", "left").groupBy("cohort").agg(
        F.count("*").alias("cohort_users"),
        F.array(*[F.count_if(F.getbit(F.coalesce("months", F.lit(0).cast("long")), F.lit(m)) == 1) for m in range(span)]).alias("active"))
    rows = counts.select("*", F.posexplode("active").alias("month", "active_users")).where("month >= cohort")
    return rows.select(
        F.add_months(F.lit(lo.replace(day=1)), F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"))


def account_survival(unique_events: DataFrame, hub: DataFrame, end) -> DataFrame:
    """Product-limit estimate of how long accounts of each type stay open before their first closure.

    An account that is still open on the date ``end`` counts as at risk up to its age there.
    """
    end = F.lit(as_date(end))
    events = unique_events.where((F.to_date("event_timestamp") <= end) & F.col("event_type").isin("created", "closed"))
    start = F.min(F.when(F.col("event_type") == "created", F.col("event_timestamp"))).over(Window.partitionBy("account_id_hashed"))
    lifetimes = events.withColumn("start", start).where("start IS NOT NULL").groupBy("account_id_hashed", "start").agg(
        F.min(F.when((F.col("event_type") == "closed") & (F.col("event_timestamp") >= F.col("start")), F.col("event_timestamp"))).alias("closed"))
    days = F.date_diff(F.coalesce(F.to_date("closed"), end), F.to_date("start"))
    types = hub.select("account_id_hashed", "account_type").distinct()
    ages = lifetimes.join(types, "account_id_hashed").groupBy("account_type", days.alias("days_open")).agg(
        F.count("*").alias("accounts"), F.count("closed").alias("closures"))
    # One row for each type and lifetime in days from here on.
    by_type = Window.partitionBy("account_type")
    at_risk = ages.withColumn("at_risk", F.sum("accounts").over(by_type.orderBy(F.desc("days_open")))).where("closures > 0")
    survival = F.product(1 - F.col("closures") / F.col("at_risk")).over(by_type.orderBy("days_open"))
    return at_risk.select("account_type", "days_open", "at_risk", "closures", survival.alias("survival"))


ACTIVITY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT c.user_id_hashed AS u, t.date AS d FROM account_transactions t
    JOIN account_created c ON t.account_id_hashed = c.account_id_hashed WHERE c.user_id_hashed IS NOT NULL),
spine AS (SELECT CAST(x AS DATE) AS date_key FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-08-05', INTERVAL 1 DAY) t(x)),
week AS (SELECT DISTINCT date_key, u FROM spine JOIN active ON d BETWEEN date_key - 6 AND date_key),
next AS (SELECT DISTINCT date_key, u FROM spine JOIN active ON d BETWEEN date_key + 1 AND date_key + 7)
SELECT date_key, COUNT(w.u) AS active_users_count, COUNT(n.u) AS retained_users_count,
       COUNT(n.u) / NULLIF(COUNT(w.u), 0) AS retention_rate
FROM spine LEFT JOIN week w USING (date_key) LEFT JOIN next n ON n.date_key = spine.date_key AND n.u = w.u GROUP BY date_key
"""

COHORT_RETENTION_SQL = """
WITH users AS (
    SELECT user_id_hashed AS u, date_trunc('month', MIN(created_ts)) AS cohort FROM account_created
    WHERE user_id_hashed IS NOT NULL GROUP BY 1 HAVING MIN(created_ts) >= '2019-01-01' AND MIN(created_ts) < '2020-09-01'),
active AS (
    SELECT DISTINCT c.user_id_hashed AS u, date_trunc('month', t.date) AS m FROM account_transactions t
    JOIN account_created c ON t.account_id_hashed = c.account_id_hashed),
months AS (SELECT x AS m FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-08-01', INTERVAL 1 MONTH) t(x))
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, months.m) AS INTEGER) AS months_since,
       COUNT(*) AS cohort_users, COUNT(active.u) AS active_users, COUNT(active.u) / COUNT(*) AS retention_rate
FROM users JOIN months ON months.m >= cohort LEFT JOIN active ON active.u = users.u AND active.m = months.m GROUP BY 1, 2
"""
