"""Analytical reports over the built relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_status_summary(dim_current: DataFrame) -> DataFrame:
    """(account_type, account_status, accounts): distinct accounts per group."""
    return dim_current.groupBy("account_type", "account_status").agg(
        F.count_distinct("account_id_hashed").alias("accounts")
    )


def user_account_summary(dim_current: DataFrame, user_tx: DataFrame) -> DataFrame:
    """Per user: accounts, open accounts, first creation, last update, lifetime transactions."""
    accounts = (
        dim_current.where(F.col("user_id_hashed").isNotNull())
        .groupBy("user_id_hashed")
        .agg(
            F.count_distinct("account_id_hashed").alias("accounts"),
            F.count_distinct(F.when(F.col("is_open"), F.col("account_id_hashed"))).alias("open_accounts"),
            F.min("created_ts").alias("first_created_ts"),
            F.max("latest_update_ts").alias("last_update_ts"),
        )
    )
    totals = (
        user_tx.where(F.col("user_id_hashed").isNotNull())
        .groupBy("user_id_hashed")
        .agg(F.sum("total_transactions").alias("total_transactions"))
    )
    return accounts.join(totals, "user_id_hashed", "left").select(
        "user_id_hashed", "accounts", "open_accounts", "first_created_ts", "last_update_ts", "total_transactions"
    )


def daily_transaction_totals(user_tx: DataFrame) -> DataFrame:
    """(transaction_date, total_transactions, transacting_users) per non-NULL day."""
    return (
        user_tx.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.count_distinct("user_id_hashed").alias("transacting_users"),
        )
    )


def lifecycle_events_daily(unique_events: DataFrame) -> DataFrame:
    """(event_date, event_type, events, accounts) over de-duplicated events."""
    return unique_events.groupBy(F.to_date("event_timestamp").alias("event_date"), "event_type").agg(
        F.count_distinct("unique_event_id").alias("events"),
        F.count_distinct("account_id_hashed").alias("accounts"),
    )


def activity_on_closed_accounts(dim_current: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transaction days after the final closure of accounts closed by their latest event.

    The feed is summed per (account, day) before the join, so the hot
    account reaches it as one row per day.
    """
    closed = (
        dim_current.where(F.col("account_status") == "closed")
        .select("account_id_hashed", F.to_date("closed_ts").alias("closed_date"))
        .distinct()
    )
    per_day = (
        transactions.where(F.col("account_id_hashed").isNotNull() & F.col("date").isNotNull())
        .groupBy("account_id_hashed", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("transactions_num").alias("transactions"))
    )
    return per_day.join(closed, "account_id_hashed", "inner").where(F.col("date") > F.col("closed_date")).select(
        "account_id_hashed", "date", "rows", "transactions"
    )


def user_event_log(unique_events: DataFrame, hub: DataFrame) -> DataFrame:
    """Every distinct event paired with each non-NULL owner of its account."""
    owners = hub.where(F.col("user_id_hashed").isNotNull()).select("account_id_hashed", "user_id_hashed").distinct()
    return unique_events.join(owners, "account_id_hashed", "inner").select(
        "user_id_hashed", "unique_event_id", "account_id_hashed", "event_type", "event_timestamp"
    )


# Reference SQL (DuckDB) over the views of ``plans.dimension.DIMENSION_CTES``.
ACCOUNT_STATUS_SUMMARY_SQL = """
SELECT account_type, account_status, CAST(COUNT(DISTINCT account_id_hashed) AS BIGINT) AS accounts
FROM dim_current GROUP BY 1, 2
"""

USER_ACCOUNT_SUMMARY_SQL = """
WITH t AS (
    SELECT user_id_hashed, CAST(SUM(total_transactions) AS BIGINT) AS total_transactions
    FROM user_tx GROUP BY 1
)
SELECT d.user_id_hashed,
       CAST(COUNT(DISTINCT d.account_id_hashed) AS BIGINT) AS accounts,
       CAST(COUNT(DISTINCT CASE WHEN d.is_open THEN d.account_id_hashed END) AS BIGINT) AS open_accounts,
       min(d.created_ts) AS first_created_ts,
       max(d.latest_update_ts) AS last_update_ts,
       any_value(t.total_transactions) AS total_transactions
FROM dim_current d LEFT JOIN t ON t.user_id_hashed = d.user_id_hashed
WHERE d.user_id_hashed IS NOT NULL
GROUP BY d.user_id_hashed
"""

DAILY_TRANSACTION_TOTALS_SQL = """
SELECT transaction_date, CAST(SUM(total_transactions) AS BIGINT) AS total_transactions,
       CAST(COUNT(DISTINCT user_id_hashed) AS BIGINT) AS transacting_users
FROM user_tx WHERE transaction_date IS NOT NULL GROUP BY 1
"""

LIFECYCLE_EVENTS_DAILY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type,
       CAST(COUNT(DISTINCT unique_event_id) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT account_id_hashed) AS BIGINT) AS accounts
FROM history_unique GROUP BY 1, 2
"""

ACTIVITY_ON_CLOSED_ACCOUNTS_SQL = """
WITH c AS (
    SELECT DISTINCT account_id_hashed, CAST(closed_ts AS DATE) AS closed_date
    FROM dim_current WHERE account_status = 'closed'
)
SELECT t.account_id_hashed, t.date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(t.transactions_num) AS BIGINT) AS transactions
FROM account_transactions t JOIN c ON t.account_id_hashed = c.account_id_hashed
WHERE t.date > c.closed_date
GROUP BY 1, 2
"""

USER_EVENT_LOG_SQL = """
SELECT DISTINCT h.user_id_hashed, e.unique_event_id, e.account_id_hashed, e.event_type, e.event_timestamp
FROM history_unique e JOIN (SELECT DISTINCT account_id_hashed, user_id_hashed FROM hub) h
  ON e.account_id_hashed = h.account_id_hashed
WHERE h.user_id_hashed IS NOT NULL
"""
