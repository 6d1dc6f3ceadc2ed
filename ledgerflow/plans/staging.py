"""Staging relations: account hub, event history and user daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import event_key, user_day_key
from ledgerflow.functions.lineage import (
    HISTORY_PIPELINE,
    METRIC_PIPELINE,
    lineage_multi,
    lineage_single,
    qualified,
)
from ledgerflow.operators.events import EVENT_COLUMNS, keyed_events, tag_events
from ledgerflow.operators.owners import attach_owner_daily, packed_ids, unpacked_ids
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import LIFECYCLE_LOGS


def account_hub(created: DataFrame, namespace: str = "raw", load_ts: dt.datetime | None = None) -> DataFrame:
    """Distinct (account, user, type) triples of the creation log.

    NULLs compare equal for distinctness and text is compared exactly, so an
    account with conflicting creation rows appears once per distinct triple.
    Creation and load times are ignored.
    """
    return unpacked_ids(packed_hub(created)).withColumn(
        "technical_metadata",
        lineage_single(HISTORY_PIPELINE, qualified(namespace, "account_created"), load_ts),
    )


def packed_hub(created: DataFrame) -> DataFrame:
    """The triples of the hub with packed ids.

    They are dealt by account alone, so a join on the packed account needs no second shuffle.
    """
    triples = packed_ids(created.select("account_id_hashed", "user_id_hashed", "account_type"))
    return triples.repartition("account_id_hashed").distinct()


def event_history(raw: RawTables, namespace: str = "raw", load_ts: dt.datetime | None = None) -> DataFrame:
    """Every creation, closure and reopening as one keyed event row.

    Repeated deliveries and rows with a NULL id or time stay, exactly as the
    full build writes them; ``event_history_unique`` is the clean variant.
    """
    logs = {"account_created": raw.created, "account_closed": raw.closed, "account_reopened": raw.reopened}
    return keyed_events(logs, namespace, load_ts).select(*EVENT_COLUMNS)


def event_history_unique(raw: RawTables, namespace: str = "raw", load_ts: dt.datetime | None = None) -> DataFrame:
    """The event history with one row per distinct non-NULL event key.

    Account, type and time make up the key, so rows are compared by these, and key and
    lineage are added to the rows that remain.
    """
    events = None
    for name, log in (("account_created", raw.created), ("account_closed", raw.closed), ("account_reopened", raw.reopened)):
        part = tag_events(log, *LIFECYCLE_LOGS[name])
        events = part if events is None else events.unionByName(part)
    events = events.where(F.col("account_id_hashed").isNotNull() & F.col("event_timestamp").isNotNull())
    return keyed_history(unpacked_ids(packed_ids(events).distinct()), namespace, load_ts)


def keyed_history(events: DataFrame, namespace: str = "raw", load_ts: dt.datetime | None = None) -> DataFrame:
    """(account_id_hashed, event_type, event_timestamp) rows with their key and lineage."""
    lineage = F.coalesce(*[
        F.when(F.col("event_type") == event_type, lineage_single(HISTORY_PIPELINE, qualified(namespace, name), load_ts))
        for name, (_, event_type) in LIFECYCLE_LOGS.items()])
    return events.withColumns({
        "unique_event_id": event_key("account_id_hashed", "event_type", "event_timestamp"), "technical_metadata": lineage,
    }).select(*EVENT_COLUMNS)


USER_TRANSACTIONS_SOURCES = ("account_transactions", "account_created")


def user_daily_transactions(
    transactions: DataFrame,
    created: DataFrame,
    namespace: str = "raw",
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Total transactions per (user, day) over all transaction-creation pairs.

    Duplicate or conflicting creation rows multiply a day's total, as a row
    join would.  NULL users and NULL dates form groups of their own, and a
    group whose counts are all NULL totals NULL.
    """
    return finish_user_totals(attach_owner_daily(transactions, created), namespace, load_ts)


def finish_user_totals(totals: DataFrame, namespace: str = "raw", load_ts: dt.datetime | None = None) -> DataFrame:
    """(user_id_hashed, date, total_transactions) rows with their key and lineage."""
    return totals.select(
        user_day_key("user_id_hashed", "date").alias("user_daily_transaction_id"),
        "user_id_hashed",
        F.col("date").alias("transaction_date"),
        "total_transactions",
        user_totals_lineage(namespace, load_ts).alias("technical_metadata"),
    )


def user_totals_lineage(namespace: str = "raw", load_ts: dt.datetime | None = None) -> Column:
    return lineage_multi(METRIC_PIPELINE, [qualified(namespace, t) for t in USER_TRANSACTIONS_SOURCES], load_ts)


# Reference SQL (DuckDB) of the staging relations, over views named after the
# raw tables.  Lineage is left out: it carries the run time.
ACCOUNT_HUB_SQL = """
SELECT DISTINCT account_id_hashed, user_id_hashed, account_type
FROM account_created
"""

EVENT_TIMESTAMP_TEXT_SQL = """
strftime({ts}, '%Y-%m-%d %H:%M:%S')
|| CASE WHEN microsecond({ts}) % 1000000 = 0 THEN ''
        WHEN microsecond({ts}) % 1000 = 0
            THEN '.' || lpad(CAST((microsecond({ts}) % 1000000) // 1000 AS VARCHAR), 3, '0')
        ELSE '.' || lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0') END
|| '+00'
"""

EVENT_HISTORY_SQL = """
WITH events AS (
    SELECT account_id_hashed, 'created' AS event_type, created_ts AS event_timestamp FROM account_created
    UNION ALL
    SELECT account_id_hashed, 'closed', closed_ts FROM account_closed
    UNION ALL
    SELECT account_id_hashed, 'reopened', reopened_ts FROM account_reopened
)
SELECT account_id_hashed || '-' || event_type || '-' || ({ts_text}) AS unique_event_id,
       account_id_hashed, event_type, event_timestamp
FROM events
""".replace("{ts_text}", EVENT_TIMESTAMP_TEXT_SQL.replace("{ts}", "event_timestamp"))

EVENT_HISTORY_UNIQUE_SQL = f"""
SELECT DISTINCT * FROM ({EVENT_HISTORY_SQL}) h
WHERE account_id_hashed IS NOT NULL AND event_timestamp IS NOT NULL
"""

USER_DAILY_TRANSACTIONS_SQL = """
SELECT c.user_id_hashed || '-' || strftime(t.date, '%Y-%m-%d') AS user_daily_transaction_id,
       c.user_id_hashed,
       t.date AS transaction_date,
       CAST(SUM(t.transactions_num) AS BIGINT) AS total_transactions
FROM account_transactions t
JOIN account_created c ON t.account_id_hashed = c.account_id_hashed
GROUP BY c.user_id_hashed, t.date
"""

# Common table expressions of the staging relations, for composing the
# reference SQL of later relations.
STAGING_CTES = f"""
hub AS ({ACCOUNT_HUB_SQL}),
history AS ({EVENT_HISTORY_SQL}),
history_unique AS ({EVENT_HISTORY_UNIQUE_SQL}),
user_tx AS ({USER_DAILY_TRANSACTIONS_SQL})
"""


def spine_sql(lo, hi) -> str:
    """DuckDB date spine from ``lo`` through ``hi``."""
    return (
        "SELECT CAST(x AS DATE) AS date_key FROM "
        f"generate_series(TIMESTAMP '{lo}', TIMESTAMP '{hi}', INTERVAL 1 DAY) t(x)"
    )
