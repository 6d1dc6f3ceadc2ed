"""The current-state account dimension, as written and as documented.

Both variants aggregate events per account in one pass (a conditional
maximum per event type, partially aggregated before the shuffle) and then
left-join the hub on the account id, one output row per hub match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, ntz_literal
from ledgerflow.functions.lineage import HISTORY_PIPELINE, lineage_multi
from ledgerflow.functions.rules import account_status, event_rank, is_open, latest_update, status_of_event
from ledgerflow.operators.owners import packed_ids, unpacked_ids
from ledgerflow.plans.staging import STAGING_CTES

DIMENSION_SOURCES = ["stg_account_event_history", "stg_account_hub"]

DIMENSION_COLUMNS = [
    "account_id_hashed",
    "user_id_hashed",
    "account_type",
    "account_status",
    "is_open",
    "created_ts",
    "closed_ts",
    "reopened_ts",
    "latest_update_ts",
    "technical_metadata",
]


def _latest_of(event_type: str) -> F.Column:
    return F.max(F.when(F.col("event_type") == event_type, F.col("event_timestamp")))


def pivot_event_times(history: DataFrame) -> DataFrame:
    """(account, created_ts, closed_ts, reopened_ts): latest time of each type.

    All rows of an account form one group, a NULL id included.
    """
    return history.groupBy("account_id_hashed").agg(
        _latest_of("created").alias("created_ts"),
        _latest_of("closed").alias("closed_ts"),
        _latest_of("reopened").alias("reopened_ts"),
    )


def as_written_aggregates(history: DataFrame) -> DataFrame:
    """Per-account event times plus the as-written ``latest_update_ts``."""
    agg = pivot_event_times(history)
    return agg.withColumn(
        "latest_update_ts",
        latest_update(F.col("created_ts"), F.col("closed_ts"), F.col("reopened_ts")),
    )


def enrich_accounts(aggregates: DataFrame, hub: DataFrame) -> DataFrame:
    """Left-join account aggregates to the hub: one row per hub match."""
    return aggregates.join(
        hub.select("account_id_hashed", "user_id_hashed", "account_type"), "account_id_hashed", "left"
    )


def finish_as_written(enriched: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    closed, reopened = F.col("closed_ts"), F.col("reopened_ts")
    return enriched.select(
        "account_id_hashed",
        "user_id_hashed",
        "account_type",
        account_status(closed, reopened).alias("account_status"),
        is_open(closed, reopened).alias("is_open"),
        "created_ts",
        "closed_ts",
        "reopened_ts",
        "latest_update_ts",
        lineage_multi(HISTORY_PIPELINE, DIMENSION_SOURCES, load_ts).alias("technical_metadata"),
    )


def account_dimension(history: DataFrame, hub: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Dimension with the as-written rules.

    Status ignores event order (close, reopen, close reads ``reopened``), and
    ``latest_update_ts`` is NULL unless all three event types occurred.
    """
    return finish_as_written(enrich_accounts(as_written_aggregates(history), hub), load_ts)


def documented_aggregates(events: DataFrame) -> DataFrame:
    """Per-account latest times and the type of the latest event.

    ``events`` are de-duplicated events with non-NULL id and time.  The latest
    event is the maximum of (time, rank), so simultaneous events resolve as
    created < closed < reopened.
    """
    ranked = events.withColumn("_order", F.struct(F.col("event_timestamp"), event_rank(F.col("event_type"))))
    return ranked.groupBy("account_id_hashed").agg(
        _latest_of("created").alias("created_ts"),
        _latest_of("closed").alias("closed_ts"),
        _latest_of("reopened").alias("reopened_ts"),
        F.max("event_timestamp").alias("latest_update_ts"),
        F.max_by("event_type", "_order").alias("_latest_type"),
    )


def finish_documented(enriched: DataFrame, load_ts: dt.datetime | None = None, lineage: bool = True) -> DataFrame:
    status = status_of_event(F.col("_latest_type"))
    cols = [
        "account_id_hashed",
        "user_id_hashed",
        "account_type",
        status.alias("account_status"),
        (status != F.lit("closed")).alias("is_open"),
        "created_ts",
        "closed_ts",
        "reopened_ts",
        "latest_update_ts",
    ]
    if lineage:
        cols.append(lineage_multi(HISTORY_PIPELINE, DIMENSION_SOURCES, load_ts).alias("technical_metadata"))
    return enriched.select(*cols)


def account_dimension_current(unique_events: DataFrame, hub: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Dimension with the documented rules: status follows the latest event."""
    accounts = enrich_accounts(documented_aggregates(packed_ids(unique_events)), packed_ids(hub))
    return finish_documented(unpacked_ids(accounts), load_ts)


def account_dimension_as_of(unique_events: DataFrame, hub: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each account's documented state using only events at or before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    elif not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_date(as_of), dt.time())
    cut = unique_events.where(F.col("event_timestamp") <= ntz_literal(as_of))
    return finish_documented(enrich_accounts(documented_aggregates(cut), hub), lineage=False)


# Reference SQL (DuckDB) of the dimensions over the views ``history``
# (event_history), ``history_unique`` and ``hub``.  Lineage is left out.
ACCOUNT_DIMENSION_SQL = """
WITH agg AS (
    SELECT account_id_hashed,
           max(CASE WHEN event_type = 'created' THEN event_timestamp END) AS created_ts,
           max(CASE WHEN event_type = 'closed' THEN event_timestamp END) AS closed_ts,
           max(CASE WHEN event_type = 'reopened' THEN event_timestamp END) AS reopened_ts
    FROM history GROUP BY account_id_hashed
)
SELECT a.account_id_hashed, h.user_id_hashed, h.account_type,
       CASE WHEN reopened_ts IS NOT NULL THEN 'reopened'
            WHEN closed_ts IS NOT NULL THEN 'closed' ELSE 'open' END AS account_status,
       (closed_ts IS NULL OR reopened_ts IS NOT NULL) AS is_open,
       created_ts, closed_ts, reopened_ts,
       CASE WHEN created_ts IS NOT NULL AND closed_ts IS NOT NULL AND reopened_ts IS NOT NULL
            THEN greatest(created_ts, closed_ts, reopened_ts) END AS latest_update_ts
FROM agg a LEFT JOIN hub h ON a.account_id_hashed = h.account_id_hashed
"""

ACCOUNT_DIMENSION_CURRENT_SQL = """
WITH ranked AS (
    SELECT *, CASE event_type WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END AS rnk
    FROM history_unique
), agg AS (
    SELECT account_id_hashed,
           max(CASE WHEN event_type = 'created' THEN event_timestamp END) AS created_ts,
           max(CASE WHEN event_type = 'closed' THEN event_timestamp END) AS closed_ts,
           max(CASE WHEN event_type = 'reopened' THEN event_timestamp END) AS reopened_ts,
           max(event_timestamp) AS latest_update_ts,
           arg_max(event_type, (event_timestamp, rnk)) AS latest_type
    FROM ranked GROUP BY account_id_hashed
)
SELECT a.account_id_hashed, h.user_id_hashed, h.account_type,
       CASE latest_type WHEN 'created' THEN 'open' ELSE latest_type END AS account_status,
       latest_type <> 'closed' AS is_open,
       created_ts, closed_ts, reopened_ts, latest_update_ts
FROM agg a LEFT JOIN hub h ON a.account_id_hashed = h.account_id_hashed
"""

DIMENSION_CTES = f"""
{STAGING_CTES},
dim AS ({ACCOUNT_DIMENSION_SQL}),
dim_current AS ({ACCOUNT_DIMENSION_CURRENT_SQL})
"""

ACCOUNT_DIMENSION_AS_OF_SQL = f"""
WITH {DIMENSION_CTES.replace("FROM history_unique", "FROM history_unique WHERE event_timestamp <= TIMESTAMP '2020-01-01 00:00:00'")}
SELECT * FROM dim_current
"""
