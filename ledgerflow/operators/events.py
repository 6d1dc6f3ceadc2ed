"""Lifecycle event logs: tagging, union, keys and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import event_key
from ledgerflow.functions.lineage import HISTORY_PIPELINE, lineage_single, qualified
from ledgerflow.functions.rules import event_rank
from ledgerflow.sources.schemas import LIFECYCLE_LOGS

EVENT_COLUMNS = ["unique_event_id", "account_id_hashed", "event_type", "event_timestamp", "technical_metadata"]


def tag_events(log: DataFrame, ts_col: str, event_type: str) -> DataFrame:
    """(account_id_hashed, event_timestamp, event_type) from one lifecycle log."""
    return log.select(
        F.col("account_id_hashed"),
        F.col(ts_col).alias("event_timestamp"),
        F.lit(event_type).alias("event_type"),
    )


def keyed_events(
    logs: dict[str, DataFrame],
    namespace: str = "raw",
    load_ts: dt.datetime | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """All rows of the given lifecycle logs as keyed event rows (``UNION ALL``).

    ``logs`` maps a log name (``account_created`` ...) to its DataFrame.  Each
    branch is a plain projection, so the union needs no shuffle and filters
    placed on the result reach each branch's scan.  ``extra`` names further
    columns of the logs (such as ``loaded_ts``) to carry along.
    """
    branches = []
    for name, log in logs.items():
        ts_col, event_type = LIFECYCLE_LOGS[name]
        branches.append(
            log.select(
                event_key("account_id_hashed", F.lit(event_type), ts_col).alias("unique_event_id"),
                F.col("account_id_hashed"),
                F.lit(event_type).alias("event_type"),
                F.col(ts_col).alias("event_timestamp"),
                lineage_single(HISTORY_PIPELINE, qualified(namespace, name), load_ts).alias(
                    "technical_metadata"
                ),
                *[F.col(c) for c in extra],
            )
        )
    out = branches[0]
    for branch in branches[1:]:
        out = out.unionByName(branch)
    return out


def unique_events(history: DataFrame) -> DataFrame:
    """One row per distinct non-NULL ``unique_event_id``.

    Rows without an account or a time carry a NULL key and are dropped.  Rows
    that share a key agree on account, type and time, so keeping any one of
    them is exact.  The de-duplication aggregates partially before its
    shuffle, so repeated deliveries collapse map-side.
    """
    return history.where(
        F.col("account_id_hashed").isNotNull() & F.col("event_timestamp").isNotNull()
    ).dropDuplicates(["unique_event_id"])


def with_rank(events: DataFrame) -> DataFrame:
    """Add the tie-break rank of the event type (created < closed < reopened)."""
    return events.withColumn("event_rank", event_rank(F.col("event_type")))
