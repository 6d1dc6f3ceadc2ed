"""Lifecycle status rules and small arithmetic helpers.

Two rule sets exist side by side:

- *as written*: status looks only at which event types an account ever had
  (``account_status``, ``is_open``), and the last update time is NULL unless
  all three types occurred (``latest_update``);
- *documented*: status follows the account's latest event, ranked
  created < closed < reopened on equal times (``event_rank``,
  ``status_of_event``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-break rank of event types that share a timestamp.
EVENT_RANK = {"created": 0, "closed": 1, "reopened": 2}

# Documented status named by each event type.
STATUS_OF_EVENT = {"created": "open", "closed": "closed", "reopened": "reopened"}

OPENING_TYPES = ("created", "reopened")


def account_status(closed_ts: Column, reopened_ts: Column) -> Column:
    """As written: reopened if ever reopened, else closed if ever closed, else open."""
    return (
        F.when(reopened_ts.isNotNull(), F.lit("reopened"))
        .when(closed_ts.isNotNull(), F.lit("closed"))
        .otherwise(F.lit("open"))
    )


def is_open(closed_ts: Column, reopened_ts: Column) -> Column:
    """As written: never closed, or ever reopened."""
    return closed_ts.isNull() | reopened_ts.isNotNull()


def latest_update(*timestamps: Column) -> Column:
    """Greatest of the arguments, NULL when any of them is NULL."""
    all_set = timestamps[0].isNotNull()
    for ts in timestamps[1:]:
        all_set = all_set & ts.isNotNull()
    return F.when(all_set, F.greatest(*timestamps))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def event_rank(event_type: Column) -> Column:
    expr = F.when(event_type == "created", F.lit(EVENT_RANK["created"]))
    for name in ("closed", "reopened"):
        expr = expr.when(event_type == name, F.lit(EVENT_RANK[name]))
    return expr


def status_of_event(event_type: Column) -> Column:
    expr = F.when(event_type == "created", F.lit(STATUS_OF_EVENT["created"]))
    for name in ("closed", "reopened"):
        expr = expr.when(event_type == name, F.lit(STATUS_OF_EVENT[name]))
    return expr


def is_opening(event_type: Column) -> Column:
    return event_type.isin(*OPENING_TYPES)
