"""Declared schemas of the raw landing tables and of the built relations.

Every field is nullable: the landing feed is not cleaned, and the checks in
``plans.quality`` report NULLs instead of the reader rejecting them.
Timestamps are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNT_CREATED = _struct(
    ("account_id_hashed", ID),
    ("user_id_hashed", ID),
    ("account_type", T.StringType()),
    ("created_ts", TS),
    ("loaded_ts", TS),
)

ACCOUNT_CLOSED = _struct(
    ("account_id_hashed", ID),
    ("closed_ts", TS),
    ("loaded_ts", TS),
)

ACCOUNT_REOPENED = _struct(
    ("account_id_hashed", ID),
    ("reopened_ts", TS),
    ("loaded_ts", TS),
)

ACCOUNT_TRANSACTIONS = _struct(
    ("account_id_hashed", ID),
    ("date", T.DateType()),
    ("transactions_num", T.LongType()),
    ("loaded_ts", TS),
)

RAW_SCHEMAS = {
    "account_created": ACCOUNT_CREATED,
    "account_closed": ACCOUNT_CLOSED,
    "account_reopened": ACCOUNT_REOPENED,
    "account_transactions": ACCOUNT_TRANSACTIONS,
}

# The event time column of each lifecycle log and the event type it carries.
LIFECYCLE_LOGS = {
    "account_created": ("created_ts", "created"),
    "account_closed": ("closed_ts", "closed"),
    "account_reopened": ("reopened_ts", "reopened"),
}

# Built relations, in output column order.
ACCOUNT_HUB = _struct(
    ("account_id_hashed", ID),
    ("user_id_hashed", ID),
    ("account_type", T.StringType()),
    ("technical_metadata", T.StringType()),
)

EVENT_HISTORY = _struct(
    ("unique_event_id", T.StringType()),
    ("account_id_hashed", ID),
    ("event_type", T.StringType()),
    ("event_timestamp", TS),
    ("technical_metadata", T.StringType()),
)

USER_TRANSACTIONS = _struct(
    ("user_daily_transaction_id", T.StringType()),
    ("user_id_hashed", ID),
    ("transaction_date", T.DateType()),
    ("total_transactions", T.LongType()),
    ("technical_metadata", T.StringType()),
)

ACCOUNT_DIMENSION = _struct(
    ("account_id_hashed", ID),
    ("user_id_hashed", ID),
    ("account_type", T.StringType()),
    ("account_status", T.StringType()),
    ("is_open", T.BooleanType()),
    ("created_ts", TS),
    ("closed_ts", TS),
    ("reopened_ts", TS),
    ("latest_update_ts", TS),
    ("technical_metadata", T.StringType()),
)

ACTIVE_USERS = _struct(
    ("date_key", T.DateType()),
    ("active_users_count", T.LongType()),
    ("open_users_count", T.LongType()),
    ("7d_active_users", T.DoubleType()),
    ("technical_metadata", T.StringType()),
)

ACTIVE_USERS_DOCUMENTED = _struct(
    ("date_key", T.DateType()),
    ("active_users_count", T.LongType()),
    ("open_users_count", T.LongType()),
    ("active_open_users_count", T.LongType()),
    ("7d_active_users", T.DoubleType()),
    ("technical_metadata", T.StringType()),
)

EVENT_TYPES = ("created", "closed", "reopened")
ACCOUNT_STATUSES = ("open", "closed", "reopened")
