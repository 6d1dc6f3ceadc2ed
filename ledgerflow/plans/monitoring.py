"""Load monitoring: high-water marks, late rows and load delays.

These reports explain what the incremental refreshes see.  The as-written
refreshes filter on stored high-water marks, so rows that land late are lost;
the reports below find those rows before or after the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import midnight
from ledgerflow.operators.skew import salted_join
from ledgerflow.plans.quality import DIM, HISTORY, USER_TX
from ledgerflow.sources.readers import RawTables, _ts
from ledgerflow.sources.schemas import EVENT_TYPES, LIFECYCLE_LOGS


def _event_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in EVENT_TYPES], "mark_key string")


def high_water_marks(history: DataFrame, user_tx: DataFrame, dim: DataFrame) -> DataFrame:
    """(relation, mark_key, mark) as the incremental refreshes read them.

    Per event type the latest event time; per user (the NULL user included)
    00:00 of the latest transaction date; and the dimension's table-wide
    latest update time.
    """
    spark = history.sparkSession
    per_type = history.groupBy(F.col("event_type").alias("mark_key")).agg(F.max("event_timestamp").alias("mark"))
    types = _event_types(spark).join(per_type, "mark_key", "left").select(
        F.lit(HISTORY).alias("relation"), "mark_key", "mark"
    )
    users = user_tx.groupBy(F.col("user_id_hashed").alias("mark_key")).agg(
        midnight(F.max("transaction_date")).alias("mark")
    ).select(F.lit(USER_TX).alias("relation"), "mark_key", "mark")
    table = dim.agg(F.max("latest_update_ts").alias("mark")).select(
        F.lit(DIM).alias("relation"), F.lit(None).cast("string").alias("mark_key"), "mark"
    )
    return types.unionByName(users).unionByName(table)


def late_lifecycle_events(raw: RawTables, cutoff: dt.datetime | str) -> DataFrame:
    """Rows landed at or after ``cutoff`` at or before their type's stored mark.

    The mark of a type is the latest event time among rows loaded before the
    cutoff.  The marks table has at most one row per event type, a proven
    bound, so it is broadcast into an equi-join on the type.
    """
    cut = _ts(cutoff)
    events = None
    for name, df in (("account_created", raw.created), ("account_closed", raw.closed), ("account_reopened", raw.reopened)):
        ts_col, event_type = LIFECYCLE_LOGS[name]
        part = df.select(
            F.lit(event_type).alias("event_type"), "account_id_hashed", F.col(ts_col).alias("event_time"), "loaded_ts"
        )
        events = part if events is None else events.unionByName(part)
    marks = events.where(F.col("loaded_ts") < cut).groupBy("event_type").agg(F.max("event_time").alias("_mark"))
    late = events.where((F.col("loaded_ts") >= cut) & F.col("event_time").isNotNull())
    return (
        late.join(F.broadcast(marks), "event_type", "inner")
        .where(F.col("event_time") <= F.col("_mark"))
        .select("event_type", "account_id_hashed", "event_time", "loaded_ts")
    )


def late_transactions(transactions: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Rows landed at or after ``cutoff`` for days at or before the account's last loaded day."""
    cut = _ts(cutoff)
    last = (
        transactions.where((F.col("loaded_ts") < cut) & F.col("account_id_hashed").isNotNull() & F.col("date").isNotNull())
        .groupBy("account_id_hashed")
        .agg(F.max("date").alias("last_date"))
    )
    late = transactions.where(
        (F.col("loaded_ts") >= cut) & F.col("account_id_hashed").isNotNull() & F.col("date").isNotNull()
    )
    return salted_join(late, last, "account_id_hashed").where(F.col("date") <= F.col("last_date")).select(
        "account_id_hashed",
        "date",
        "transactions_num",
        "loaded_ts",
        F.datediff(F.to_date("loaded_ts"), F.col("date")).cast("int").alias("days_late"),
    )


def load_delay_profile(raw: RawTables) -> DataFrame:
    """(source, delay_days, rows): calendar days from event date to landing date."""
    out = None
    for name, df in raw.by_name().items():
        event_date = F.col("date") if name == "account_transactions" else F.to_date(F.col(LIFECYCLE_LOGS[name][0]))
        part = (
            df.select(event_date.alias("_d"), "loaded_ts")
            .where(F.col("_d").isNotNull())
            .groupBy(F.datediff(F.to_date("loaded_ts"), F.col("_d")).cast("int").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source"), "delay_days", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def transactions_before_creation(transactions: DataFrame, created: DataFrame) -> DataFrame:
    """(account, date, created_date, rows): transaction days before the earliest creation day."""
    first = (
        created.where(F.col("account_id_hashed").isNotNull() & F.col("created_ts").isNotNull())
        .groupBy("account_id_hashed")
        .agg(F.to_date(F.min("created_ts")).alias("created_date"))
    )
    per_day = (
        transactions.where(F.col("account_id_hashed").isNotNull() & F.col("date").isNotNull())
        .groupBy("account_id_hashed", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_day.join(first, "account_id_hashed", "inner").where(F.col("date") < F.col("created_date")).select(
        "account_id_hashed", "date", "created_date", "rows"
    )


def status_rule_differences(dim_written: DataFrame, dim_documented: DataFrame) -> DataFrame:
    """Accounts whose status or openness differs between the two rule sets."""
    w = dim_written.where(F.col("account_id_hashed").isNotNull()).select(
        "account_id_hashed", F.col("account_status").alias("written_status"), F.col("is_open").alias("written_is_open")
    ).distinct()
    d = dim_documented.where(F.col("account_id_hashed").isNotNull()).select(
        "account_id_hashed",
        F.col("account_status").alias("documented_status"),
        F.col("is_open").alias("documented_is_open"),
    ).distinct()
    return (
        w.join(d, "account_id_hashed", "inner")
        .where(
            ~F.col("written_status").eqNullSafe(F.col("documented_status"))
            | ~F.col("written_is_open").eqNullSafe(F.col("documented_is_open"))
        )
        .select("account_id_hashed", "written_status", "documented_status", "written_is_open", "documented_is_open")
    )


def user_totals_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys (user, date; NULL equals NULL) whose totals differ between two tables.

    Each side is first summed per key, so repeated keys on a side add up.
    A side without the key, or with a NULL total, reports NULL.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        totals = [F.when(F.lit(name == other), F.col("total_transactions")).alias(other) for other in names]
        return df.select("user_id_hashed", "transaction_date", F.lit(names.index(name)).alias("_side"), *totals)

    names = ("stored_total", "rebuilt_total")
    # One grouping of both sides: a join would shuffle each of them again.
    both = side(stored, names[0]).unionByName(side(rebuilt, names[1])).groupBy("user_id_hashed", "transaction_date").agg(
        *[F.sum(name).alias(name) for name in names], (F.min("_side") != F.max("_side")).alias("_on_both")
    )
    return both.where(~F.col("_on_both") | ~F.col("stored_total").eqNullSafe(F.col("rebuilt_total"))).drop("_on_both")


# Reference SQL (DuckDB) over views named after the raw tables.
LOAD_DELAY_PROFILE_SQL = """
WITH d AS (
    SELECT 'account_created' AS source, CAST(created_ts AS DATE) AS ev, loaded_ts FROM account_created
    UNION ALL SELECT 'account_closed', CAST(closed_ts AS DATE), loaded_ts FROM account_closed
    UNION ALL SELECT 'account_reopened', CAST(reopened_ts AS DATE), loaded_ts FROM account_reopened
    UNION ALL SELECT 'account_transactions', date, loaded_ts FROM account_transactions
)
SELECT source, CAST(CAST(loaded_ts AS DATE) - ev AS INTEGER) AS delay_days, CAST(COUNT(*) AS BIGINT) AS rows
FROM d WHERE ev IS NOT NULL GROUP BY 1, 2
"""

LATE_TRANSACTIONS_SQL = """
WITH last AS (
    SELECT account_id_hashed, max(date) AS last_date FROM account_transactions
    WHERE loaded_ts < TIMESTAMP '2020-07-01 00:00:00' AND account_id_hashed IS NOT NULL AND date IS NOT NULL
    GROUP BY 1
)
SELECT t.account_id_hashed, t.date, t.transactions_num, t.loaded_ts,
       CAST(CAST(t.loaded_ts AS DATE) - t.date AS INTEGER) AS days_late
FROM account_transactions t JOIN last l ON t.account_id_hashed = l.account_id_hashed
WHERE t.loaded_ts >= TIMESTAMP '2020-07-01 00:00:00' AND t.date IS NOT NULL AND t.date <= l.last_date
"""

LATE_LIFECYCLE_EVENTS_SQL = """
WITH ev AS (
    SELECT 'created' AS event_type, account_id_hashed, created_ts AS event_time, loaded_ts FROM account_created
    UNION ALL SELECT 'closed', account_id_hashed, closed_ts, loaded_ts FROM account_closed
    UNION ALL SELECT 'reopened', account_id_hashed, reopened_ts, loaded_ts FROM account_reopened
), marks AS (
    SELECT event_type, max(event_time) AS mark FROM ev
    WHERE loaded_ts < TIMESTAMP '2020-07-01 00:00:00' GROUP BY 1
)
SELECT e.event_type, e.account_id_hashed, e.event_time, e.loaded_ts
FROM ev e JOIN marks m ON e.event_type = m.event_type
WHERE e.loaded_ts >= TIMESTAMP '2020-07-01 00:00:00' AND e.event_time <= m.mark
"""

TRANSACTIONS_BEFORE_CREATION_SQL = """
WITH first AS (
    SELECT account_id_hashed, CAST(min(created_ts) AS DATE) AS created_date FROM account_created
    WHERE created_ts IS NOT NULL GROUP BY 1
)
SELECT t.account_id_hashed, t.date, f.created_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM account_transactions t JOIN first f ON t.account_id_hashed = f.account_id_hashed
WHERE t.date < f.created_date
GROUP BY 1, 2, 3
"""

# Reference SQL over the views of ``plans.dimension.DIMENSION_CTES``.
STATUS_RULE_DIFFERENCES_SQL = """
WITH w AS (SELECT DISTINCT account_id_hashed, account_status AS written_status, is_open AS written_is_open
           FROM dim WHERE account_id_hashed IS NOT NULL),
d AS (SELECT DISTINCT account_id_hashed, account_status AS documented_status, is_open AS documented_is_open
      FROM dim_current)
SELECT w.account_id_hashed, written_status, documented_status, written_is_open, documented_is_open
FROM w JOIN d ON w.account_id_hashed = d.account_id_hashed
WHERE written_status IS DISTINCT FROM documented_status OR written_is_open IS DISTINCT FROM documented_is_open
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'stg_account_event_history' AS relation, t.event_type AS mark_key,
       (SELECT max(event_timestamp) FROM history h WHERE h.event_type = t.event_type) AS mark
FROM (VALUES ('created'), ('closed'), ('reopened')) t(event_type)
UNION ALL
SELECT 'stg_user_transactions', user_id_hashed, CAST(max(transaction_date) AS TIMESTAMP) FROM user_tx GROUP BY user_id_hashed
UNION ALL
SELECT 'dim_account', CAST(NULL AS VARCHAR), max(latest_update_ts) FROM dim
"""


def feed_balance(transactions: DataFrame, created: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Per date, the transactions that landed beside those that ``user_totals`` reports.

    The totals leave out accounts without a creation row and count an account once for each of its
    creation rows.  ``feed - unowned + repeated = reported`` holds wherever the totals are up to date,
    so a date that breaks it needs a rebuild.  Accounts meet their creation rows as one sum per date.
    """
    def total(amount: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)

    sums = transactions.groupBy("account_id_hashed", "date").agg(F.sum("transactions_num").alias("landed"))
    creations = created.where("account_id_hashed IS NOT NULL").groupBy("account_id_hashed").agg(F.count("*").alias("creations"))
    amount, nothing = F.col("landed"), F.lit(0).cast("long")
    feed = sums.join(creations, "account_id_hashed", "left").select(
        F.col("date").alias("transaction_date"), amount.alias("feed"), F.when(F.col("creations").isNull(), amount).alias("unowned"),
        (amount * (F.col("creations") - 1)).alias("repeated"), nothing.alias("reported"), nothing.alias("nameless"))
    reported = F.col("total_transactions")
    totals = user_totals.select(
        "transaction_date", *[nothing.alias(name) for name in ("feed", "unowned", "repeated")],
        reported.alias("reported"), F.when(F.col("user_id_hashed").isNull(), reported).alias("nameless"))
    return feed.unionByName(totals).groupBy("transaction_date").agg(
        *[total(F.col(name), f"{name}_transactions") for name in ("feed", "unowned", "repeated", "reported", "nameless")])


FEED_BALANCE_SQL = """
WITH creations AS (
    SELECT account_id_hashed, COUNT(*) AS k, COUNT(*) FILTER (user_id_hashed IS NULL) AS nameless FROM account_created GROUP BY 1
)
SELECT t.date AS transaction_date,
       CAST(COALESCE(SUM(transactions_num), 0) AS BIGINT) AS feed_transactions,
       CAST(COALESCE(SUM(transactions_num) FILTER (k IS NULL), 0) AS BIGINT) AS unowned_transactions,
       CAST(COALESCE(SUM(transactions_num * (k - 1)), 0) AS BIGINT) AS repeated_transactions,
       CAST(COALESCE(SUM(transactions_num * k), 0) AS BIGINT) AS reported_transactions,
       CAST(COALESCE(SUM(transactions_num * nameless), 0) AS BIGINT) AS nameless_transactions
FROM account_transactions t LEFT JOIN creations USING (account_id_hashed) GROUP BY t.date
"""
