"""Daily user metrics: trailing active users, open users and their ratio.

Two definitions live side by side.

*As written* (``active_users_7d``): a user counts as open on d once any of
their accounts has a creation or reopening at or before m(d) = 00:00 of d,
unless any of their accounts has a closure strictly before m(d); a closure
is permanent.  A date has a row only if some user is open, or nothing has
opened yet, or an opening belongs to an account without a user.

*Documented* (``active_users_7d_documented``): a user counts as open on d
when at least one of their accounts is open at m(d) by its ordered events,
so reopenings and several accounts are honoured; every date has a row.

Both compute active and open counts separately as per-user day ranges and
running totals (``operators.intervals``), so no spine-by-activity cross
product and no per-date distinct over a theta join ever forms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, ceil_day, date_spine, floor_day
from ledgerflow.functions.lineage import METRIC_PIPELINE, lineage_multi
from ledgerflow.functions.rules import is_opening, safe_ratio
from ledgerflow.operators.intervals import (
    activity_day_ranges,
    count_by_day,
    fill_days,
    merge_intervals,
    open_day_ranges,
    open_intervals,
    range_edges,
    running_totals,
)
from ledgerflow.operators.owners import account_day_sums, owners, packed_ids

METRIC_SOURCES = ["dim_account", "stg_user_transactions", "stg_account_event_history"]

DEFAULT_END_DATE = dt.date(2020, 8, 12)
# Buckets for the two-level merge of a user's account intervals.
USER_MERGE_BUCKETS = 16
SPAN_START = dt.date(2019, 1, 1)
SPAN_END = dt.date(2020, 8, 12)


def trailing_dates(end_date: dt.date | str, n: int = 7) -> tuple[dt.date, dt.date]:
    end = as_date(end_date)
    return end - dt.timedelta(days=n - 1), end


# ---------------------------------------------------------------- activity


def active_users_by_day(
    user_tx: DataFrame, lo: dt.date | str, hi: dt.date | str, window_days: int = 7
) -> DataFrame:
    """(date_key, active_users_count) for every day in [lo, hi], 0 included.

    A user is active on d with a user-day row dated d-window+1 .. d, whatever
    its total.  NULL users are never counted.
    """
    spark = user_tx.sparkSession
    ranges = activity_day_ranges(user_tx, ["user_id_hashed"], "transaction_date", window_days, lo, hi)
    counts = count_by_day(ranges, lo, hi, name="active_users_count")
    return fill_days(date_spine(spark, lo, hi), counts, "active_users_count")


def active_user_ranges(user_tx: DataFrame, lo, hi, window_days: int = 7) -> DataFrame:
    return activity_day_ranges(user_tx, ["user_id_hashed"], "transaction_date", window_days, lo, hi)


def active_users_by_account_type(
    transactions: DataFrame,
    created: DataFrame,
    end_date: dt.date | str = DEFAULT_END_DATE,
    n_dates: int = 7,
    window_days: int = 7,
) -> DataFrame:
    """(date_key, account_type, active_users_count) with a count above 0.

    Each transaction pairs with every creation row of its account and takes
    that row's user and type; a user active on two types counts under both.
    """
    lo, hi = trailing_dates(end_date, n_dates)
    first = lo - dt.timedelta(days=window_days - 1)
    days = account_day_sums(
        transactions.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(hi)))
    ).select("account_id_hashed", "date")
    typed = days.join(owners(created, "account_type"), "account_id_hashed", "inner").select(
        "user_id_hashed", "account_type", "date"
    )
    ranges = activity_day_ranges(typed, ["user_id_hashed", "account_type"], "date", window_days, lo, hi)
    counts = count_by_day(ranges, lo, hi, group_cols=("account_type",), name="active_users_count")
    return counts.select("date_key", "account_type", "active_users_count")


# ------------------------------------------------------ open users, as written


def user_events(history: DataFrame, dim: DataFrame) -> DataFrame:
    """(user_id_hashed, event_type, event_timestamp): events with every owner.

    Each event takes the user of every dimension row of its account; accounts
    without a hub row contribute a NULL user.  NULL account ids never match.
    """
    owners_of = dim.select("account_id_hashed", "user_id_hashed").where(F.col("account_id_hashed").isNotNull())
    return history.where(F.col("account_id_hashed").isNotNull() & F.col("event_timestamp").isNotNull()).join(
        owners_of, "account_id_hashed", "inner"
    ).select("user_id_hashed", "event_type", "event_timestamp")


def _clip_start(day: F.Column, lo: dt.date) -> F.Column:
    """``max(day, lo)``, but NULL stays NULL (``greatest`` would skip it)."""
    return F.when(day.isNotNull(), F.greatest(day, F.lit(lo)))


def open_users_as_written(events_with_users: DataFrame, lo, hi) -> DataFrame:
    """(date_key, open_users_count, any_opening, null_user_opening) for [lo, hi].

    A user enters on the first day whose midnight follows their first
    opening, and leaves for good the day after their first closure.  The two
    flags say whether any opening, or an opening of an account without a
    user, lies at or before the day's midnight; they drive the row rule.
    """
    spark = events_with_users.sparkSession
    lo_d, hi_d = as_date(lo), as_date(hi)
    opening = is_opening(F.col("event_type"))
    # One aggregate per user; the NULL user is a group of its own.
    per_user = events_with_users.groupBy("user_id_hashed").agg(
        F.min(F.when(opening, F.col("event_timestamp"))).alias("first_open"),
        F.min(F.when(F.col("event_type") == "closed", F.col("event_timestamp"))).alias("first_close"),
    )
    start = _clip_start(ceil_day(F.col("first_open")), lo_d)
    # A closure strictly before m(d) removes the user from day floor(close)+1
    # on, so the last open day is floor(close) itself.
    last_open = F.least(F.coalesce(floor_day(F.col("first_close")), F.lit(hi_d)), F.lit(hi_d))
    known = F.col("user_id_hashed").isNotNull()

    def kind(name: str, end: F.Column, when: F.Column) -> F.Column:
        return F.when(when, F.struct(F.lit(name).alias("kind"), start.alias("start_day"), end.alias("end_day")))

    ranges = (
        per_user.select(
            F.explode(
                F.array(
                    kind("open", last_open, known),
                    kind("any_opening", F.lit(hi_d), F.lit(True)),
                    kind("null_user_opening", F.lit(hi_d), ~known),
                )
            ).alias("r")
        )
        .where(F.col("r").isNotNull())
        .select("r.*")
        .where(F.col("start_day") <= F.col("end_day"))
    )
    counts = count_by_day(ranges, lo_d, hi_d, group_cols=("kind",), name="n")
    per_day = counts.groupBy("date_key").agg(
        F.sum(F.when(F.col("kind") == "open", F.col("n"))).alias("open_users_count"),
        F.max(F.col("kind") == "any_opening").alias("any_opening"),
        F.max(F.col("kind") == "null_user_opening").alias("null_user_opening"),
    )
    spine = date_spine(spark, lo_d, hi_d)
    return spine.join(per_day, "date_key", "left").select(
        "date_key",
        F.coalesce(F.col("open_users_count"), F.lit(0)).cast("long").alias("open_users_count"),
        F.coalesce(F.col("any_opening"), F.lit(False)).alias("any_opening"),
        F.coalesce(F.col("null_user_opening"), F.lit(False)).alias("null_user_opening"),
    )


def active_users_as_written(
    user_tx: DataFrame,
    dim: DataFrame,
    history: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    window_days: int = 7,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """The as-written metric for every day in [lo, hi] that has a row."""
    active = active_users_by_day(user_tx, lo, hi, window_days)
    opened = open_users_as_written(user_events(history, dim), lo, hi)
    has_row = (F.col("open_users_count") > 0) | ~F.col("any_opening") | F.col("null_user_opening")
    return (
        active.join(opened, "date_key", "inner")
        .where(has_row)
        .select(
            "date_key",
            "active_users_count",
            "open_users_count",
            safe_ratio(F.col("active_users_count"), F.col("open_users_count")).alias("7d_active_users"),
            lineage_multi(METRIC_PIPELINE, METRIC_SOURCES, load_ts).alias("technical_metadata"),
        )
    )


def active_users_7d(
    user_tx: DataFrame,
    dim: DataFrame,
    history: DataFrame,
    end_date: dt.date | str = DEFAULT_END_DATE,
    n_dates: int = 7,
    window_days: int = 7,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Active users, open users and their ratio for the dates ending on ``end_date``."""
    lo, hi = trailing_dates(end_date, n_dates)
    return active_users_as_written(user_tx, dim, history, lo, hi, window_days, load_ts)


# ------------------------------------------------------ open users, documented


def account_open_intervals(unique_events: DataFrame) -> DataFrame:
    """(account_id_hashed, open_from, open_until) per account."""
    return open_intervals(unique_events)


def user_open_intervals(account_intervals: DataFrame, hub: DataFrame) -> DataFrame:
    """Maximal periods in which at least one account of the user was open."""
    # Dealt by account alone, the pairs need no second shuffle to meet the account's intervals.
    pairs = hub.where(F.col("user_id_hashed").isNotNull() & F.col("account_id_hashed").isNotNull()).select(
        "account_id_hashed", "user_id_hashed"
    ).repartition("account_id_hashed").distinct()
    per_user = account_intervals.join(pairs, "account_id_hashed", "inner").select(
        "user_id_hashed", "open_from", "open_until"
    )
    # One user may own a large share of all accounts: pre-merge in salted
    # buckets so that no single task sorts all of that user's intervals.
    return merge_intervals(per_user, ["user_id_hashed"], salt_buckets=USER_MERGE_BUCKETS)


def open_user_ranges(unique_events: DataFrame, hub: DataFrame, lo, hi) -> DataFrame:
    """Disjoint day ranges in [lo, hi] on which each user has an open account."""
    merged = user_open_intervals(account_open_intervals(unique_events), hub)
    return open_day_ranges(merged, ["user_id_hashed"], lo, hi)


def open_users_documented(unique_events: DataFrame, hub: DataFrame, lo, hi) -> DataFrame:
    """(date_key, open_users_count) for every day in [lo, hi], 0 included."""
    spark = unique_events.sparkSession
    counts = count_by_day(open_user_ranges(unique_events, hub, lo, hi), lo, hi, name="open_users_count")
    return fill_days(date_spine(spark, lo, hi), counts, "open_users_count")


def open_accounts_by_day(unique_events: DataFrame, hub: DataFrame, lo, hi) -> DataFrame:
    """(date_key, is_total, account_type, open_accounts_count).

    One total row per day (0 included), plus one row per (day, type) with a
    count above 0.  An account with several hub types counts under each.
    """
    spark = unique_events.sparkSession
    merged = merge_intervals(account_open_intervals(unique_events), ["account_id_hashed"])
    ranges = open_day_ranges(merged, ["account_id_hashed"], lo, hi)
    total = fill_days(
        date_spine(spark, lo, hi), count_by_day(ranges, lo, hi, name="open_accounts_count"), "open_accounts_count"
    ).select("date_key", F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("account_type"), "open_accounts_count")
    types = hub.where(F.col("account_id_hashed").isNotNull()).select("account_id_hashed", "account_type").distinct()
    typed = ranges.join(types, "account_id_hashed", "inner")
    by_type = count_by_day(typed, lo, hi, group_cols=("account_type",), name="open_accounts_count").select(
        "date_key", F.lit(False).alias("is_total"), "account_type", "open_accounts_count"
    )
    return total.unionByName(by_type)


def two_state_changes(first: DataFrame, second: DataFrame, hi, names: list[str]) -> DataFrame:
    """Daily changes of how many users are in the first state, in the second, and in both.

    Both inputs hold disjoint day ranges per user.  Their edges are each user's change
    days; a running sum per user gives both states, and the change of "both" follows from
    consecutive states.
    """
    user = ["user_id_hashed"]
    edges = range_edges(first, user, hi, {"da": 1, "do": 0}).unionByName(range_edges(second, user, hi, {"da": 0, "do": 1}))
    per_user = edges.groupBy("user_id_hashed", "day").agg(F.sum("da").alias("da"), F.sum("do").alias("do"))
    order = Window.partitionBy("user_id_hashed").orderBy("day")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    both = ((F.sum("da").over(upto) > 0) & (F.sum("do").over(upto) > 0)).cast("int")
    with_both = per_user.withColumn("_both", both).withColumn(
        "db", F.col("_both") - F.coalesce(F.lag("_both").over(order), F.lit(0))
    )
    return with_both.groupBy("day").agg(*[F.sum(change).alias(name) for change, name in zip(("da", "do", "db"), names)])


def active_users_documented(
    user_tx: DataFrame,
    unique_events: DataFrame,
    hub: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    window_days: int = 7,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """The documented metric for every day in [lo, hi].

    ``active_open_users_count`` counts users both active and open on the day.
    All three counts come from one pass over the changes of each user's states
    (:func:`two_state_changes`).  Each input is read once, and no join pairs ranges.
    """
    spark = user_tx.sparkSession
    names = ["active_users_count", "open_users_count", "active_open_users_count"]
    user_tx, unique_events, hub = map(packed_ids, (user_tx, unique_events, hub))
    per_day = two_state_changes(active_user_ranges(user_tx, lo, hi, window_days), open_user_ranges(unique_events, hub, lo, hi), hi, names)
    counts = fill_days(date_spine(spark, lo, hi), running_totals(per_day, hi, names), *names)
    return counts.select(
        "date_key",
        "active_users_count",
        "open_users_count",
        "active_open_users_count",
        safe_ratio(F.col("active_users_count"), F.col("open_users_count")).alias("7d_active_users"),
        lineage_multi(METRIC_PIPELINE, METRIC_SOURCES, load_ts).alias("technical_metadata"),
    )


def active_users_7d_documented(
    user_tx: DataFrame,
    unique_events: DataFrame,
    hub: DataFrame,
    end_date: dt.date | str = DEFAULT_END_DATE,
    n_dates: int = 7,
    window_days: int = 7,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    lo, hi = trailing_dates(end_date, n_dates)
    return active_users_documented(user_tx, unique_events, hub, lo, hi, window_days, load_ts)


# ------------------------------------------------------------ approximations

# log2 of the HyperLogLog register count.  2^16 registers give a relative
# standard error near 0.4%, so the 2% bound is about five standard errors;
# small sets stay in the sketch's exact list mode.
HLL_LG_K = 16


def approx_active_users_by_day(user_tx: DataFrame, lo, hi, window_days: int = 7, lg_k: int = HLL_LG_K) -> DataFrame:
    """(date_key, active_users_estimate) for every day in [lo, hi].

    One HyperLogLog sketch of users per activity day (memory bounded by the
    sketch size, merged partially before the shuffle), then for each target
    day the union of the sketches of the days in its window.
    """
    spark = user_tx.sparkSession
    lo_d, hi_d = as_date(lo), as_date(hi)
    first = lo_d - dt.timedelta(days=window_days - 1)
    daily = (
        user_tx.where(
            F.col("user_id_hashed").isNotNull()
            & (F.col("transaction_date") >= F.lit(first))
            & (F.col("transaction_date") <= F.lit(hi_d))
        )
        .groupBy("transaction_date")
        .agg(F.hll_sketch_agg("user_id_hashed", lg_k).alias("sketch"))
    )
    covered = daily.select(
        F.explode(
            F.sequence(
                F.greatest(F.col("transaction_date"), F.lit(lo_d)),
                F.least(F.date_add(F.col("transaction_date"), window_days - 1), F.lit(hi_d)),
            )
        ).alias("date_key"),
        "sketch",
    )
    est = covered.groupBy("date_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_users_estimate")
    )
    return date_spine(spark, lo_d, hi_d).join(est, "date_key", "left").select(
        "date_key", F.coalesce(F.col("active_users_estimate"), F.lit(0.0)).alias("active_users_estimate")
    )


def approx_open_users_by_day(unique_events: DataFrame, hub: DataFrame, lo, hi, lg_k: int = HLL_LG_K) -> DataFrame:
    """(date_key, open_users_estimate) from a sketch of open users per day."""
    spark = unique_events.sparkSession
    ranges = open_user_ranges(unique_events, hub, lo, hi)
    per_day = ranges.select(
        F.explode(F.sequence("start_day", "end_day")).alias("date_key"), "user_id_hashed"
    )
    est = per_day.groupBy("date_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id_hashed", lg_k)).cast("double").alias("open_users_estimate")
    )
    return date_spine(spark, lo, hi).join(est, "date_key", "left").select(
        "date_key", F.coalesce(F.col("open_users_estimate"), F.lit(0.0)).alias("open_users_estimate")
    )


def active_users_7d_approx(
    user_tx: DataFrame,
    unique_events: DataFrame,
    hub: DataFrame,
    end_date: dt.date | str = DEFAULT_END_DATE,
    n_dates: int = 7,
    window_days: int = 7,
) -> DataFrame:
    lo, hi = trailing_dates(end_date, n_dates)
    active = approx_active_users_by_day(user_tx, lo, hi, window_days)
    opened = approx_open_users_by_day(unique_events, hub, lo, hi)
    return active.join(opened, "date_key").select(
        "date_key",
        "active_users_estimate",
        "open_users_estimate",
        F.try_divide(F.col("active_users_estimate"), F.when(F.col("open_users_estimate") != 0, F.col("open_users_estimate"))).alias("ratio_estimate"),
    )


# ------------------------------------------------------------ reference SQL
# Brute-force DuckDB statements of the metric definitions, over views named
# after the raw tables.  They join a date spine to every event or user-day
# and count distinct users per date, which is exact but quadratic, so they
# serve as test oracles only.  Lineage is left out.


def _metric_ctes(lo, hi) -> str:
    from ledgerflow.plans.dimension import DIMENSION_CTES
    from ledgerflow.plans.staging import spine_sql

    return f"""
{DIMENSION_CTES},
spine AS ({spine_sql(lo, hi)}),
ranked AS (
    SELECT *, CASE event_type WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END AS rnk
    FROM history_unique
)"""


def active_users_as_written_sql(lo, hi, window_days: int = 7) -> str:
    """Reference SQL of the as-written metric for the days [lo, hi]."""
    return f"""
WITH {_metric_ctes(lo, hi)},
ue AS (
    SELECT d.user_id_hashed, e.event_type, e.event_timestamp
    FROM history e JOIN dim d ON e.account_id_hashed = d.account_id_hashed
),
act AS (
    SELECT s.date_key, COUNT(DISTINCT u.user_id_hashed) AS active_users_count
    FROM spine s LEFT JOIN user_tx u
      ON u.transaction_date BETWEEN s.date_key - {window_days - 1} AND s.date_key
    GROUP BY s.date_key
),
opn AS (
    SELECT s.date_key, o.user_id_hashed
    FROM spine s JOIN ue o
      ON o.event_type IN ('created', 'reopened') AND o.event_timestamp <= CAST(s.date_key AS TIMESTAMP)
),
kept AS (
    SELECT * FROM opn WHERE NOT EXISTS (
        SELECT 1 FROM ue c
        WHERE c.user_id_hashed = opn.user_id_hashed AND c.event_type = 'closed'
          AND c.event_timestamp < CAST(opn.date_key AS TIMESTAMP))
),
cnt AS (
    SELECT date_key, COUNT(DISTINCT user_id_hashed) AS open_users_count FROM kept GROUP BY date_key
)
SELECT s.date_key,
       CAST(a.active_users_count AS BIGINT) AS active_users_count,
       CAST(COALESCE(c.open_users_count, 0) AS BIGINT) AS open_users_count,
       a.active_users_count / NULLIF(CAST(COALESCE(c.open_users_count, 0) AS DOUBLE), 0) AS "7d_active_users"
FROM spine s JOIN act a ON a.date_key = s.date_key LEFT JOIN cnt c ON c.date_key = s.date_key
WHERE s.date_key NOT IN (SELECT date_key FROM opn) OR s.date_key IN (SELECT date_key FROM kept)
"""


def _documented_sets(window_days: int) -> str:
    return f"""
active_set AS (
    SELECT DISTINCT s.date_key, u.user_id_hashed
    FROM spine s JOIN user_tx u
      ON u.transaction_date BETWEEN s.date_key - {window_days - 1} AND s.date_key
    WHERE u.user_id_hashed IS NOT NULL
),
acc_state AS (
    SELECT s.date_key, e.account_id_hashed, arg_max(e.event_type, (e.event_timestamp, e.rnk)) AS last_type
    FROM spine s JOIN ranked e
      ON e.event_timestamp < CAST(s.date_key AS TIMESTAMP)
      OR (e.event_timestamp = CAST(s.date_key AS TIMESTAMP) AND e.event_type IN ('created', 'reopened'))
    GROUP BY s.date_key, e.account_id_hashed
),
open_set AS (
    SELECT DISTINCT a.date_key, h.user_id_hashed
    FROM acc_state a JOIN hub h ON h.account_id_hashed = a.account_id_hashed
    WHERE a.last_type IN ('created', 'reopened') AND h.user_id_hashed IS NOT NULL
)"""


def active_users_documented_sql(lo, hi, window_days: int = 7) -> str:
    """Reference SQL of the documented metric for the days [lo, hi]."""
    return f"""
WITH {_metric_ctes(lo, hi)},
{_documented_sets(window_days)}
SELECT s.date_key,
       CAST((SELECT COUNT(*) FROM active_set x WHERE x.date_key = s.date_key) AS BIGINT) AS active_users_count,
       CAST((SELECT COUNT(*) FROM open_set x WHERE x.date_key = s.date_key) AS BIGINT) AS open_users_count,
       CAST((SELECT COUNT(*) FROM active_set x JOIN open_set y USING (date_key, user_id_hashed)
             WHERE x.date_key = s.date_key) AS BIGINT) AS active_open_users_count,
       (SELECT COUNT(*) FROM active_set x WHERE x.date_key = s.date_key)
         / NULLIF(CAST((SELECT COUNT(*) FROM open_set x WHERE x.date_key = s.date_key) AS DOUBLE), 0)
         AS "7d_active_users"
FROM spine s
"""


def open_users_documented_sql(lo, hi) -> str:
    return f"""
WITH {_metric_ctes(lo, hi)},
{_documented_sets(7)}
SELECT s.date_key, CAST(COUNT(o.user_id_hashed) AS BIGINT) AS open_users_count
FROM spine s LEFT JOIN open_set o ON o.date_key = s.date_key
GROUP BY s.date_key
"""


def active_users_by_day_sql(lo, hi, window_days: int = 7) -> str:
    return f"""
WITH {_metric_ctes(lo, hi)},
{_documented_sets(window_days)}
SELECT s.date_key, CAST(COUNT(a.user_id_hashed) AS BIGINT) AS active_users_count
FROM spine s LEFT JOIN active_set a ON a.date_key = s.date_key
GROUP BY s.date_key
"""


ACTIVE_USERS_7D_SQL = active_users_as_written_sql("2020-08-06", "2020-08-12")
ACTIVE_USERS_7D_DOCUMENTED_SQL = active_users_documented_sql("2020-08-06", "2020-08-12")
OPEN_USERS_7D_SQL = open_users_documented_sql("2020-08-06", "2020-08-12")
ACTIVE_USERS_28D_SQL = active_users_by_day_sql("2020-08-06", "2020-08-12", 28)


def open_accounts_by_day_sql(lo, hi) -> str:
    """Reference SQL of ``open_accounts_by_day`` (state of every account on every day)."""
    return f"""
WITH {_metric_ctes(lo, hi)},
acc_state AS (
    SELECT s.date_key, e.account_id_hashed, arg_max(e.event_type, (e.event_timestamp, e.rnk)) AS last_type
    FROM spine s JOIN ranked e
      ON e.event_timestamp < CAST(s.date_key AS TIMESTAMP)
      OR (e.event_timestamp = CAST(s.date_key AS TIMESTAMP) AND e.event_type IN ('created', 'reopened'))
    GROUP BY s.date_key, e.account_id_hashed
),
open_acc AS (SELECT date_key, account_id_hashed FROM acc_state WHERE last_type IN ('created', 'reopened')),
types AS (SELECT DISTINCT account_id_hashed, account_type FROM hub)
SELECT s.date_key, TRUE AS is_total, CAST(NULL AS VARCHAR) AS account_type,
       CAST(COUNT(o.account_id_hashed) AS BIGINT) AS open_accounts_count
FROM spine s LEFT JOIN open_acc o ON o.date_key = s.date_key
GROUP BY s.date_key
UNION ALL
SELECT o.date_key, FALSE, t.account_type, CAST(COUNT(*) AS BIGINT)
FROM open_acc o JOIN types t ON t.account_id_hashed = o.account_id_hashed
GROUP BY o.date_key, t.account_type
"""


def active_users_by_account_type_sql(lo, hi, window_days: int = 7) -> str:
    """Reference SQL of ``active_users_by_account_type``."""
    from ledgerflow.plans.staging import spine_sql

    return f"""
WITH spine AS ({spine_sql(lo, hi)}),
pairs AS (
    SELECT c.user_id_hashed, c.account_type, t.date
    FROM account_transactions t JOIN account_created c ON t.account_id_hashed = c.account_id_hashed
    WHERE c.user_id_hashed IS NOT NULL
)
SELECT s.date_key, p.account_type, CAST(COUNT(DISTINCT p.user_id_hashed) AS BIGINT) AS active_users_count
FROM spine s JOIN pairs p ON p.date BETWEEN s.date_key - {window_days - 1} AND s.date_key
GROUP BY s.date_key, p.account_type
"""


def open_users_rule_differences_sql(lo, hi) -> str:
    """Reference SQL of the per-date comparison of the two open-user rules."""
    return f"""
WITH {_metric_ctes(lo, hi)},
{_documented_sets(7)},
ue AS (
    SELECT d.user_id_hashed, e.event_type, e.event_timestamp
    FROM history e JOIN dim d ON e.account_id_hashed = d.account_id_hashed
),
written AS (
    SELECT s.date_key, COUNT(DISTINCT o.user_id_hashed) AS n
    FROM spine s JOIN ue o
      ON o.event_type IN ('created', 'reopened') AND o.event_timestamp <= CAST(s.date_key AS TIMESTAMP)
    WHERE o.user_id_hashed IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ue c WHERE c.user_id_hashed = o.user_id_hashed AND c.event_type = 'closed'
          AND c.event_timestamp < CAST(s.date_key AS TIMESTAMP))
    GROUP BY s.date_key
),
documented AS (SELECT date_key, COUNT(*) AS n FROM open_set GROUP BY date_key)
SELECT s.date_key,
       CAST(COALESCE(w.n, 0) AS BIGINT) AS written_open,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS documented_open,
       CAST(COALESCE(d.n, 0) - COALESCE(w.n, 0) AS BIGINT) AS difference
FROM spine s LEFT JOIN written w ON w.date_key = s.date_key LEFT JOIN documented d ON d.date_key = s.date_key
"""


def account_open_intervals_sql() -> str:
    """Reference SQL of ``account_open_intervals``: an interval starts at an
    opening whose previous event (by time, then rank) is not an opening, and
    ends at the first closure after it."""
    from ledgerflow.plans.dimension import DIMENSION_CTES

    return f"""
WITH {DIMENSION_CTES},
ranked AS (
    SELECT account_id_hashed, event_type, event_timestamp,
           CASE event_type WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END AS rnk
    FROM history_unique
),
starts AS (
    SELECT e.* FROM ranked e
    WHERE e.event_type IN ('created', 'reopened')
      AND COALESCE((
          SELECT arg_max(p.event_type, (p.event_timestamp, p.rnk)) FROM ranked p
          WHERE p.account_id_hashed = e.account_id_hashed
            AND (p.event_timestamp, p.rnk) < (e.event_timestamp, e.rnk)), 'closed') = 'closed'
)
SELECT s.account_id_hashed, s.event_timestamp AS open_from,
       (SELECT min(c.event_timestamp) FROM ranked c
        WHERE c.account_id_hashed = s.account_id_hashed AND c.event_type = 'closed'
          AND (c.event_timestamp, c.rnk) > (s.event_timestamp, s.rnk)) AS open_until
FROM starts s
"""


OPEN_ACCOUNTS_DAILY_SERIES_SQL = open_accounts_by_day_sql("2019-01-01", "2020-08-12")
ACTIVE_USERS_BY_ACCOUNT_TYPE_7D_SQL = active_users_by_account_type_sql("2020-08-06", "2020-08-12")
OPEN_USERS_RULE_DIFFERENCES_SQL = open_users_rule_differences_sql("2020-08-06", "2020-08-12")
ACCOUNT_OPEN_INTERVALS_SQL = account_open_intervals_sql()


def quality_report_sql(end_lo="2020-08-06", end_hi="2020-08-12") -> str:
    """Reference SQL of the quality report over the five full builds."""
    from ledgerflow.plans.quality import QUALITY_REPORT_BODY_SQL

    fact = active_users_as_written_sql(end_lo, end_hi).strip()
    assert fact.startswith("WITH")
    # The metric's CTEs already define the staging and dimension views.
    body = fact[4:].rsplit("SELECT s.date_key,", 1)
    return (
        "WITH" + body[0].rstrip() + ",\nfact AS (SELECT s.date_key," + body[1] + ")\n" + QUALITY_REPORT_BODY_SQL
    )


QUALITY_REPORT_SQL = quality_report_sql()
