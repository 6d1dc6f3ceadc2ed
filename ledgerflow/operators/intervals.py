"""Open intervals, day ranges and distinct counts per day.

Counting distinct users per day over a trailing window or an open state is
the heart of the metrics.  Exploding every user to every day it covers, or
joining a date spine to the events with a range condition, grows with
users times days.  The operators here avoid both:

1. turn each entity's activity or lifecycle into disjoint day ranges with a
   window partitioned by the entity (bounded by the length of the span, even
   for the hot user);
2. emit +1 at each range start and -1 after each range end, sum per day,
   and take a running total over one row per day.

Only step 2's running total sees all days at once, and its input has one row
per (group, day) of the span, never one per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, ceil_day, floor_day
from ledgerflow.functions.rules import is_opening
from ledgerflow.operators.events import with_rank


def open_intervals(events: DataFrame) -> DataFrame:
    """(account_id_hashed, open_from, open_until) from ordered lifecycle events.

    Events of an account are ordered by time, then rank (created < closed <
    reopened).  Starting closed, an opening while closed starts an interval
    and the first closure after it ends it; other events change nothing.  An
    interval still open at the end has ``open_until`` NULL.  Intervals may
    have zero length.
    """
    ranked = with_rank(events.where(F.col("account_id_hashed").isNotNull() & F.col("event_timestamp").isNotNull()))
    order = Window.partitionBy("account_id_hashed").orderBy("event_timestamp", "event_rank")
    opening = is_opening(F.col("event_type"))
    prev_open = F.coalesce(F.lag(opening.cast("int")).over(order), F.lit(0)) == 1
    boundaries = ranked.select(
        "account_id_hashed",
        "event_timestamp",
        "event_rank",
        opening.alias("opening"),
        prev_open.alias("prev_open"),
    ).where(F.col("opening") != F.col("prev_open"))
    # Boundaries alternate start, end, start, ... within an account.
    nxt = F.lead("event_timestamp").over(order)
    return (
        boundaries.select("account_id_hashed", "event_timestamp", "opening", nxt.alias("next_ts"))
        .where(F.col("opening"))
        .select(
            "account_id_hashed",
            F.col("event_timestamp").alias("open_from"),
            F.col("next_ts").alias("open_until"),
        )
    )


def _merge_once(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    grouped = intervals.select(*keys, F.col(start), F.coalesce(F.col(end), far).alias("_end"))
    order = Window.partitionBy(*keys).orderBy(start, "_end")
    reach = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    grouped = grouped.withColumn(
        "_new", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min(start).alias(start),
        F.when(F.max("_end") == far, F.lit(None).cast("timestamp_ntz")).otherwise(F.max("_end")).alias(end),
    ).drop("_grp")


def merge_intervals(
    intervals: DataFrame,
    keys: list[str],
    start: str = "open_from",
    end: str = "open_until",
    salt_buckets: int = 0,
) -> DataFrame:
    """Merge intervals of each key that overlap or touch into maximal ones.

    A NULL end means unbounded.  A new group starts where an interval begins
    strictly after every earlier interval of the key has ended.

    With ``salt_buckets`` > 1 a key's intervals are first merged within
    buckets chosen by a hash of the interval, then the (far fewer) merged
    intervals are merged per key.  Merging is associative, so the result is
    the same; a key holding a large share of all intervals then no longer
    sorts them all in one task.
    """
    if salt_buckets > 1:
        salted = intervals.withColumn("_salt", F.pmod(F.xxhash64(F.col(start), F.col(end)), F.lit(salt_buckets)))
        intervals = _merge_once(salted, [*keys, "_salt"], start, end).drop("_salt")
    return _merge_once(intervals, keys, start, end)


def open_day_ranges(intervals: DataFrame, keys: list[str], lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Days d in [lo, hi] whose midnight lies inside an interval, as ranges.

    An interval [from, until] contains m(d) when ``ceil_day(from) <= d`` and
    ``d <= floor_day(until)``; a NULL ``until`` runs to ``hi``.  Empty ranges
    are dropped, so zero-length intervals off midnight vanish.
    """
    lo_c, hi_c = F.lit(as_date(lo)), F.lit(as_date(hi))
    start = F.greatest(ceil_day(F.col("open_from")), lo_c)
    end = F.least(F.coalesce(floor_day(F.col("open_until")), hi_c), hi_c)
    return (
        intervals.select(*keys, start.alias("start_day"), end.alias("end_day"))
        .where(F.col("start_day") <= F.col("end_day"))
    )


def activity_day_ranges(
    user_days: DataFrame,
    keys: list[str],
    day_col: str,
    window_days: int,
    lo: dt.date | str,
    hi: dt.date | str,
) -> DataFrame:
    """Days d in [lo, hi] on which ``keys`` had a row dated d-window+1 .. d.

    ``user_days`` holds (keys, day) rows, one or more per pair.  A row dated a
    covers d in [a, a + window - 1]; runs of rows closer than the window merge
    into one range ("islands"), so each key's ranges are disjoint.  Rows of a
    NULL first key or NULL day are ignored.  Only rows that can reach [lo, hi] are read.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    first = lo_d - dt.timedelta(days=window_days - 1)
    days = (
        user_days.where(
            F.col(keys[0]).isNotNull()
            & (F.col(day_col) >= F.lit(first))
            & (F.col(day_col) <= F.lit(hi_d))
        )
        .select(*keys, F.col(day_col).alias("_day"))
        .distinct()
    )
    order = Window.partitionBy(*keys).orderBy("_day")
    gap = F.datediff(F.col("_day"), F.lag("_day").over(order))
    new_island = F.when(gap.isNull() | (gap > window_days), 1).otherwise(0)
    islands = days.withColumn("_new", new_island).withColumn(
        "_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    ranges = islands.groupBy(*keys, "_island").agg(
        F.min("_day").alias("_first"), F.max("_day").alias("_last")
    )
    start = F.greatest(F.col("_first"), F.lit(lo_d))
    end = F.least(F.date_add(F.col("_last"), window_days - 1), F.lit(hi_d))
    return ranges.select(*keys, start.alias("start_day"), end.alias("end_day")).where(
        F.col("start_day") <= F.col("end_day")
    )


def count_by_day(
    ranges: DataFrame,
    lo: dt.date | str,
    hi: dt.date | str,
    group_cols: tuple[str, ...] = (),
    name: str = "count",
) -> DataFrame:
    """Per (group, day) in [lo, hi]: how many ranges cover the day.

    ``ranges`` has ``start_day`` and ``end_day`` inside [lo, hi].  Ranges of
    one entity must be disjoint, so the result counts distinct entities.
    Only days with a count above 0 are returned.  The running total is a
    window over the per-day delta sums of each group, and each run of equal
    counts is then expanded back to its days.
    """
    hi_d = as_date(hi)
    groups = list(group_cols)
    # Both deltas of a range come from one pass over it.
    ends = F.explode(
        F.array(
            F.struct(F.col("start_day").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.date_add(F.col("end_day"), 1).alias("day"), F.lit(-1).alias("delta")),
        )
    ).alias("e")
    edges = ranges.select(*groups, ends).select(*groups, "e.day", "e.delta").where(F.col("day") <= F.lit(hi_d))
    deltas = edges.groupBy(*groups, "day").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy(*groups).orderBy("day") if groups else Window.orderBy("day")
    running = deltas.select(
        *groups,
        "day",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(hi_d)).alias("until"),
    ).where(F.col(name) > 0)
    return running.select(
        *groups,
        F.explode(F.sequence(F.col("day"), F.col("until"))).alias("date_key"),
        F.col(name).cast("long").alias(name),
    )


def range_edges(ranges: DataFrame, keys: list[str], hi, weights: dict[str, int]) -> DataFrame:
    """(keys, day, weight columns): +w at each range start, -w the day after its end.

    Edges after ``hi`` are dropped.  One pass over ``ranges`` emits both.
    """
    hi_d = as_date(hi)
    start = F.struct(F.col("start_day").alias("day"), *[F.lit(w).alias(n) for n, w in weights.items()])
    stop = F.struct(F.date_add(F.col("end_day"), 1).alias("day"), *[F.lit(-w).alias(n) for n, w in weights.items()])
    return (
        ranges.select(*keys, F.explode(F.array(start, stop)).alias("e"))
        .select(*keys, "e.*")
        .where(F.col("day") <= F.lit(hi_d))
    )


def running_totals(deltas: DataFrame, hi, names: list[str]) -> DataFrame:
    """Per day, running totals of per-day delta columns, for every day in [first delta, hi].

    ``deltas`` holds one row per (day) with one column per name.  The window
    is unpartitioned, so its input must be one row per day, never per entity.
    """
    hi_d = as_date(hi)
    order = Window.orderBy("day")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.select(
        "day",
        *[F.sum(n).over(upto).alias(n) for n in names],
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(hi_d)).alias("until"),
    )
    return running.select(
        F.explode(F.sequence(F.col("day"), F.col("until"))).alias("date_key"),
        *[F.col(n).cast("long").alias(n) for n in names],
    )


def fill_days(spine: DataFrame, counts: DataFrame, *names: str) -> DataFrame:
    """Left-join per-day counts to a date spine, filling missing days with 0."""
    out = spine.join(counts, "date_key", "left")
    return out.select("date_key", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
