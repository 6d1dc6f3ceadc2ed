"""Active users of recent dates, estimated while their transactions are still landing.

A date's count of active users grows as late rows land, so a count published the next day
is always too low.  How much counts of the same age grew in the past is known, though:

1. A user counts for a date from the day on which the first of their transactions in its
   window, and the creation row that names them, have landed.  Counting users by date and
   that day gives each date's count at every age.  The table has days by days rows, however
   many users there are.
2. For each run day, the growth from one age to the next is measured on the dates that
   reached that next age in the latest ``recent_days`` days: their counts are summed at both
   ages and divided.
3. A date's landed count times all growth still ahead of it is the estimate.

The growth seen on a run day rests on rows that had landed by then, so later landings never
change an estimate.  Growth beyond ``full_age`` days is not expected.  A date without landed
users is estimated as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, date_spine
from ledgerflow.sources.readers import RawTables

FULL_AGE = 60
RECENT_DAYS = 28
#: Rows without a load time count only for the final number.
_NEVER = dt.date(9999, 12, 31)


def _landed(name: str = "landed") -> F.Column:
    return F.coalesce(F.to_date(F.min("loaded_ts")), F.lit(_NEVER)).alias(name)


def first_landings(raw: RawTables, lo: dt.date, hi: dt.date, window_days: int = 7) -> DataFrame:
    """(date_key, age, users): active users of each date by the age at which they first counted.

    A count of age 1 is made at 00:00 of the next day.

    Of a user's active days in a date's window, the one that landed first (the earliest of equals)
    counts for the date.  The dates for which a day counts are consecutive: they start once the last
    earlier day that landed no later has left the window, and end before the next day that landed
    earlier enters it.  So users' days are dealt by user once, and never one row per date and window.
    """
    days = raw.transactions.where(F.col("date").between(F.lit(lo - dt.timedelta(days=window_days - 1)), F.lit(hi)))
    sums = days.where("account_id_hashed IS NOT NULL").groupBy("account_id_hashed", "date").agg(_landed())
    owners = raw.created.where("account_id_hashed IS NOT NULL AND user_id_hashed IS NOT NULL").groupBy(
        "account_id_hashed", "user_id_hashed").agg(_landed("known"))
    active = sums.join(owners, "account_id_hashed").select("user_id_hashed", "date", F.greatest("landed", "known").alias("landed"))
    # A fixed number of parts keeps tasks small: merged ones would hold their users' days in memory several times.
    parts = int(active.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    active = active.repartition(parts, "user_id_hashed").groupBy("user_id_hashed", "date").agg(F.min("landed").alias("landed"))
    by_date, others = Window.partitionBy("user_id_hashed").orderBy("date"), range(1, window_days)
    starts = [F.when(F.lag("landed", n).over(by_date) <= F.col("landed"), F.date_add(F.lag("date", n).over(by_date), window_days)) for n in others]
    ends = [F.when(F.lead("landed", n).over(by_date) < F.col("landed"), F.date_sub(F.lead("date", n).over(by_date), 1)) for n in others]
    spans = active.select(
        "landed", F.array_max(F.array("date", F.lit(lo), *starts)).alias("first"),
        F.array_min(F.array(F.date_add("date", window_days - 1), F.lit(hi), *ends)).alias("last"))
    counted = spans.where("first <= last").select("landed", F.explode(F.sequence("first", "last")).alias("date_key"))
    age = F.greatest(F.date_diff("landed", "date_key") + 1, F.lit(1))
    return counted.groupBy("date_key", age.alias("age")).agg(F.count("*").alias("users"))


def growth_ahead(landings: DataFrame, first_run: dt.date, last_run: dt.date, ages: int, full_age: int, recent_days: int) -> DataFrame:
    """(run_day, age, growth): expected final count over the count at each age up to ``ages``, as known on each run day."""
    steps = landings.where(F.col("age") <= full_age).select(
        "date_key", "users", F.col("age").alias("first_age"), F.explode(F.sequence(F.greatest(F.col("age") - 1, F.lit(1)), F.lit(full_age - 1))).alias("age"))
    counts = steps.groupBy("date_key", "age").agg(
        F.sum(F.when(F.col("first_age") <= F.col("age"), F.col("users")).otherwise(0)).alias("before"), F.sum("users").alias("after"))
    reached = F.date_add("date_key", F.col("age") + 1)
    seen = counts.select("age", "before", "after", F.explode(F.sequence(reached, F.date_add(reached, recent_days - 1))).alias("run_day"))
    rates = seen.where(F.col("run_day").between(F.lit(first_run), F.lit(last_run))).groupBy("run_day", "age").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")).where("before > 0")
    ahead = rates.select(
        "run_day", (F.col("after") / F.col("before")).alias("rate"), F.explode(F.sequence(F.lit(1), F.least("age", F.lit(ages)))).alias("age"))
    return ahead.groupBy("run_day", "age").agg(F.product("rate").alias("growth"))


def active_users_nowcast(
    raw: RawTables, first_run: dt.date | str, last_run: dt.date | str, window_days: int = 7, dates: int = 7,
    full_age: int = FULL_AGE, recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Landed, estimated and final active users of the ``dates`` days before each run day."""
    first_run, last_run = as_date(first_run), as_date(last_run)
    oldest = first_run - dt.timedelta(days=full_age + recent_days)
    landings = first_landings(raw, oldest, last_run - dt.timedelta(days=1), window_days)
    runs = date_spine(raw.transactions.sparkSession, first_run, last_run).select(
        F.col("date_key").alias("run_day"), F.explode(F.sequence(F.lit(1), F.lit(dates))).alias("run_age"))
    rows = runs.withColumn("date_key", F.date_sub("run_day", F.col("run_age")))
    counted = rows.join(landings, "date_key", "left").groupBy("run_day", "date_key", "run_age").agg(
        F.coalesce(F.sum(F.when(F.col("age") <= F.col("run_age"), F.col("users"))), F.lit(0)).alias("landed_active_users"),
        F.coalesce(F.sum("users"), F.lit(0)).alias("final_active_users"))
    growth = growth_ahead(landings, first_run, last_run, dates, full_age, recent_days).withColumnRenamed("age", "run_age")
    return counted.join(growth, ["run_day", "run_age"], "left").select(
        "run_day", "date_key", "landed_active_users",
        (F.col("landed_active_users") * F.coalesce("growth", F.lit(1.0))).alias("estimated_active_users"), "final_active_users")
