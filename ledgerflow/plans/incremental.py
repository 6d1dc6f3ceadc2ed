"""Incremental refreshes of the stored relations.

*As written* refreshes filter new rows by stored high-water marks and merge
on a key.  They lose data: late events and late transactions are dropped,
the event history merges on the account id (one new event replaces every
stored event of its account), and the dimension reloads only accounts
updated after the table-wide maximum.  They are kept for parity and for
measuring what they lose.

*Lossless* refreshes keep every distinct event and recompute only what new
rows touch, so that any sequence of refreshes ends equal to a full rebuild:

- history: append the events whose key is not stored yet;
- user totals: recompute the user-days of touched users and replace those
  whose total changed;
- dimension: recompute the touched accounts and replace all their rows.

Scalars a refresh needs (is the target empty, does it hold a NULL key, the
table-wide maximum) come from one single-row aggregate each.  Per-type marks
are at most one row per event type and are broadcast; per-user and
per-account marks are joined with a shuffle, because they grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import ntz_literal
from ledgerflow.functions.keys import user_day_key
from ledgerflow.operators.membership import known_keys
from ledgerflow.operators.owners import owner_day_parts, packed_ids, unpacked_ids
from ledgerflow.plans import dimension, staging
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import ACCOUNT_DIMENSION, EVENT_HISTORY, EVENT_TYPES, USER_TRANSACTIONS
from ledgerflow.sources.store import TableStore, upsert_by_key

USER_DAY = ["user_id_hashed", "transaction_date"]
EVENT = ["account_id_hashed", "event_type", "event_timestamp"]


def _target_facts(target: DataFrame, key: str, max_col: str | None = None) -> dict:
    exprs = [F.count(F.lit(1)).alias("n"), F.max(F.col(key).isNull()).alias("has_null")]
    if max_col:
        exprs.append(F.max(max_col).alias("mark"))
    row = target.agg(*exprs).first()
    return {"empty": row["n"] == 0, "has_null": bool(row["has_null"]), "mark": row["mark"] if max_col else None}


def _not_in_target(key: str, facts: dict) -> F.Column:
    """SQL ``key NOT IN (SELECT key FROM target)`` given a ``_known`` marker.

    Nothing passes if the target holds a NULL key; a NULL key passes only
    when the target is empty.
    """
    if facts["empty"]:
        return F.lit(True)
    if facts["has_null"]:
        return F.lit(False)
    return F.col(key).isNotNull() & F.col("_known").isNull()


# ------------------------------------------------------------- as written


def event_history_batch_as_written(target: DataFrame, raw: RawTables, namespace: str = "raw", load_ts=None) -> DataFrame:
    """History rows strictly later than their type's stored maximum time."""
    marks = (
        target.where(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("event_type")
        .agg(F.max("event_timestamp").alias("_mark"))
    )
    # At most one row per event type: a proven bound, so broadcasting is safe.
    return (
        staging.event_history(raw, namespace, load_ts)
        .join(F.broadcast(marks), "event_type", "inner")
        .where(F.col("event_timestamp") > F.col("_mark"))
        .select(*EVENT_HISTORY.fieldNames())
    )


def refresh_event_history_as_written(store: TableStore, table: str, raw: RawTables, namespace: str = "raw", load_ts=None) -> DataFrame:
    """Merge new events on the account id; fails without writing if ambiguous."""
    target = store.read(table, schema=EVENT_HISTORY)
    batch = event_history_batch_as_written(target, raw, namespace, load_ts)
    merged = upsert_by_key(target, batch, ["account_id_hashed"])
    store.overwrite(table, merged)
    return store.read(table, schema=EVENT_HISTORY)


def merge_totals_as_written(target: DataFrame, totals: DataFrame) -> DataFrame:
    """``target`` after the merge of the ``totals`` of unseen users, or later than the user's stored last date.

    ``totals`` has one row per (user, date), so no stored key can match two of them.
    Stored and new rows are dealt by user once: the last date of a user and the match on
    the user-day key, which is NULL if a part is, are both windows within the user.
    """
    facts = _target_facts(target, "user_id_hashed")
    user, new = F.col("user_id_hashed"), F.col("_new")
    by_user, by_day = Window.partitionBy("user_id_hashed"), Window.partitionBy(*USER_DAY)
    columns = [*USER_DAY, "total_transactions", "technical_metadata"]
    rows = target.select(*columns, F.lit(False).alias("_new")).unionByName(totals.select(*columns, F.lit(True).alias("_new")))
    rows = rows.withColumn("_last", F.max(F.when(~new, F.col("transaction_date"))).over(by_user)).withColumn(
        "_known", F.max(F.when(~new & user.isNotNull(), True)).over(by_user)
    )
    later = F.coalesce(user.isNotNull() & (F.col("transaction_date") > F.col("_last")), F.lit(False))
    rows = rows.where(~new | _not_in_target("user_id_hashed", facts) | later)
    keyed = user.isNotNull() & F.col("transaction_date").isNotNull()
    rows = rows.withColumn("_matched", keyed & F.max("_new").over(by_day)).withColumn("_stored", F.count_if(~new).over(by_day))
    # Several stored rows with one key become as many copies of the new row.
    copies = F.when(new & keyed, F.greatest("_stored", F.lit(1))).when(new | ~F.col("_matched"), 1).otherwise(0)
    merged = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
    return merged.select(user_day_key(*USER_DAY).alias("user_daily_transaction_id"), *columns)


def refresh_user_transactions_as_written(store: TableStore, table: str, raw: RawTables, namespace: str = "raw", load_ts=None) -> DataFrame:
    target = store.read(table, schema=USER_TRANSACTIONS)
    totals = staging.user_daily_transactions(raw.transactions, raw.created, namespace, load_ts)
    store.overwrite(table, merge_totals_as_written(target, totals))
    return store.read(table, schema=USER_TRANSACTIONS)


def dimension_batch(target: DataFrame, history: DataFrame, hub: DataFrame, facts: dict, load_ts=None) -> DataFrame:
    """Accounts of ``history`` unseen by the target, or updated after its table-wide maximum."""
    known = (
        target.select("account_id_hashed").where(F.col("account_id_hashed").isNotNull()).distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = dimension.as_written_aggregates(history).join(known, "account_id_hashed", "left")
    unseen = _not_in_target("account_id_hashed", facts)
    if facts["mark"] is None:
        later = F.lit(False)
    else:
        later = F.coalesce(F.col("latest_update_ts") > ntz_literal(facts["mark"]), F.lit(False))
    passing = joined.where(unseen | later).drop("_known")
    return dimension.finish_as_written(dimension.enrich_accounts(passing, hub), load_ts)


def refresh_dimension_as_written(
    store: TableStore, table: str, raw: RawTables, namespace: str = "raw", load_ts=None, history: DataFrame | None = None
) -> DataFrame:
    """Merge new and updated accounts; ``history`` defaults to that of all raw rows."""
    target = store.read(table, schema=ACCOUNT_DIMENSION)
    if history is None:
        history = staging.event_history(raw, namespace, load_ts)
    hub = staging.account_hub(raw.created, namespace, load_ts)
    batch = dimension_batch(target, history, hub, dimension_facts(target), load_ts)
    merged = upsert_by_key(target, batch, ["account_id_hashed"])
    store.overwrite(table, merged)
    return store.read(table, schema=ACCOUNT_DIMENSION)


# --------------------------------------------------------------- lossless


def refresh_event_history_lossless(
    store: TableStore, table: str, raw: RawTables, namespace: str = "raw", load_ts=None, segment: int | None = None
) -> DataFrame:
    """Append the distinct events whose key is not stored yet; return them as stored.

    Re-running adds nothing twice, because the batch is anti-joined to the
    stored keys; a given ``segment`` number makes a replayed write replace
    itself instead of adding a segment.
    """
    fresh = staging.event_history_unique(raw, namespace, load_ts)
    if store.exists(table) and segment != 0:
        # Account, type and time make up the key and are shorter.
        stored = packed_ids(store.read(table, schema=EVENT_HISTORY, below_segment=segment).select(*EVENT))
        fresh = unpacked_ids(packed_ids(fresh.select(*EVENT)).join(stored, EVENT, "left_anti"))
        fresh = staging.keyed_history(fresh, namespace, load_ts)
    segment = store.append(table, fresh, segment)
    return store.read_segment(table, segment, schema=EVENT_HISTORY)


def touched_users(created: DataFrame, new_transactions: DataFrame, new_created: DataFrame) -> DataFrame:
    """Users whose daily totals can change through the new rows.

    A new transaction touches every owner of its account (per the full
    creation log ``created``); a new creation row touches its own user.  The
    NULL user is kept as a value.
    """
    owners = created.select("account_id_hashed", "user_id_hashed")
    via_tx = known_keys(owners, new_transactions, "account_id_hashed").select("user_id_hashed")
    return via_tx.unionByName(new_created.select("user_id_hashed")).distinct()


def refresh_user_transactions_lossless(
    store: TableStore,
    table: str,
    raw: RawTables,
    since: dt.datetime | str | None = None,
    namespace: str = "raw",
    load_ts=None,
    new_rows: RawTables | None = None,
) -> DataFrame:
    """Replace or insert every user-day whose total differs from the rebuild.

    ``raw`` holds all rows so far.  The rows new to the stored table are
    either those loaded at or after ``since`` or the given ``new_rows``;
    then only the users they touch are recomputed (the stored table must
    reflect every other row).  With neither, every user-day is compared.
    Keys match NULL-safely, so the NULL user's days are updated in place.
    """
    if new_rows is None and since is not None:
        new_rows = raw.loaded_from(since)
    created = raw.created
    if new_rows is not None:
        # Creation rows of touched users pick the transactions to sum.
        created = packed_ids(created.select("account_id_hashed", "user_id_hashed"))
        users = touched_users(created, packed_ids(new_rows.transactions), packed_ids(new_rows.created))
        created = created.join(users, created["user_id_hashed"].eqNullSafe(users["user_id_hashed"]), "left_semi")
    if store.exists(table):
        parts = owner_day_parts(raw.transactions, created).withColumnRenamed("date", "transaction_date")
        lineage = staging.user_totals_lineage(namespace, load_ts)
        merged = merge_totals(store.read(table, schema=USER_TRANSACTIONS), parts.withColumn("technical_metadata", F.lit(None).cast("string")))
        rebuilt = merged.withColumn("technical_metadata", F.coalesce("technical_metadata", lineage))
    else:
        rebuilt = staging.user_daily_transactions(raw.transactions, created, namespace, load_ts)
    store.overwrite(table, rebuilt)
    return store.read(table, schema=USER_TRANSACTIONS)


def merge_totals(target: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``target`` with each rebuilt user-day that is missing or has another total.

    ``target`` has one row per user-day; ``rebuilt`` may have several, which are summed.
    Stored rows with the right total stay as they are, lineage included.  Rows of both are
    dealt by user once.  A stored lineage, which each refresh writes to many rows, travels
    as its number.
    """
    columns = [*USER_DAY, "total_transactions"]
    lineages = [F.lit(row[0]) for row in target.select("technical_metadata").distinct().collect()]
    lineages = F.array(*lineages).cast("array<string>")
    number = F.coalesce(F.array_position(lineages, F.col("technical_metadata")), F.lit(0)).cast("int") - 1
    old = target.select(*columns, number.alias("_stored"), F.lit(None).cast("string").alias("_lineage"))
    new = rebuilt.select(*columns, F.lit(None).cast("int").alias("_stored"), F.col("technical_metadata").alias("_lineage"))
    is_new, total = F.col("_stored").isNull(), F.col("total_transactions")
    days = packed_ids(old).unionByName(packed_ids(new)).repartition("user_id_hashed").groupBy(*USER_DAY).agg(
        F.max("_stored").alias("_stored"), F.max(F.when(~is_new, total)).alias("_before"),
        F.max(is_new).alias("_rebuilt"), F.sum(F.when(is_new, total)).alias("_after"), F.max("_lineage").alias("_lineage"))
    changed = F.col("_rebuilt") & (F.col("_stored").isNull() | ~F.col("_before").eqNullSafe(F.col("_after")))
    merged = unpacked_ids(days).select(
        *USER_DAY,
        F.when(changed, F.col("_after")).otherwise(F.col("_before")).alias("total_transactions"),
        F.when(changed, F.col("_lineage")).otherwise(F.get(lineages, F.col("_stored"))).alias("technical_metadata"),
    )
    return merged.select(user_day_key(*USER_DAY).alias("user_daily_transaction_id"), "*")


def add_to_totals(target: DataFrame, added: DataFrame) -> DataFrame:
    """``target`` with what new rows ``added`` to its user-days; user-days without a row are inserted.

    Stored rows whose total stays the same are kept as they are, lineage included.
    """
    old, new = target.alias("old"), added.select(*USER_DAY, "total_transactions", "technical_metadata").alias("new")
    key = F.lit(True)
    for name in USER_DAY:
        key = key & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    before, more = F.col("old.total_transactions"), F.col("new.total_transactions")
    # The lineage is never NULL, so it tells whether a side has the row.
    stored = F.col("old.technical_metadata").isNotNull()
    unchanged = stored & (more.isNull() | F.coalesce(more == 0, F.lit(False)) & before.isNotNull())
    merged = old.join(new, key, "full").select(
        *[F.when(stored, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name) for name in USER_DAY],
        F.coalesce(before + more, before, more).alias("total_transactions"),
        F.when(unchanged, F.col("old.technical_metadata")).otherwise(F.col("new.technical_metadata")).alias("technical_metadata"),
    )
    return merged.select(user_day_key(*USER_DAY).alias("user_daily_transaction_id"), "*")


def refresh_dimension_lossless(
    store: TableStore,
    table: str,
    unique_history: DataFrame,
    hub: DataFrame,
    touched_accounts: DataFrame | None,
    load_ts=None,
) -> DataFrame:
    """Recompute the touched accounts from the full history and replace their rows.

    ``touched_accounts`` has one column ``account_id_hashed``: accounts with
    new events or new creation rows.  ``None`` recomputes every account.
    """
    if touched_accounts is None or not store.exists(table):
        fresh = dimension.account_dimension_current(unique_history, hub, load_ts)
        store.overwrite(table, fresh)
        return store.read(table, schema=ACCOUNT_DIMENSION)
    touched = packed_ids(touched_accounts.where(F.col("account_id_hashed").isNotNull())).distinct()
    events = known_keys(packed_ids(unique_history), touched, "account_id_hashed")
    owners = known_keys(packed_ids(hub), touched, "account_id_hashed")
    recomputed = dimension.account_dimension_current(events, owners, load_ts)
    target = store.read(table, schema=ACCOUNT_DIMENSION)
    kept = unpacked_ids(packed_ids(target).join(touched, "account_id_hashed", "left_anti"))
    store.overwrite(table, kept.unionByName(recomputed.select(*target.columns)))
    return store.read(table, schema=ACCOUNT_DIMENSION)


# ------------------------------------------------- as written, day by day


def history_facts(history: DataFrame) -> dict:
    """The stored maximum time of each event type (at most one entry per type)."""
    return history.agg(*[mark.alias(kind) for kind, mark in marks_of(history.columns).items()]).first().asDict()


def later_events(events: DataFrame, marks: dict) -> DataFrame:
    """Events later than their type's mark; a type without a mark has none."""
    later = F.lit(False)
    for kind, mark in marks.items():
        if mark is not None:
            later = later | ((F.col("event_type") == kind) & (F.col("event_timestamp") > ntz_literal(mark)))
    return events.where(later)


def dimension_facts(dim: DataFrame) -> dict:
    return _target_facts(dim, "account_id_hashed", "latest_update_ts")


def marks_of(relation_columns: list[str]) -> dict:
    """Maxima that decide which rows the next refresh loads, by name."""
    if "event_type" in relation_columns:
        return {kind: F.max(F.when(F.col("event_type") == kind, F.col("event_timestamp"))) for kind in EVENT_TYPES}
    return {"mark": F.max("latest_update_ts"), "has_null": F.max(F.col("account_id_hashed").isNull())}


def inspect_merge(target: DataFrame, batch: DataFrame, key: str) -> dict:
    """What a merge would do, in one job.

    ``rows`` of the batch, whether any stored key is ``matched``, whether one
    matches several rows (``ambiguous``), and the batch's own marks.
    """
    marks = marks_of(batch.columns)
    stored = target.select(F.col(key).alias("_stored")).where("_stored IS NOT NULL").distinct()
    keys = batch.groupBy(key).agg(F.count("*").alias("rows"), *[mark.alias(name) for name, mark in marks.items()])
    matched = F.col("_stored").isNotNull()
    found = keys.join(stored, F.col(key) == F.col("_stored"), "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.max(matched), F.lit(False)).alias("matched"),
        F.coalesce(F.max(matched & (F.col("rows") > 1)), F.lit(False)).alias("ambiguous"), *[F.max(name).alias(name) for name in marks])
    return found.first().asDict()


def raised(marks: dict, new: dict) -> dict:
    """Marks after rows with the marks ``new`` were only added."""
    def higher(old, value):
        return value if old is None else old if value is None else max(old, value)

    return {name: False if name == "empty" else higher(old, new[name]) for name, old in marks.items()}
