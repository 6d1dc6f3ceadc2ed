"""Stored pipelines: full refresh, lossless refreshes and replays.

Every stored relation lives in a :class:`~ledgerflow.sources.store.TableStore`
under ``<prefix>_<relation>``.  Writing a relation and reading it back cuts
the lineage, so later steps plan against compact stored files instead of
re-deriving them, and a lost executor only re-runs the current step.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import dimension, incremental, metrics, replay, staging
from ledgerflow.sources.quarantine import checked, split_checked
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import (
    ACCOUNT_DIMENSION,
    ACTIVE_USERS,
    ACTIVE_USERS_DOCUMENTED,
    EVENT_HISTORY,
    USER_TRANSACTIONS,
)
from ledgerflow.sources.store import (
    TableStore,
    publish_catalog_view,
    publish_view,
    table_name,
    target_schema,
    upsert_by_key,
)

HUB = "stg_account_hub"
HISTORY = "stg_account_event_history"
USER_TX = "stg_user_transactions"
DIM = "dim_account"
FACT = "fact_7d_active_users"
RELATIONS = [HUB, HISTORY, USER_TX, DIM, FACT]

QUARANTINE = "source_quarantine"
ASSERTION_FAILURES = "assertion_failures"
RUN_STATUS = "run_status"


@dataclass
class Warehouse:
    """A table store plus the naming rules of the stored relations."""

    store: TableStore
    prefix: str = "acct"
    namespace: str = "raw"
    load_ts: dt.datetime | None = None
    schema: str = "analytics"

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def name(self, relation: str) -> str:
        return table_name(relation, self.prefix)

    def read(self, relation: str, schema=None) -> DataFrame:
        return self.store.read(self.name(relation), schema=schema)

    def exists(self, relation: str) -> bool:
        return self.store.exists(self.name(relation))

    def overwrite(self, relation: str, df: DataFrame, schema=None) -> DataFrame:
        self.store.overwrite(self.name(relation), df)
        return self.read(relation, schema)

    def hub_view(self, created: DataFrame) -> DataFrame:
        """The hub as a session view named ``<prefix>_stg_account_hub``."""
        return publish_view(staging.account_hub(created, self.namespace, self.load_ts), self.name(HUB))

    def publish_hub(self, hub: DataFrame) -> DataFrame:
        """The hub as the view ``<schema>.<prefix>_stg_account_hub`` of the catalog.

        A catalog view outlives its session where the catalog does, so it reads stored rows.
        """
        rows = f"{self.name(HUB)}_rows"
        return publish_catalog_view(self.spark, self.store.version_path(rows, self.store.overwrite(rows, hub)), self.schema, self.name(HUB))


def warehouse_at(spark: SparkSession, root: str, schema: str = "analytics", custom_schema: str | None = None, **kw) -> Warehouse:
    """A warehouse in ``<root>/<schema>``; a custom schema (trimmed) wins."""
    schema = target_schema(schema, custom_schema)
    return Warehouse(TableStore(spark, f"{root.rstrip('/')}/{schema}"), schema=schema, **kw)


def merge_by_date(wh: Warehouse, relation: str, rows: DataFrame, schema) -> DataFrame:
    """Upsert metric rows into a stored metric table by ``date_key``."""
    if not wh.exists(relation):
        return wh.overwrite(relation, rows, schema)
    merged = upsert_by_key(wh.read(relation, schema), rows, ["date_key"], check_ambiguous=False)
    return wh.overwrite(relation, merged, schema)


# ----------------------------------------------------------------- full builds


def full_refresh(wh: Warehouse, raw: RawTables, end_date=metrics.DEFAULT_END_DATE) -> DataFrame:
    """Rebuild and overwrite the five relations; (relation, table_name, row_count).

    The hub is a view over the creation log; the others are stored, each
    read back before the next step uses it.  A failed step leaves every
    earlier version readable.
    """
    hub = wh.publish_hub(staging.account_hub(raw.created, wh.namespace, wh.load_ts))
    history = wh.overwrite(HISTORY, staging.event_history(raw, wh.namespace, wh.load_ts), EVENT_HISTORY)
    user_tx = wh.overwrite(
        USER_TX, staging.user_daily_transactions(raw.transactions, raw.created, wh.namespace, wh.load_ts), USER_TRANSACTIONS
    )
    dim = wh.overwrite(DIM, dimension.account_dimension(history, hub, wh.load_ts), ACCOUNT_DIMENSION)
    fact = wh.overwrite(FACT, metrics.active_users_7d(user_tx, dim, history, end_date, load_ts=wh.load_ts), ACTIVE_USERS)
    stored = {HUB: hub, HISTORY: history, USER_TX: user_tx, DIM: dim, FACT: fact}
    out = None
    for relation in RELATIONS:
        part = stored[relation].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(relation).alias("relation"), F.lit(wh.name(relation)).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def build_relations(raw: RawTables, end_date=metrics.DEFAULT_END_DATE, namespace: str = "raw", load_ts=None) -> dict[str, DataFrame]:
    """The five full builds as lazy DataFrames (nothing stored)."""
    hub = staging.account_hub(raw.created, namespace, load_ts)
    history = staging.event_history(raw, namespace, load_ts)
    user_tx = staging.user_daily_transactions(raw.transactions, raw.created, namespace, load_ts)
    dim = dimension.account_dimension(history, hub, load_ts)
    fact = metrics.active_users_7d(user_tx, dim, history, end_date, load_ts=load_ts)
    return {HUB: hub, HISTORY: history, USER_TX: user_tx, DIM: dim, FACT: fact}


def stored_relations(wh: Warehouse, raw: RawTables, end_date=metrics.DEFAULT_END_DATE) -> dict[str, DataFrame]:
    """The five full builds, stored and read back (the hub stays a view)."""
    full_refresh(wh, raw, end_date)
    return {
        HUB: wh.spark.table(f"`{wh.schema}`.`{wh.name(HUB)}`"),
        HISTORY: wh.read(HISTORY, EVENT_HISTORY),
        USER_TX: wh.read(USER_TX, USER_TRANSACTIONS),
        DIM: wh.read(DIM, ACCOUNT_DIMENSION),
        FACT: wh.read(FACT, ACTIVE_USERS),
    }


def store_quarantine(wh: Warehouse, raw: RawTables) -> DataFrame:
    """Store the passing rows of each raw table as ``passed_<table>`` and all others as the quarantine.

    A table is checked once: both of its parts are written from the kept result.
    """
    for name, table in raw.by_name().items():
        rows = checked(name, table, raw.created).persist()
        passing, failing = split_checked(name, rows)
        wh.overwrite(f"passed_{name}", passing)
        if name == "account_created":
            wh.overwrite(QUARANTINE, failing)
        else:
            wh.store.append(wh.name(QUARANTINE), failing)
        rows.unpersist()
    return wh.read(QUARANTINE)


# ------------------------------------------------------------- metric merges


def active_users_refresh(wh: Warehouse, raw: RawTables, first_end, second_end) -> DataFrame:
    """Store the as-written metric for ``first_end``, then merge ``second_end``'s by date."""
    rel = stored_relations(wh, raw, first_end)
    rows = metrics.active_users_7d(rel[USER_TX], rel[DIM], rel[HISTORY], second_end, load_ts=wh.load_ts)
    return merge_by_date(wh, FACT, rows, ACTIVE_USERS)


def active_users_backfill(wh: Warehouse, raw: RawTables, start=metrics.SPAN_START, end=metrics.SPAN_END) -> DataFrame:
    """The as-written metric for every date of [start, end], merged by date.

    Each date's value depends on that date only, so the whole span is one
    plan; merging by ``date_key`` keeps re-runs of any sub-range idempotent.
    """
    rel = stored_relations(wh, raw, end)
    rows = metrics.active_users_as_written(rel[USER_TX], rel[DIM], rel[HISTORY], start, end, load_ts=wh.load_ts)
    return merge_by_date(wh, FACT, rows, ACTIVE_USERS)


def active_users_documented_series(wh: Warehouse, raw: RawTables, start=metrics.SPAN_START, end=metrics.SPAN_END) -> DataFrame:
    """The documented metric for every date of [start, end], merged by date."""
    hub = wh.hub_view(raw.created)
    history = wh.overwrite(HISTORY, staging.event_history_unique(raw, wh.namespace, wh.load_ts), EVENT_HISTORY)
    user_tx = wh.overwrite(
        USER_TX, staging.user_daily_transactions(raw.transactions, raw.created, wh.namespace, wh.load_ts), USER_TRANSACTIONS
    )
    rows = metrics.active_users_documented(user_tx, history, hub, start, end, load_ts=wh.load_ts)
    return merge_by_date(wh, FACT, rows, ACTIVE_USERS_DOCUMENTED)


# -------------------------------------------------------------- lossless runs


def lifecycle_accounts_since(raw: RawTables, since) -> DataFrame:
    """Accounts named by lifecycle rows loaded at or after ``since``."""
    from ledgerflow.sources.readers import _ts

    cut = _ts(since)
    out = None
    for df in (raw.created, raw.closed, raw.reopened):
        part = df.where(F.col("loaded_ts") >= cut).select("account_id_hashed")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("account_id_hashed").isNotNull()).distinct()


def lossless_refresh(wh: Warehouse, raw: RawTables, since=None) -> dict[str, DataFrame]:
    """Refresh history, user totals and dimension losslessly from ``raw``.

    ``since`` is the load time from which rows are new; the stored tables
    must reflect every row loaded before it.  ``None`` (or empty tables)
    builds them in full.
    """
    if since is not None and not wh.exists(HISTORY):
        since = None
    # Stored history reflects every row loaded before ``since``, so only
    # later rows can carry new event keys.
    new_rows = raw if since is None else raw.loaded_from(since)
    incremental.refresh_event_history_lossless(wh.store, wh.name(HISTORY), new_rows, wh.namespace, wh.load_ts)
    history = wh.read(HISTORY, EVENT_HISTORY)
    user_tx = incremental.refresh_user_transactions_lossless(
        wh.store, wh.name(USER_TX), raw, since, wh.namespace, wh.load_ts
    )
    hub = wh.hub_view(raw.created)
    touched = None if since is None else lifecycle_accounts_since(raw, since)
    dim = incremental.refresh_dimension_lossless(
        wh.store, wh.name(DIM), history, staging.packed_hub(raw.created), touched, wh.load_ts)
    return {HUB: hub, HISTORY: history, USER_TX: user_tx, DIM: dim}


def lossless_active_users_refresh(wh: Warehouse, raw: RawTables, cutoff, first_end, second_end) -> DataFrame:
    """Documented metric stored for ``first_end`` from rows before ``cutoff``,
    then refreshed losslessly and merged for ``second_end``."""
    early = raw.loaded_before(cutoff)
    rel = lossless_refresh(wh, early)
    merge_by_date(
        wh, FACT, metrics.active_users_7d_documented(rel[USER_TX], rel[HISTORY], staging.packed_hub(early.created), first_end, load_ts=wh.load_ts),
        ACTIVE_USERS_DOCUMENTED,
    )
    rel = lossless_refresh(wh, raw, since=cutoff)
    rows = metrics.active_users_7d_documented(rel[USER_TX], rel[HISTORY], staging.packed_hub(raw.created), second_end, load_ts=wh.load_ts)
    return merge_by_date(wh, FACT, rows, ACTIVE_USERS_DOCUMENTED)


PROGRESS = "_last_completed_day"


# -------------------------------------------------------------------- replays


def load_days(raw: RawTables) -> list[dt.date]:
    """Distinct landing days of all four tables, in order (a small list)."""
    days = None
    for df in raw.by_name().values():
        part = df.select(F.to_date("loaded_ts").alias("d"))
        days = part if days is None else days.unionByName(part)
    rows = days.where(F.col("d").isNotNull()).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


#: Before every landing day.
NO_DAY = dt.date(1970, 1, 1)


def _days_after(raw: RawTables, last: dt.date | None) -> tuple[list[dt.date], RawTables]:
    """Landing days after ``last``, and every row that lands up to the last of them."""
    days = [day for day in load_days(raw) if last is None or day > last]
    return days, raw.loaded_before((days[-1] if days else last or NO_DAY) + dt.timedelta(days=1))


CHANGELOG_KEYS = {HISTORY: ["unique_event_id"], USER_TX: ["user_id_hashed", "transaction_date"], DIM: ["account_id_hashed"]}


def replayed_state(wh: Warehouse, relation: str, day: dt.date | None = None) -> DataFrame:
    """A relation after the replayed landing day ``day`` (the last one by default)."""
    runs = json.loads(wh.store.read_text(wh.name(PROGRESS)))
    changes, after = None, NO_DAY
    for run in runs:
        upto = dt.date.fromisoformat(run["last_day"])
        part = wh.store.read(wh.name(f"{relation}_changelog"), run["versions"][relation]).where(
            (F.col(replay.DAY) > F.lit(after)) & (F.col(replay.DAY) <= F.lit(upto)))
        changes, after = part if changes is None else changes.unionByName(part), upto
    return replay.state_as_of(changes, CHANGELOG_KEYS[relation], day)


def replay_lossless(wh: Warehouse, raw: RawTables, stop_after: int | None = None) -> DataFrame:
    """Replay landing days in order as changelogs; return the final dimension.

    One pass tags every change of the history, the user totals and the
    dimension with the landing day on which it takes effect.  Then each day is
    committed on its own: one small record names the day and the changelog
    versions it belongs to, so the three relations always move together.  A
    stopped replay continues after the last recorded day; versions that no
    record names are never read.  After the last day each relation is also
    stored as a table, equal to a full rebuild.  ``stop_after`` ends the run
    after that many days, as a scheduler with a time limit would.
    """
    done = wh.store.read_text(wh.name(PROGRESS))
    runs = json.loads(done) if done else []
    days, landed = _days_after(raw, dt.date.fromisoformat(runs[-1]["last_day"]) if runs else None)
    if days or not runs:
        history = replay.history_changelog(landed, wh.namespace, wh.load_ts)
        changes = {
            HISTORY: history,
            USER_TX: replay.user_totals_changelog(landed, wh.namespace, wh.load_ts),
            DIM: replay.dimension_changelog(history, landed.created, wh.load_ts),
        }
        new = F.col(replay.DAY) > F.lit(dt.date.fromisoformat(runs[-1]["last_day"]) if runs else NO_DAY)
        runs.append({"versions": {
            relation: wh.store.overwrite(wh.name(f"{relation}_changelog"), log.where(new)) for relation, log in changes.items()}})
        for day in days[:stop_after] or [NO_DAY]:
            runs[-1]["last_day"] = day.isoformat()
            wh.store.write_text(wh.name(PROGRESS), json.dumps(runs), number=day.toordinal())
    if stop_after is None or stop_after >= len(days):
        for relation, schema in ((HISTORY, EVENT_HISTORY), (USER_TX, USER_TRANSACTIONS), (DIM, ACCOUNT_DIMENSION)):
            wh.overwrite(relation, replayed_state(wh, relation).select(*schema.fieldNames()))
        return wh.read(DIM, ACCOUNT_DIMENSION)
    return replayed_state(wh, DIM)


def _merge_day(wh: Warehouse, relation: str, target: DataFrame, batch: DataFrame, merge: dict, facts: dict, version: int):
    """Store one day's merge as ``version``; the table, and its facts unless rows were replaced.

    Most days only bring new accounts, which are added without a join.
    """
    if merge["matched"]:
        merged, facts = upsert_by_key(target, batch, ["account_id_hashed"], check_ambiguous=False), None
    else:
        merged, facts = target.unionByName(batch), incremental.raised(facts, merge)
    wh.store.overwrite(wh.name(relation), merged, version)
    return wh.store.read(wh.name(relation), version, target.schema), facts


def replay_as_written(wh: Warehouse, raw: RawTables) -> DataFrame:
    """Replay landing days in order through the as-written refreshes.

    The first day builds the tables in full.  Each later day merges new events
    into the history, then refreshes the dimension from the stored history.
    A day writes its own version of a table from the version before, so a day
    repeated after a stop gives the same tables.

    An ambiguous merge leaves its table unchanged.  For the history, the same
    rows then meet the same marks on every later day, so it never changes again,
    nor does the dimension built from it: the replay of both ends there and the
    day is kept as ``replay_stopped``.  User totals depend on landing days only
    and come from one pass over their changelog.
    """
    days, landed = _days_after(raw, None)
    totals = replay.user_totals_changelog(landed, wh.namespace, wh.load_ts)
    wh.overwrite(USER_TX, replay.totals_as_written(stored_once(wh, "landed_totals", totals)))
    events = stored_once(wh, "landed_events", replay.landed_events(landed, wh.namespace, wh.load_ts))
    owners = stored_once(wh, "landed_owners", replay.landed_owners(landed.created))
    progress = wh.name("_as_written_last_day")
    done = wh.store.read_text(progress)
    last = dt.date.fromisoformat(done) if done else None
    if wh.store.read_text(wh.name("replay_stopped")):
        days = []

    def before(relation: str, version: int) -> DataFrame:
        newest = max(v for v in wh.store.versions(wh.name(relation)) if v < version)
        return wh.store.read(wh.name(relation), newest)

    history_facts = dimension_facts = None
    history = dim = None
    for version, day in enumerate(days):
        if last is not None and day <= last:
            continue
        known = F.col(replay.DAY) <= F.lit(day)
        hub = owners.where(known)
        if version == 0:
            wh.store.overwrite(wh.name(HISTORY), events.where(known).select(*EVENT_HISTORY.fieldNames()), 0)
            history = wh.store.read(wh.name(HISTORY), 0)
            wh.store.overwrite(wh.name(DIM), dimension.account_dimension(history, hub, wh.load_ts), 0)
            dim = wh.store.read(wh.name(DIM), 0)
        else:
            if history is None:
                history, dim = before(HISTORY, version), before(DIM, version)
            history_facts = history_facts or incremental.history_facts(history)
            dimension_facts = dimension_facts or incremental.dimension_facts(dim)
            batch = incremental.later_events(events.where(known), history_facts).select(*EVENT_HISTORY.fieldNames())
            merge = incremental.inspect_merge(history, batch, "account_id_hashed")
            if merge["ambiguous"]:
                wh.store.write_text(wh.name("replay_stopped"), day.isoformat())
                break
            if merge["rows"]:
                history, history_facts = _merge_day(wh, HISTORY, history, batch, merge, history_facts, version)
                batch = incremental.dimension_batch(dim, history, hub, dimension_facts, wh.load_ts)
                merge = incremental.inspect_merge(dim, batch, "account_id_hashed")
                if merge["rows"] and not merge["ambiguous"]:
                    dim, dimension_facts = _merge_day(wh, DIM, dim, batch, merge, dimension_facts, version)
        wh.store.write_text(progress, day.isoformat(), number=day.toordinal())
    if not wh.exists(DIM):  # nothing ever landed
        wh.overwrite(HISTORY, events.select(*EVENT_HISTORY.fieldNames()))
        wh.overwrite(DIM, dimension.account_dimension(wh.read(HISTORY), owners, wh.load_ts))
    return wh.read(DIM, ACCOUNT_DIMENSION)


def stored_once(wh: Warehouse, relation: str, df: DataFrame) -> DataFrame:
    """``df`` written as a new version of ``relation`` and read back."""
    version = wh.store.overwrite(wh.name(relation), df)
    return wh.store.read(wh.name(relation), version, df.schema)
