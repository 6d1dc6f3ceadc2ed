"""Structured Streaming refreshes of the stored relations.

The landing tables are read as file streams.  Results never depend on how
rows are split into micro-batches or on their order, and a restarted
query neither loses nor double-counts rows:

- ``event_history_stream`` keys every event and drops repeats with a
  streaming ``dropDuplicates`` on the event key (state in the state store,
  RocksDB-backed where the session allows), appending to a Parquet file
  sink whose commit log makes the output exactly-once;
- the other streams use ``foreachBatch``.  Each micro-batch first archives
  its rows as segment ``batch_id + 1`` of per-table archive tables, then
  brings the stored relation up to date: user totals by what the batch adds
  to them, accounts and dates by recomputing those the batch touches.  Every write names
  its segment or version after the batch id, so a replayed batch rewrites
  the same files with the same content.

The archive is the stream's own durable copy of what has landed; it is what
lets a transaction that lands before its account's creation row be counted
once that row arrives, however late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, date_spine
from ledgerflow.operators.events import keyed_events
from ledgerflow.operators.owners import added_owner_daily, attach_owner_daily
from ledgerflow.operators.skew import salted_join
from ledgerflow.plans import incremental, metrics, pipeline, staging
from ledgerflow.sources.quarantine import QUARANTINE_COLUMNS, known_accounts
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import ACCOUNT_DIMENSION, EVENT_HISTORY, RAW_SCHEMAS, USER_TRANSACTIONS
from ledgerflow.sources.store import TableStore, upsert_by_key
from ledgerflow.streaming.landing import landing_stream, read_stream, split_landing

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless the session chose otherwise."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None) or spark.conf.get(STATE_PROVIDER_CONF).endswith(
        "HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB)


# ------------------------------------------------------------------- archive


class Archive:
    """Per-batch segments of the landing tables (segment = batch id + 1)."""

    def __init__(self, store: TableStore, names: list[str]):
        self.store = store
        self.names = names
        spark = store.spark
        for name in names:
            if not store.exists(self._table(name)):
                store.overwrite(self._table(name), spark.createDataFrame([], RAW_SCHEMAS[name]), version=0)

    @staticmethod
    def _table(name: str) -> str:
        return f"archive_{name}"

    def write(self, batch: RawTables, segment: int) -> None:
        tables = batch.by_name()
        for name in self.names:
            self.store.append(self._table(name), tables[name], segment)

    def upto(self, segment: int) -> RawTables:
        spark = self.store.spark
        tables = {}
        for name in RAW_SCHEMAS:
            if name in self.names:
                tables[name] = self.store.read(self._table(name), schema=RAW_SCHEMAS[name], below_segment=segment + 1)
            else:
                tables[name] = spark.createDataFrame([], RAW_SCHEMAS[name])
        return RawTables(
            created=tables["account_created"],
            closed=tables["account_closed"],
            reopened=tables["account_reopened"],
            transactions=tables["account_transactions"],
        )


def _foreach_batch(
    spark: SparkSession,
    paths: dict[str, str],
    checkpoint: str,
    handler,
    max_files_per_trigger: int | None,
    trigger_once: bool = True,
) -> None:
    stream = landing_stream(spark, paths, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    _run(writer.start())


def _with_batch(batch_df: DataFrame, fn) -> None:
    cached = batch_df.persist()
    try:
        fn(cached)
    finally:
        cached.unpersist()


# ------------------------------------------------------------- the streams


def event_history_stream(
    spark: SparkSession,
    paths: dict[str, str],
    output: str,
    checkpoint: str,
    namespace: str = "raw",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct lifecycle event once to a Parquet sink at ``output``."""
    _prefer_rocksdb(spark)
    logs = {name: read_stream(spark, path, name, max_files_per_trigger) for name, path in paths.items()}
    events = keyed_events(logs, namespace).where(F.col("unique_event_id").isNotNull())
    query = (
        events.dropDuplicates(["unique_event_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    _run(query)
    return spark.read.schema(EVENT_HISTORY).parquet(output)


TOTAL_CHANGES = "streamed_user_total_changes"


def add_batch_to_totals(wh: pipeline.Warehouse, archive: Archive, segment: int) -> tuple[DataFrame, DataFrame]:
    """Add an archived micro-batch to the stored user totals; (totals, what the batch added to each user-day).

    The first micro-batch handled here builds the totals from the whole archive and records
    the version it writes.  Each later one writes the version after that of the batch before
    it, so a repeated micro-batch finds its version written and is not counted twice.
    """
    table, changes = wh.name(pipeline.USER_TX), wh.name(TOTAL_CHANGES)
    started = wh.store.read_text(f"{changes}_start")
    if started is None:
        latest = wh.store.latest(table)
        started = f"{segment} {0 if latest is None else latest + 1}"
        wh.store.write_text(f"{changes}_start", started)
    first_segment, first_version = map(int, started.split())
    version = first_version + segment - first_segment
    upto = archive.upto(segment)
    if segment == first_segment:
        added = attach_owner_daily(upto.transactions, upto.created)
    else:
        new, earlier = archive_segment(archive, segment), archive.upto(segment - 1)
        added = added_owner_daily(new.transactions, new.created, earlier.transactions, earlier.created)
    if not wh.store.exists(changes):
        wh.store.overwrite(changes, wh.spark.createDataFrame([], added.schema), version=0)
    wh.store.append(changes, added, segment)
    added = wh.store.read_segment(changes, segment, added.schema)
    totals = staging.finish_user_totals(added, wh.namespace, wh.load_ts)
    if segment > first_segment:
        totals = incremental.add_to_totals(wh.store.read(table, version - 1, USER_TRANSACTIONS), totals)
    wh.store.overwrite(table, totals, version)
    return wh.store.read(table, version, USER_TRANSACTIONS), added


def user_daily_totals_stream(
    wh: pipeline.Warehouse,
    paths: dict[str, str],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-user daily totals current as transactions and creations land."""
    spark = wh.spark
    archive = Archive(wh.store, ["account_created", "account_transactions"])

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        def work(batch: DataFrame) -> None:
            archive.write(split_landing(batch), batch_id + 1)
            add_batch_to_totals(wh, archive, batch_id + 1)

        _with_batch(batch_df, work)

    _foreach_batch(spark, paths, checkpoint, handle, max_files_per_trigger)
    return wh.read(pipeline.USER_TX, USER_TRANSACTIONS)


def archive_segment(archive: Archive, segment: int) -> RawTables:
    """The rows one micro-batch archived."""
    spark = archive.store.spark
    tables = {}
    for name in RAW_SCHEMAS:
        if name in archive.names:
            tables[name] = archive.store.read_segment(Archive._table(name), segment, schema=RAW_SCHEMAS[name])
        else:
            tables[name] = spark.createDataFrame([], RAW_SCHEMAS[name])
    return RawTables(
        created=tables["account_created"],
        closed=tables["account_closed"],
        reopened=tables["account_reopened"],
        transactions=tables["account_transactions"],
    )


def account_state_stream(
    wh: pipeline.Warehouse,
    paths: dict[str, str],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the documented dimension current as lifecycle events land."""
    spark = wh.spark
    names = ["account_created", "account_closed", "account_reopened"]
    archive = Archive(wh.store, names)
    history_table = wh.name(pipeline.HISTORY)
    if not wh.exists(pipeline.HISTORY):
        wh.store.overwrite(history_table, spark.createDataFrame([], EVENT_HISTORY), version=0)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        def work(batch: DataFrame) -> None:
            seg = batch_id + 1
            archive.write(split_landing(batch), seg)
            new = archive_segment(archive, seg)
            incremental.refresh_event_history_lossless(wh.store, history_table, new, wh.namespace, wh.load_ts, segment=seg)
            history = wh.read(pipeline.HISTORY, EVENT_HISTORY)
            hub = wh.hub_view(archive.upto(seg).created)
            touched = None
            for df in (new.created, new.closed, new.reopened):
                part = df.select("account_id_hashed")
                touched = part if touched is None else touched.unionByName(part)
            incremental.refresh_dimension_lossless(
                wh.store, wh.name(pipeline.DIM), history, hub, touched if wh.exists(pipeline.DIM) else None, wh.load_ts
            )

        _with_batch(batch_df, work)

    _foreach_batch(spark, paths, checkpoint, handle, max_files_per_trigger)
    return wh.read(pipeline.DIM, ACCOUNT_DIMENSION)


def active_users_stream(
    wh: pipeline.Warehouse,
    paths: dict[str, str],
    checkpoint: str,
    start: dt.date | str = metrics.SPAN_START,
    end: dt.date | str = metrics.SPAN_END,
    window_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the daily active-user series current, revising past dates for late rows.

    Each micro-batch is added to the user totals.  Then only the dates it can
    affect are recomputed: from the earliest user-day that it added to
    through the latest plus the window, clipped to the span.
    """
    spark = wh.spark
    start, end = as_date(start), as_date(end)
    archive = Archive(wh.store, ["account_created", "account_transactions"])
    series = "active_users_daily_series"
    if not wh.exists(series):
        zeros = date_spine(spark, start, end).select("date_key", F.lit(0).cast("long").alias("active_users_count"))
        wh.overwrite(series, zeros)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        def work(batch: DataFrame) -> None:
            seg = batch_id + 1
            archive.write(split_landing(batch), seg)
            totals, added = add_batch_to_totals(wh, archive, seg)
            bounds = added.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
            if bounds["lo"] is None:
                return
            lo = max(start, bounds["lo"])
            hi = min(end, bounds["hi"] + dt.timedelta(days=window_days - 1))
            if lo > hi:
                return
            fresh = metrics.active_users_by_day(totals, lo, hi, window_days)
            merged = upsert_by_key(wh.read(series), fresh, ["date_key"], check_ambiguous=False)
            wh.overwrite(series, merged)

        _with_batch(batch_df, work)

    _foreach_batch(spark, paths, checkpoint, handle, max_files_per_trigger)
    return wh.read(series)


def quarantine_stream(
    wh: pipeline.Warehouse,
    paths: dict[str, str],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route landing rows to quarantine or pass them on, exactly once each.

    Rows without an id or a time are quarantined for good.  Rows naming an
    account without a creation row wait in a pending table and are passed
    on in the micro-batch in which that creation row lands.  Passed rows are
    written as segment ``batch_id + 1`` of a ``passed_<table>`` table.
    """
    spark = wh.spark
    final, pending, known_table = "quarantine_final", "quarantine_pending", "known_accounts"
    wide_cols = ["source", "account_id_hashed", "user_id_hashed", "account_type", "event_time", "date", "transactions_num", "loaded_ts"]
    if not wh.exists(known_table):
        wh.store.overwrite(wh.name(known_table), spark.createDataFrame([], "account_id_hashed string"), version=0)

    def quarantine_rows(df: DataFrame) -> DataFrame:
        event_time = F.coalesce(F.col("event_time"), F.col("date").cast("timestamp_ntz"))
        return df.select("source", "reason", "account_id_hashed", event_time.alias("event_time"), "loaded_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seg = batch_id + 1
        creations = batch.where((F.col("source") == "account_created") & F.col("account_id_hashed").isNotNull())
        wh.store.append(wh.name(known_table), creations.select("account_id_hashed").distinct(), seg)
        known = known_accounts(wh.store.read(wh.name(known_table), below_segment=seg + 1))
        rows = batch.select(*wide_cols)
        if seg - 1 in wh.store.versions(wh.name(pending)):
            rows = rows.unionByName(wh.store.read(wh.name(pending), version=seg - 1).select(*wide_cols))
        time_col = F.coalesce(F.col("event_time"), F.col("date").cast("timestamp_ntz"))
        reason = (
            F.when(F.col("account_id_hashed").isNull(), F.lit("null_account"))
            .when(time_col.isNull(), F.lit("null_time"))
            .when((F.col("source") != "account_created") & F.col("_known").isNull(), F.lit("unknown_account"))
        )
        # New and waiting rows meet the known accounts once; every table below is filled from that join.
        checked = salted_join(rows, known, "account_id_hashed", "left").select(*wide_cols, reason.alias("reason")).persist()
        try:
            wh.store.overwrite(wh.name(pending), checked.where(F.col("reason") == "unknown_account"), version=seg)
            wh.store.append(
                wh.name(final), quarantine_rows(checked.where(F.col("reason").isin("null_account", "null_time"))), seg
            )
            for name in RAW_SCHEMAS:
                passed = checked.where(F.col("reason").isNull() & (F.col("source") == name))
                wh.store.append(wh.name(f"passed_{name}"), passed.select(*wide_cols), seg)
        finally:
            checked.unpersist()

    for table in [final] + [f"passed_{n}" for n in RAW_SCHEMAS]:
        if not wh.exists(table):
            schema = "source string, reason string, account_id_hashed string, event_time timestamp_ntz, loaded_ts timestamp_ntz"
            if table != final:
                schema = ", ".join(
                    ["source string", "account_id_hashed string", "user_id_hashed string", "account_type string",
                     "event_time timestamp_ntz", "date date", "transactions_num bigint", "loaded_ts timestamp_ntz"]
                )
            wh.store.overwrite(wh.name(table), spark.createDataFrame([], schema), version=0)
    _foreach_batch(spark, paths, checkpoint, handle, max_files_per_trigger)
    held = wh.read(final).select(*QUARANTINE_COLUMNS)
    if wh.exists(pending):
        held = held.unionByName(quarantine_rows(wh.read(pending)).select(*QUARANTINE_COLUMNS))
    return held


def passed_rows(wh: pipeline.Warehouse, name: str) -> DataFrame:
    """Rows of landing table ``name`` that the quarantine stream passed on."""
    return wh.read(f"passed_{name}")


__all__ = [
    "event_history_stream",
    "user_daily_totals_stream",
    "account_state_stream",
    "active_users_stream",
    "quarantine_stream",
    "passed_rows",
]
