"""Readers of the four raw landing tables.

Each table is read with its declared schema, never inferred, so that a
drifting file fails fast and every job sees the same types.  The scans are
lazy: Catalyst prunes unused columns and pushes filters (the load cutoffs of
the incremental jobs, the date windows of the metric) into the Parquet
reader.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import ntz_literal
from ledgerflow.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from ``path`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def scan_account_created(spark: SparkSession, path: str) -> DataFrame:
    return read_raw(spark, path, "account_created")


def scan_account_closed(spark: SparkSession, path: str) -> DataFrame:
    return read_raw(spark, path, "account_closed")


def scan_account_reopened(spark: SparkSession, path: str) -> DataFrame:
    return read_raw(spark, path, "account_reopened")


def scan_account_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_raw(spark, path, "account_transactions")


def _ts(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return ntz_literal(value)


@dataclass(frozen=True)
class RawTables:
    """The four landing tables, each with its ``loaded_ts`` column."""

    created: DataFrame
    closed: DataFrame
    reopened: DataFrame
    transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Read the four tables named ``<table>.parquet`` below ``data_dir``."""
        return cls(
            created=scan_account_created(spark, table_path(data_dir, "account_created")),
            closed=scan_account_closed(spark, table_path(data_dir, "account_closed")),
            reopened=scan_account_reopened(spark, table_path(data_dir, "account_reopened")),
            transactions=scan_account_transactions(
                spark, table_path(data_dir, "account_transactions")
            ),
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "account_created": self.created,
            "account_closed": self.closed,
            "account_reopened": self.reopened,
            "account_transactions": self.transactions,
        }

    def loaded_before(self, cutoff: dt.datetime | dt.date | str) -> "RawTables":
        """Only the rows that landed strictly before ``cutoff``."""
        return self._where(F.col("loaded_ts") < _ts(cutoff))

    def loaded_from(self, since: dt.datetime | dt.date | str) -> "RawTables":
        """Only the rows that landed at or after ``since``."""
        return self._where(F.col("loaded_ts") >= _ts(since))

    def loaded_between(
        self, start: dt.datetime | dt.date | str, end: dt.datetime | dt.date | str
    ) -> "RawTables":
        """Rows that landed in ``[start, end)``."""
        return self._where((F.col("loaded_ts") >= _ts(start)) & (F.col("loaded_ts") < _ts(end)))

    def _where(self, cond: Column) -> "RawTables":
        return replace(
            self,
            created=self.created.where(cond),
            closed=self.closed.where(cond),
            reopened=self.reopened.where(cond),
            transactions=self.transactions.where(cond),
        )
