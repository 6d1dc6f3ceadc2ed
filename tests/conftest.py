"""Shared fixtures: a local Spark session and small hand-built tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import configure
from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-tests-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required for data tests)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(month: int, day: int, hour: int = 0, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2020, month, day, hour, minute, 0, micro)


def d(month: int, day: int) -> dt.date:
    return dt.date(2020, month, day)


LOAD = dt.datetime(2020, 8, 13, 1, 0)

# Hand-made lifecycle of eight accounts (ids a1..a8, users u1..u7), all in
# 2020.  Made up for the tests; each row exercises one rule:
# a1 never closed; a2 closed while still active; a3 closed then reopened;
# a4 closed, reopened and closed again; a5 stays open while its owner's
# a6 closes at midnight; a7 is created at midnight with no type; a8 is
# created just after midnight with a millisecond fraction.
CREATED = [
    ("a1", "u1", "retail", ts(8, 1, 9)),
    ("a2", "u2", "retail", ts(8, 1, 9)),
    ("a3", "u3", "retail", ts(8, 1, 9)),
    ("a4", "u4", "retail", ts(8, 1, 9)),
    ("a5", "u5", "retail", ts(8, 1, 9)),
    ("a6", "u5", "savings", ts(8, 2, 9)),
    ("a7", "u6", None, ts(8, 10)),
    ("a8", "u7", "retail", ts(8, 10, 0, 0, 120_000)),
]
CLOSED = [
    ("a2", ts(8, 8, 12)),
    ("a3", ts(8, 3, 10)),
    ("a4", ts(8, 2, 10)),
    ("a4", ts(8, 10, 15)),
    ("a6", ts(8, 9)),
]
REOPENED = [("a3", ts(8, 7, 10)), ("a4", ts(8, 4, 10))]
# (account, date, count); 07-30 and 08-13 fall outside every window and a9
# is an unknown account.
TRANSACTIONS = [
    ("a1", dt.date(2020, 7, 30), 1),
    ("a1", dt.date(2020, 7, 31), 2),
    ("a1", d(8, 12), 1),
    ("a2", d(8, 5), 3),
    ("a3", d(8, 8), 1),
    ("a4", d(8, 6), 0),
    ("a5", d(8, 7), 2),
    ("a6", d(8, 7), 4),
    ("a7", d(8, 13), 1),
    ("a9", d(8, 7), 5),
]


def make_raw(spark, created=CREATED, closed=CLOSED, reopened=REOPENED, transactions=TRANSACTIONS, load=LOAD) -> RawTables:
    """RawTables from row lists; rows without a load time get ``load``."""

    def with_load(rows, width):
        return [tuple(r) if len(r) > width else tuple(r) + (load,) for r in rows]

    return RawTables(
        created=spark.createDataFrame(with_load(created, 4), RAW_SCHEMAS["account_created"]),
        closed=spark.createDataFrame(with_load(closed, 2), RAW_SCHEMAS["account_closed"]),
        reopened=spark.createDataFrame(with_load(reopened, 2), RAW_SCHEMAS["account_reopened"]),
        transactions=spark.createDataFrame(with_load(transactions, 3), RAW_SCHEMAS["account_transactions"]),
    )


@pytest.fixture()
def hand_raw(spark) -> RawTables:
    return make_raw(spark)


def rows_of(df, *cols, order=None):
    """Rows of ``df`` as sorted tuples of the given columns."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def shuffles(df) -> int:
    """How often the plan of ``df`` deals rows out by a key."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().count("Exchange hashpartitioning")
