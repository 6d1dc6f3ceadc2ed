"""Key membership and stored high-water marks.

SQL's ``IN`` and ``NOT IN`` against a stored table, and scalar subqueries
that look up a stored maximum, written as equi-joins that the planner can
shuffle or broadcast by size.  ``NOT IN`` keeps SQL's NULL rule: nothing
passes if the stored keys contain a NULL, and a NULL key passes only
against an empty table.  That rule needs two scalars of the target, taken
with one single-row aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import ntz_literal


def _stored_keys(target: DataFrame, key: str) -> DataFrame:
    return target.select(key).where(F.col(key).isNotNull()).distinct()


def known_keys(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is stored in ``target`` (SQL ``key IN (SELECT key ...)``)."""
    return rows.join(_stored_keys(target, key), key, "left_semi")


def target_key_facts(target: DataFrame, key: str) -> tuple[bool, bool]:
    """(target is empty, target holds a NULL key), from one single-row aggregate."""
    row = target.agg(F.count(F.lit(1)).alias("n"), F.max(F.col(key).isNull()).alias("has_null")).first()
    return row["n"] == 0, bool(row["has_null"])


def unseen_keys(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not stored, with SQL's NULL-aware ``NOT IN``."""
    empty, has_null = target_key_facts(target, key)
    if empty:
        return rows
    if has_null:
        return rows.where(F.lit(False))
    return rows.where(F.col(key).isNotNull()).join(_stored_keys(target, key), key, "left_anti")


def attach_high_water_mark(
    rows: DataFrame, target: DataFrame, col: str, key: str | None = None, name: str = "mark"
) -> DataFrame:
    """Add the stored maximum of ``col``: per ``key`` (NULL when the key is not
    stored, and NULL keys never match) or over the whole target."""
    if key is None:
        mark = target.agg(F.max(col)).first()[0]
        literal = ntz_literal(mark) if isinstance(mark, dt.datetime) else F.lit(mark)
        return rows.withColumn(name, literal.cast(target.schema[col].dataType))
    marks = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(col).alias(name))
    return rows.join(marks, key, "left")
