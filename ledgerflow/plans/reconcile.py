"""One agreed record per account, and the spellings of account types behind a cleaning rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns that creation rows may disagree on.
SETTLED = ("user_id_hashed", "account_type", "created_ts")


def latest_value(column: str) -> Column:
    """The ``value`` that landed last; of several, the first in byte order.  The smallest of several results is the overall one."""
    age = F.expr("timestampdiff(MICROSECOND, loaded_ts, TIMESTAMP_NTZ'2200-01-01 00:00:00')")
    return F.min(F.when(F.col(column).isNotNull(), F.struct(age.alias("age"), F.col(column).alias("value"))))


def account_master(created: DataFrame) -> DataFrame:
    """One owner, type and creation time per account, and how many of the three its rows disagree on.

    Owner and type come each from the latest delivery that names one; the creation time is the
    latest.  Row order and repeated rows make no difference.
    """
    conflicts = sum(F.coalesce((F.min(c) != F.max(c)).cast("int"), F.lit(0)) for c in SETTLED)
    return created.groupBy("account_id_hashed").agg(
        latest_value("user_id_hashed")["value"].alias("user_id_hashed"), latest_value("account_type")["value"].alias("account_type"),
        F.max("created_ts").alias("created_ts"), conflicts.alias("conflicting_columns"))


def overruled_values(created: DataFrame, master: DataFrame) -> DataFrame:
    """(account_id_hashed, column, value) of every distinct value that the master record does not have."""
    def values(rows: DataFrame) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in SETTLED]))
        return rows.select("account_id_hashed", pairs.alias("v")).select("account_id_hashed", "v.*").where("value IS NOT NULL")

    disputed = master.where("conflicting_columns > 0")
    given = created.join(disputed.select("account_id_hashed"), "account_id_hashed", "left_semi")
    return values(given).distinct().join(values(disputed), ["account_id_hashed", "column", "value"], "left_anti")


def account_type_spellings(created: DataFrame) -> DataFrame:
    """Each account type as delivered, with its trimmed lower-case form and how many spellings share it."""
    space = r"\p{IsWhite_Space}"
    trimmed = F.regexp_replace("raw_type", rf"^{space}+|(?<!{space}){space}+\z", "")
    # Two steps, so that a type with most of the rows is counted by every task.
    types = created.groupBy(F.col("account_type").alias("raw_type"), "account_id_hashed").agg(F.count("*").alias("n")).groupBy("raw_type").agg(
        F.sum("n").alias("creation_rows"), F.count("account_id_hashed").alias("accounts")).withColumn("normalised_type", F.lower(trimmed))
    return types.select(
        "normalised_type", "raw_type", F.count("*").over(Window.partitionBy("normalised_type")).alias("spellings"), "creation_rows", "accounts")


ACCOUNT_MASTER_SQL = """
SELECT account_id_hashed,
       FIRST(user_id_hashed ORDER BY loaded_ts DESC, encode(user_id_hashed)) FILTER (user_id_hashed IS NOT NULL) AS user_id_hashed,
       FIRST(account_type ORDER BY loaded_ts DESC, encode(account_type)) FILTER (account_type IS NOT NULL) AS account_type,
       MAX(created_ts) AS created_ts,
       CAST((COUNT(DISTINCT user_id_hashed) > 1)::INT + (COUNT(DISTINCT account_type) > 1)::INT
            + (COUNT(DISTINCT created_ts) > 1)::INT AS INTEGER) AS conflicting_columns
FROM account_created GROUP BY account_id_hashed
"""

#: The characters of Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
ACCOUNT_TYPE_SPELLINGS_SQL = f"""
SELECT lower(trim(account_type, '{WHITE_SPACE}')) AS normalised_type, account_type AS raw_type,
       COUNT(*) OVER (PARTITION BY lower(trim(account_type, '{WHITE_SPACE}'))) AS spellings,
       COUNT(*) AS creation_rows, COUNT(DISTINCT account_id_hashed) AS accounts
FROM account_created GROUP BY account_type
"""
