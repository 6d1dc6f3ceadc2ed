"""Attaching owners to account-grain rows.

The transaction feed is the largest table, so it is shuffled as rarely as possible:
once to meet the owners of its accounts, and once for the totals of users.  One hot
account holds about a tenth of the rows.  The feed enters the join as it is read, so
adaptive execution can split such an account over several tasks.

Ids are packed while rows are dealt out, because they are most of each row.  Totals are
dealt by user alone: the join leaves the rows of an account side by side, so its user's id
compresses to little in the shuffle, and again in the stored table.

Creation rows are counted per (account, user) before the join: pairing with k equal
creation rows multiplies a row's count by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerflow.functions.keys import packed_id, unpacked_id

IDS = ("account_id_hashed", "user_id_hashed")


def packed_ids(df: DataFrame) -> DataFrame:
    """``df`` with its account and user ids packed; those that are already stay so."""
    return df.withColumns({name: packed_id(name) for name in IDS if name in df.columns and df.schema[name].dataType != BinaryType()})


def unpacked_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({name: unpacked_id(name) for name in IDS if name in df.columns})


def account_day_sums(transactions: DataFrame) -> DataFrame:
    """(account_id_hashed, date, day_sum, day_rows) for non-NULL accounts."""
    return unpacked_ids(
        packed_ids(transactions.where(F.col("account_id_hashed").isNotNull()))
        .groupBy("account_id_hashed", "date")
        .agg(F.sum("transactions_num").alias("day_sum"), F.count(F.lit(1)).alias("day_rows"))
    )


def owners(created: DataFrame, *extra: str) -> DataFrame:
    """Creation rows reduced to (account, user, ...extra) with their multiplicity.

    A creation row repeated k times pairs k times with each transaction, so
    the multiplicity is kept in ``pairs`` instead of being de-duplicated away.
    """
    cols = ["account_id_hashed", "user_id_hashed", *extra]
    return (
        created.where(F.col("account_id_hashed").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def _with_owners(transactions: DataFrame, created: DataFrame, *extra: str) -> DataFrame:
    rows = transactions.where(F.col("account_id_hashed").isNotNull()).select("account_id_hashed", "date", "transactions_num")
    return packed_ids(rows).join(owners(packed_ids(created), *extra), "account_id_hashed", "inner")


def _user_day_sums(pairs: DataFrame, *extra: str) -> DataFrame:
    parts = pairs.select("user_id_hashed", "date", *extra, (F.col("transactions_num") * F.col("pairs")).alias("total_transactions"))
    return unpacked_ids(parts.repartition("user_id_hashed").groupBy("user_id_hashed", "date", *extra).agg(
        F.sum("total_transactions").alias("total_transactions")
    ))


def owner_day_parts(transactions: DataFrame, created: DataFrame) -> DataFrame:
    """(user_id_hashed, date, total_transactions) per (transaction, creation) pair, ids packed.

    The sums per user and date are those of :func:`attach_owner_daily`.
    """
    return _with_owners(transactions, created).select(
        "user_id_hashed", "date", (F.col("transactions_num") * F.col("pairs")).alias("total_transactions"))


def attach_owner_daily(transactions: DataFrame, created: DataFrame, *extra: str) -> DataFrame:
    """Per (user, date, ...extra): the sum over all (transaction, creation) pairs.

    Equivalent to an inner equi-join of every transaction row with every
    creation row of the same non-NULL account, then ``SUM(transactions_num)``
    per (user, date).  Transactions of unknown accounts drop out.
    """
    return _user_day_sums(_with_owners(transactions, created, *extra), *extra)


def added_owner_daily(
    transactions: DataFrame, created: DataFrame, earlier_transactions: DataFrame, earlier_created: DataFrame
) -> DataFrame:
    """What new rows add to the sums of :func:`attach_owner_daily` over the earlier rows.

    New transactions pair with every creation row, earlier ones with the new creation rows.
    """
    late = _with_owners(earlier_transactions, created)
    return _user_day_sums(_with_owners(transactions, earlier_created.unionByName(created)).unionByName(late))
