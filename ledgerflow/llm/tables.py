"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared storage and read it back.

    Later jobs start from the files, so a lost executor repeats one step
    only, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def keeps_columns(change: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give back all columns of the documents, whatever their names.

    ``change`` sees ``doc_id``, ``text``, ``lang`` and ``source``, and every other column under a
    name that no operator uses.
    """
    seen = ("doc_id", "text", "lang", "source")

    @wraps(change)
    def changed(docs: DataFrame, *args, **options) -> DataFrame:
        names = {name: name if name in seen else f"own_column_{i}" for i, name in enumerate(docs.columns)}
        renamed = docs.select(*[F.col(f"`{name}`").alias(new) for name, new in names.items()])
        return change(renamed, *args, **options).select(*[F.col(new).alias(name) for name, new in names.items()])

    return changed
