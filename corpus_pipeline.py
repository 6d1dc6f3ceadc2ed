"""From raw documents to token ids: the corpus stages in order.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but
the last return the columns of ``docs``.  ``run`` writes the result of each
stage as Parquet on the shared storage and reads it back for the next, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pairs, fingerprints, jobs, lines, outliers, passages
from ledgerflow.llm.tables import corpus_table, stored

#: Documents that make a repeated line boilerplate.
BOILERPLATE_DOCS = 10
#: Documents that a Python worker receives at once; long texts would fill its memory at more.
BATCH_DOCS = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCS))
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def reject_outliers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return outliers.drop_outliers(docs)


@in_small_batches
def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents repeat; small groups of copies are left to the next stage."""
    return lines.remove_repeated_lines(docs, BOILERPLATE_DOCS).withColumn("n_chars", F.length("text"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return fingerprints.drop_near_duplicates(docs)


@in_small_batches
def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return passages.remove_passages(docs, corpus_table(spark, data_dir, "benchmark")).withColumn("n_chars", F.length("text"))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token ids."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(jobs.rank_file()))


STAGES = [
    ("quality rules", reject_outliers),
    ("line dedup", remove_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
