"""Landing-table streams.

Each raw table arrives as Parquet files in a landing folder (or any path or
glob the file source accepts).  The streams are read with the declared
schemas, never inferred.  ``landing_stream`` folds the tables into one
stream of a wide row type, so that a single ``foreachBatch`` sink sees the
rows of all of them in one micro-batch; ``split_landing`` turns such a
micro-batch back into :class:`~ledgerflow.sources.readers.RawTables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.readers import RawTables
from ledgerflow.sources.schemas import RAW_SCHEMAS

WIDE = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("account_id_hashed", T.StringType(), True),
        T.StructField("user_id_hashed", T.StringType(), True),
        T.StructField("account_type", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("transactions_num", T.LongType(), True),
        T.StructField("loaded_ts", T.TimestampNTZType(), True),
    ]
)

TIME_COLUMN = {"account_created": "created_ts", "account_closed": "closed_ts", "account_reopened": "reopened_ts"}


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one landing table with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def to_wide(name: str, df: DataFrame) -> DataFrame:
    """Rows of one landing table in the wide row type."""
    cols = set(df.columns)

    def col(c: str, dtype: str) -> F.Column:
        return F.col(c) if c in cols else F.lit(None).cast(dtype)

    time = F.col(TIME_COLUMN[name]) if name in TIME_COLUMN else F.lit(None).cast("timestamp_ntz")
    return df.select(
        F.lit(name).alias("source"),
        col("account_id_hashed", "string").alias("account_id_hashed"),
        col("user_id_hashed", "string").alias("user_id_hashed"),
        col("account_type", "string").alias("account_type"),
        time.alias("event_time"),
        col("date", "date").alias("date"),
        col("transactions_num", "bigint").alias("transactions_num"),
        F.col("loaded_ts"),
    )


def landing_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream carrying the rows of every given landing table."""
    out = None
    for name, path in paths.items():
        part = to_wide(name, read_stream(spark, path, name, max_files_per_trigger))
        out = part if out is None else out.unionByName(part)
    return out


def split_landing(batch: DataFrame) -> RawTables:
    """The four raw tables (possibly empty) of a wide micro-batch."""
    def of(name: str) -> DataFrame:
        return batch.where(F.col("source") == name)

    return RawTables(
        created=of("account_created").select(
            "account_id_hashed", "user_id_hashed", "account_type", F.col("event_time").alias("created_ts"), "loaded_ts"
        ),
        closed=of("account_closed").select("account_id_hashed", F.col("event_time").alias("closed_ts"), "loaded_ts"),
        reopened=of("account_reopened").select("account_id_hashed", F.col("event_time").alias("reopened_ts"), "loaded_ts"),
        transactions=of("account_transactions").select("account_id_hashed", "date", "transactions_num", "loaded_ts"),
    )
