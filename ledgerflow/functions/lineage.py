"""Row-level lineage: the ``technical_metadata`` JSON column.

Every built relation carries a JSON object with the load time of the run,
the pipeline that produced it and the source table (or tables).  The load
time is fixed once per run on the driver and enters the plan as a literal,
so all rows of one run agree and the expression stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "raw"

HISTORY_PIPELINE = "dim_account daily"
METRIC_PIPELINE = "fact_7d_active_users"


def run_timestamp(load_ts: dt.datetime | None = None) -> str:
    """ISO-8601 UTC text of the run's load time (now when not given)."""
    if load_ts is None:
        load_ts = dt.datetime.now(dt.timezone.utc)
    elif load_ts.tzinfo is None:
        load_ts = load_ts.replace(tzinfo=dt.timezone.utc)
    return load_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def lineage_single(pipeline: str, source: str | Column, load_ts: dt.datetime | None = None) -> Column:
    """JSON of ``{load_timestamp, pipeline_name, source_table}``."""
    src = source if isinstance(source, Column) else F.lit(source)
    return F.to_json(
        F.struct(
            F.lit(run_timestamp(load_ts)).alias("load_timestamp"),
            F.lit(pipeline).alias("pipeline_name"),
            src.alias("source_table"),
        )
    )


def lineage_multi(pipeline: str, sources: list[str], load_ts: dt.datetime | None = None) -> Column:
    """JSON of ``{load_timestamp, pipeline_name, source_tables: [...]}``."""
    return F.to_json(
        F.struct(
            F.lit(run_timestamp(load_ts)).alias("load_timestamp"),
            F.lit(pipeline).alias("pipeline_name"),
            F.array(*[F.lit(s) for s in sources]).alias("source_tables"),
        )
    )


def qualified(namespace: str, table: str) -> str:
    return f"{namespace}.{table}"
