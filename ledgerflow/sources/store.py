"""Stored relations: views, versioned Parquet tables and keyed upserts.

Plain Parquet has no ``MERGE`` and a folder cannot be overwritten while a
plan still reads it.  A stored table is therefore a folder of versions::

    <root>/<table>/v=0000000007/seg=0000000000/part-*.parquet
                               /seg=0000000001/...

An overwrite writes the next version; an append adds a segment to the
current version.  Spark's output committer writes ``_SUCCESS`` only when a
write job commits, and readers take the newest version and only segments
with that marker.  A failed or interrupted write therefore leaves the
previous state readable, and re-running it is safe.  Writes of a given
version or segment number are idempotent (a committed one is kept), which
the restartable replays and the stream sinks rely on.  A committed folder
is never overwritten; the only deletion is ``discard``, which removes a
version right after its own write failed a check.

Listing uses the Hadoop ``FileSystem`` of the path, so the same code works on
a local disk, HDFS or an object store.  One writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v="
SEGMENT_PREFIX = "seg="
SUCCESS = "_SUCCESS"


class MergeAmbiguityError(RuntimeError):
    """A stored row matched two or more batch rows; nothing was written."""


def _fmt(n: int) -> str:
    return f"{n:010d}"


@dataclass
class TableStore:
    """Versioned Parquet tables below ``root``."""

    spark: SparkSession
    root: str

    # -------------------------------------------------------------- listing

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _children(self, path: str, prefix: str) -> list[int]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                try:
                    out.append(int(name[len(prefix):]))
                except ValueError:
                    continue
        return sorted(out)

    def _committed(self, path: str) -> bool:
        fs, p = self._fs_path(f"{path}/{SUCCESS}")
        return fs.exists(p)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{VERSION_PREFIX}{_fmt(version)}"

    def segments(self, name: str, version: int) -> list[int]:
        vpath = self.version_path(name, version)
        return [s for s in self._children(vpath, SEGMENT_PREFIX) if self._committed(f"{vpath}/{SEGMENT_PREFIX}{_fmt(s)}")]

    def versions(self, name: str) -> list[int]:
        """Versions whose first segment committed."""
        return [v for v in self._children(self.table_path(name), VERSION_PREFIX) if 0 in self.segments(name, v)]

    def latest(self, name: str) -> int | None:
        """The newest version whose first segment committed.

        Versions are probed newest first, so the cost does not grow with the
        number of versions a table has accumulated.
        """
        for v in reversed(self._children(self.table_path(name), VERSION_PREFIX)):
            if self._committed(f"{self.version_path(name, v)}/{SEGMENT_PREFIX}{_fmt(0)}"):
                return v
        return None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    # ---------------------------------------------------------- read, write

    def read(
        self,
        name: str,
        version: int | None = None,
        schema: T.StructType | None = None,
        below_segment: int | None = None,
    ) -> DataFrame:
        """The committed segments of a version (the newest by default).

        ``below_segment`` keeps only earlier segments, which is what a replay
        of that segment must compare against.
        """
        if version is None:
            version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {name} below {self.root}")
        vpath = self.version_path(name, version)
        segs = [s for s in self.segments(name, version) if below_segment is None or s < below_segment]
        paths = [f"{vpath}/{SEGMENT_PREFIX}{_fmt(s)}" for s in segs]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_segment(self, name: str, segment: int, schema: T.StructType | None = None) -> DataFrame:
        """One committed segment of the newest version."""
        version = self.latest(name)
        path = f"{self.version_path(name, version)}/{SEGMENT_PREFIX}{_fmt(segment)}"
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def _write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a version or segment folder.

        A folder that already committed belongs to an earlier attempt of the
        same deterministic write (a replayed batch or day), so it is kept as
        it is.  Only a folder left uncommitted by a failed attempt is
        replaced.  Ids are hashes, which Zstandard shortens and Snappy does not.
        """
        if self._committed(path):
            return
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)

    def overwrite(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or as the given version) and return it."""
        if version is None:
            latest = self._children(self.table_path(name), VERSION_PREFIX)
            version = (latest[-1] + 1) if latest else 0
        self._write(df, f"{self.version_path(name, version)}/{SEGMENT_PREFIX}{_fmt(0)}")
        return version

    def append(self, name: str, df: DataFrame, segment: int | None = None) -> int:
        """Add ``df`` as a segment of the newest version and return its number.

        A table that does not exist yet starts with ``df`` as version 0.
        Writing an explicit segment number that already committed keeps the
        committed segment, so replaying a deterministic write is a no-op.
        """
        version = self.latest(name)
        if version is None:
            self.overwrite(name, df, 0)
            return 0
        if segment is None:
            taken = self._children(self.version_path(name, version), SEGMENT_PREFIX)
            segment = (taken[-1] + 1) if taken else 1
        self._write(df, f"{self.version_path(name, version)}/{SEGMENT_PREFIX}{_fmt(segment)}")
        return segment

    def write_text(self, name: str, text: str, number: int | None = None) -> None:
        """Record a small text value (such as a progress marker).

        Each value is a new numbered file below ``<root>/<name>``; nothing is
        overwritten or deleted, and readers take the highest number.  A file
        appears only once fully written, because it is written under a hidden
        name first and then renamed.  A caller whose values are numbered
        already (by day, say) gives the ``number`` and saves the listing.
        """
        seq = self._children(self.table_path(name), "m=") if number is None else [number - 1]
        nxt = (seq[-1] + 1) if seq else 0
        jvm = self.spark.sparkContext._jvm
        fs, tmp = self._fs_path(f"{self.table_path(name)}/_m={_fmt(nxt)}.tmp")
        out = fs.create(tmp, True)  # a stopped attempt may have left this hidden file
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{self.table_path(name)}/m={_fmt(nxt)}"))
        fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{self.table_path(name)}/m={_fmt(nxt)}/value"))

    def read_text(self, name: str) -> str | None:
        """The most recently recorded text value, or None."""
        for seq in reversed(self._children(self.table_path(name), "m=")):
            fs, p = self._fs_path(f"{self.table_path(name)}/m={_fmt(seq)}/value")
            if not fs.exists(p):
                continue
            jvm = self.spark.sparkContext._jvm
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            reader.close()
            return "\n".join(lines)
        return None


# ------------------------------------------------------------------ publishing


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation by name without storing it (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_catalog_view(spark: SparkSession, folder: str, schema: str, name: str) -> DataFrame:
    """A catalog view ``schema.name`` of the Parquet files below ``folder``; the schema is made if missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS SELECT * FROM parquet.`{folder}/*`")
    return spark.table(f"`{schema}`.`{name}`")


def table_name(name: str, prefix: str) -> str:
    """``<prefix>_<name>``, the stored name of a relation."""
    return f"{prefix}_{name}"


def target_schema(default_schema: str, custom_schema: str | None = None) -> str:
    """A custom schema, trimmed, replaces the default one."""
    return custom_schema.strip() if custom_schema is not None else default_schema


# ------------------------------------------------------------------- upserts


def _key_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [
        (left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def ambiguous_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored keys that match two or more batch rows (NULL keys never match)."""
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    repeated = batch.where(nonnull).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    return repeated.join(target.select(*keys).where(nonnull).distinct(), keys, "left_semi")


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    null_safe: bool = False,
    check_ambiguous: bool = True,
) -> DataFrame:
    """Replace every stored row whose key matches a batch row, insert the rest.

    Several stored rows with one key become as many copies of the batch row.
    Nothing is deleted.  With ``null_safe`` False, NULL keys never match, so
    batch rows with a NULL key are always inserted, as in SQL ``MERGE``.  If
    ``check_ambiguous`` is set and a stored key matches several batch rows,
    :class:`MergeAmbiguityError` is raised before anything is written.
    """
    if check_ambiguous and ambiguous_keys(target, batch, keys).limit(1).count() > 0:
        raise MergeAmbiguityError(f"a stored row matches several batch rows on {keys}")
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, _key_match(target, batch_keys, keys, null_safe), "left_anti")
    stored = target.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.count("*").alias("_stored"))
    match = F.lit(True)
    for key in keys:
        match = match & (F.col(key).eqNullSafe(F.col(f"_{key}")) if null_safe else F.col(key) == F.col(f"_{key}"))
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("_stored"), F.lit(1)).cast("int")))
    replaced = batch.join(stored, match, "left").withColumn("_copy", copies)
    return kept.unionByName(replaced.select(*target.columns))
