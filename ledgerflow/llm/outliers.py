"""Document quality rules: fixed limits, then robust multivariate outliers.

Word, symbol and repetition counts of each whole text become a vector of rates.
For every language and source, a minimum-covariance-determinant (MCD) estimate
describes the bulk of the vectors: starting from medians and quartiles, it
repeatedly takes the closest ``CORE`` share of the documents and computes their
mean and covariance.  A document is rejected if its Mahalanobis distance from
its group is beyond what clean texts reach.

The estimates use all documents; each step is one aggregation over the groups.
Groups with fewer than ``GROUP_ROWS`` documents use the estimate of their
language, or of all documents where that is small too.

A null text counts as empty and fails the fixed limits.  Null languages and
sources form groups of their own.  With too few documents for any estimate
(``dimensions + 1``) only the fixed limits apply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tables import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
CORE = 0.75
STEPS = 4
GROUP_ROWS = 200
#: Largest squared distance kept; normal vectors exceed it less than once in a million.
CUTOFF = 40.0
#: Median of the chi-squared distribution with one degree of freedom per rate.
CHI2_MEDIAN = 5.3481
#: Smallest standard deviation of each rate: clean groups may have no spread at all.
RATES = {
    "word_length": 0.08, "symbols": 0.04, "repeated_lines": 0.12, "repeated_words": 0.15, "capitals": 0.05, "echoes": 0.06,
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes"]

_CAPITALS = bytes(range(65, 91))
_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.uint64, len(words)) + np.uint64(1)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for place, factor in enumerate(_FACTORS):
        windows += codes[place : place + n] * factor
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    often = np.zeros(len(words) + 1, np.int64)
    starts = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    often[starts] += 1
    often[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(often)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, _CAPITALS)),
        sum(map(eq, words, islice(words, 1, None))),
    )


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the ``COUNTS`` of each document."""
    keep = [name for name in keep if name not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small batches, since kept columns may hold the texts too.
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
            counts = np.array([count_text(value.as_py()) for value in batch.column(text)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [pa.array(column) for column in counts.T], names=[*keep, *COUNTS])

    fields = {field.name: field for field in docs.schema}
    schema = T.StructType([*(fields[name] for name in keep), *(T.StructField(name, T.LongType()) for name in COUNTS)])
    return docs.select(*[f"`{name}`" for name in dict.fromkeys([*keep, text])]).mapInArrow(run, schema)


def fails_limits() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rates() -> Column:
    """Counts as rates; square roots bring rare events onto an even scale."""
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return F.array(
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_capitals", "word_chars"),
        share("n_echoes", "n_words"),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` by the columns ``center`` and ``inverse``."""
    d = len(RATES)
    off = [F.col("x")[i] - F.col("center")[i] for i in range(d)]
    return sum(off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d))


def _inverses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and inverse covariance from the sums of each group."""
    floor = np.diag(np.square(list(RATES.values())))
    for batch in batches:
        rows = batch.to_pylist()
        out = []
        for row in rows:
            n, total = row["n"], np.array(row["sums"])
            mean = total[: len(floor)] / n
            spread = total[len(floor) :].reshape(floor.shape) / n - np.outer(mean, mean)
            out.append({"level": row["level"], "center": mean.tolist(), "inverse": np.linalg.inv(spread + floor).ravel().tolist()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("level", pa.string()), ("center", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64()))]))


def estimate(counted: DataFrame) -> DataFrame:
    """MCD estimates by ``level``: a language and source, a language, or all.

    Returns ``level``, ``n``, ``center``, ``inverse`` and ``scale``.
    """
    d = len(RATES)
    rows = stored(
        counted.where(~fails_limits()).select(F.explode(_levels()).alias("level"), rates().alias("x")), "rates")
    quartiles = rows.groupBy("level").agg(
        F.count("*").alias("n"),
        *[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(d)],
    ).where(F.col("n") > d)
    groups = stored(quartiles.select(
        "level", "n", F.array(*[F.col(f"q{i}")[1] for i in range(d)]).alias("center"),
        F.array(*[
            1 / (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor**2) if i == j else F.lit(0.0)
            for i, floor in enumerate(RATES.values()) for j in range(d)
        ]).alias("inverse"),
    ), "start")
    sizes, current = groups.select("level", "n"), groups.drop("n")
    moments = [F.col("x")[i] for i in range(d)] + [F.col("x")[i] * F.col("x")[j] for i in range(d) for j in range(d)]
    for _ in range(STEPS):
        placed = rows.join(current, "level").select("level", "x", _distance().alias("distance"))
        edge = stored(placed.groupBy("level").agg(F.percentile_approx("distance", CORE).alias("edge")), "edge")
        sums = (
            rows.join(current.join(edge, "level"), "level").where(_distance() <= F.col("edge"))
            .groupBy("level").agg(F.count("*").alias("n"), F.array(*[F.sum(x) for x in moments]).alias("sums"))
        )
        current = stored(
            sums.mapInArrow(_inverses, "level string, center array<double>, inverse array<double>"), "estimate")
    typical = rows.join(current, "level").groupBy("level").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return stored(current.join(sizes, "level").join(typical, "level"), "groups")


def _levels() -> Column:
    """The groups a document counts for, finest first."""
    return F.array_distinct(F.array(F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("{}")))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to a stored table of counts.

    ``counted`` has the ``COUNTS``, ``lang`` and ``source``.
    """
    groups = estimate(counted)
    large = groups.where((F.col("n") >= GROUP_ROWS) | (F.col("level") == "{}"))
    kinds = counted.select("lang", "source").distinct().select(
        F.to_json(F.struct("lang", "source")).alias("kind"), F.posexplode(_levels()).alias("rank", "level"))
    best = (
        kinds.join(large, "level").groupBy("kind")
        .agg(F.min_by(F.struct("center", "inverse", "scale"), "rank").alias("group")).select("kind", "group.*")
    )
    judged = (
        counted.withColumns({"kind": F.to_json(F.struct("lang", "source")), "x": rates()})
        .join(stored(best, "best"), "kind", "left")
        .withColumns({"base_failed": fails_limits(), "distance": _distance() / F.col("scale")})
    )
    inside = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).drop("kind", "x", "center", "inverse", "scale")


def drop_outliers(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns."""
    own = {name: f"doc_{i}" for i, name in enumerate(docs.columns)}  # no clash with the counts
    named = docs.select(*[F.col(f"`{name}`").alias(new) for name, new in own.items()])
    counted = stored(measure(named, list(own.values()), own["text"]), "counted")
    counted = counted.withColumns({"lang": F.col(own["lang"]), "source": F.col(own["source"])})
    return judge(counted).where("kept").select(*[F.col(new).alias(name) for name, new in own.items()])
