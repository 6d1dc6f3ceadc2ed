"""How far the word use of a language's sources differs, pair by pair and term by term.

Frequencies come from single-pass in-memory indexing.  A task counts the terms of its
documents in a block until the block holds ``BLOCK_TERMS`` entries, writes it out as a run
sorted by term, and starts a new one.  Spark deals the runs to shards by the hash of the
term and merges them there in term order, spilling as needed, so each shard streams one
term after the other and adds up its runs.

Each source smooths its counts over the V kept terms of the language: a term with ``count``
occurrences out of N has p = 1 + floor(10^9 (count + 2) / (N + 2 V)).  Two sources differ
in a term by floor((p - q)^2 / (p + q)).

Most terms are missing from most sources.  A pair's sum over all terms therefore starts from
what it would be if no term stood in both sources: per source, one value for each different
count.  The terms that both sources have are then streamed once and each adds its
correction.  All sums are whole numbers and exact up to 9 * 10^15 terms of text.

Null texts, languages and sources count as empty.  Repeated rows count each time.  A source
without kept terms still has its row for every other source of the language.  A text of any
length is read as a whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Entries of a block, about 150 bytes each.
BLOCK_TERMS = 250_000
#: Pairs of sources whose corrections a task adds up before it writes them out.
PAIRS_HELD = 1_000_000
ROWS_AT_ONCE = 20_000
_POSTING = ["lang", "term", "source", "n", "docs"]

#: A-Z in lower case; every other ASCII character but a-z divides terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of postings, each sorted by term."""
    block: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def run() -> Iterator[pa.RecordBatch]:
        parts = []
        for (lang, source), (counts, docs) in block.items():
            n = len(counts)
            parts.append(pa.table([
                pa.repeat(lang, n), pa.array(list(counts), pa.binary()).cast(pa.string()), pa.repeat(source, n),
                pa.array(list(counts.values()), pa.int64()), pa.array([docs[term] for term in counts], pa.int64())], _POSTING))
        block.clear()
        if parts:
            yield from pa.concat_tables(parts).sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks().to_batches(ROWS_AT_ONCE)

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(_FOLD).split()
            counts, docs = block[lang, source]
            held -= len(counts)
            counts.update(terms)
            docs.update(set(terms))
            held += len(counts)
            if held >= BLOCK_TERMS:
                yield from run()
                held = 0
    yield from run()


def _new(table: pa.Table, columns: int) -> np.ndarray:
    """Whether each row differs from the one before it in its first ``columns`` columns."""
    new = np.ones(len(table), bool)
    if len(table) > 1:
        new[1:] = False
        for column in table.columns[:columns]:
            new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(table) - 1)).to_numpy()
    return new


def _summed(table: pa.Table) -> pa.Table:
    """One posting for each term and source, from postings in that order."""
    at = np.flatnonzero(_new(table, 3))
    return table.take(at).select(_POSTING[:3]).append_column("n", pa.array(np.add.reduceat(table["n"].to_numpy(), at))).append_column(
        "docs", pa.array(np.add.reduceat(table["docs"].to_numpy(), at)))


def _whole_terms(batches: Iterator[pa.RecordBatch], shorten: Callable[[pa.Table], pa.Table] = lambda table: table) -> Iterator[pa.Table]:
    """The rows in tables that never divide a term; ``shorten`` sums up a term that fills many batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.concat_tables([*[t.slice(len(t) - 1) for t in held[-1:]], pa.Table.from_batches([batch])]).combine_chunks()
        carried = len(table) - batch.num_rows
        starts = np.flatnonzero(_new(table, 2))
        table = table.slice(carried)
        if starts[-1] or not held:
            cut = max(starts[-1] - carried, 0)
            if held or cut:
                yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = [table.slice(cut)]
        else:
            held.append(table)
            if sum(map(len, held)) > 50 * ROWS_AT_ONCE:
                held = [shorten(pa.concat_tables(held).combine_chunks())]
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _merged(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Counts per source of the terms in enough documents, from runs merged by term."""
    for table in _whole_terms(batches, _summed):
        table = _summed(table)
        first = _new(table, 2)
        at = np.flatnonzero(first)
        rows = np.diff(np.append(at, len(table)))
        n, docs = (np.repeat(np.add.reduceat(table[c].to_numpy(), at), rows) for c in ("n", "docs"))
        table = table.drop_columns("docs").append_column("lang_n", pa.array(n)).append_column("first", pa.array(first))
        yield from table.filter(pa.array(docs >= min_docs)).combine_chunks().to_batches()


def term_frequencies(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences ``n`` of each ``term`` in each ``source``, for terms in ``min_docs`` or more documents of their ``lang``.

    ``lang_n`` counts the term in the whole language; ``first`` marks one row of each term.
    """
    runs = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(_runs, "lang string, term string, source string, n long, docs long")
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source").mapInArrow(
        lambda batches: _merged(batches, min_docs), "lang string, term string, source string, n long, lang_n long, first boolean")


def smoothed(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by long division in three digits of 1000."""
    whole = total + 2 * terms
    whole = F.greatest(whole, F.lit(1))
    quotient, rest = F.lit(0).cast("long"), count + 2
    for _ in range(3):
        quotient, rest = quotient * 1000 + F.call_function("div", rest * 1000, whole), rest * 1000 % whole
    return quotient + 1


def difference(p, q):
    """floor((p - q)^2 / (p + q)) of Spark columns or whole numbers."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What shared terms add to each pair of sources, from rows (lang, term, source, p, empty) in that order.

    ``empty`` is the value that the source has for terms that it lacks.
    """
    names = ["lang", "source", "item", "value"]
    codes: dict[tuple[str, str], int] = {}
    sums: Counter = Counter()

    def out() -> pa.RecordBatch:
        sources = list(codes)
        rows = [(*sources[a], sources[b][1], value) for (a, b), value in sums.items()]
        columns = zip(*rows) if rows else [[]] * 4
        sums.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], names)

    def add(table: pa.Table) -> None:
        p, empty = (table.column(i).to_numpy() for i in (3, 4))
        number = np.cumsum(_new(table, 2))
        groups = np.cumsum(_new(table.select(["lang", "source"]), 2)) - 1
        at = np.flatnonzero(np.diff(groups, prepend=-1))
        keys = zip(*(table.column(i).take(at).to_pylist() for i in (0, 2)))
        code = np.array([codes.setdefault(key, len(codes)) for key in keys])[groups]
        total = np.zeros(len(codes) ** 2, np.int64) if len(codes) ** 2 <= PAIRS_HELD else None
        for apart in range(1, len(number)):
            first = np.flatnonzero(number[apart:] == number[:-apart])
            if not len(first):
                break
            second = first + apart
            value = (difference(p[first], p[second]) - difference(p[first], empty[second])
                     - difference(empty[first], p[second]) + difference(empty[first], empty[second]))
            pair = code[first] * len(codes) + code[second]
            if total is None:  # many sources: only the pairs that occur
                pairs, pair = np.unique(pair, return_inverse=True)
                part = np.zeros(len(pairs), np.int64)
                np.add.at(part, pair, value)
                keep(pairs, part)
            else:
                np.add.at(total, pair, value)
        if total is not None:
            keep(at := np.flatnonzero(total), total[at])

    def keep(pairs: np.ndarray, values: np.ndarray) -> None:
        for pair, value in zip(pairs.tolist(), values.tolist()):
            sums[divmod(pair, len(codes))] += value

    for table in _whole_terms(batches):
        add(table)
        if len(sums) >= PAIRS_HELD:
            yield out()
    yield out()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank).

    Part ``pair`` compares each source with every other source of its language.  Part ``term``
    has the ``top_terms`` terms that set a source apart from its language as a whole: those that
    it uses, and more often.
    """
    found = stored(term_frequencies(docs, min_docs), "term-frequencies")
    langs = found.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    used = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    zero = F.lit(0).cast("long")
    sources = stored(
        sources.join(used, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "held", "lang_total", "terms"])
        .withColumn("empty", smoothed(zero, F.col("total"), F.col("terms"))), "term-sources")

    p = smoothed(F.col("n"), F.col("total"), F.col("terms"))
    q = smoothed(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    valued = found.join(sources, ["lang", "source"]).withColumn("p", p)
    apart = valued.withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    terms = _ranked(apart, "term").where(F.col("rank") <= top_terms)

    other = sources.select("lang", F.col("source").alias("item"), F.col("empty").alias("q"), F.col("held").alias("item_held"))
    distinct = F.col("source") != F.col("item")
    lacking = sources.join(other, "lang").where(distinct).select(
        "lang", "source", "item", ((F.col("terms") - F.col("held") - F.col("item_held")) * difference(F.col("empty"), F.col("q"))).alias("value"))
    alone = valued.groupBy("lang", "source", "p").count().join(other, "lang").where(distinct).groupBy("lang", "source", "item").agg(
        F.sum(F.col("count") * difference(F.col("p"), F.col("q"))).alias("value"))
    shared = valued.select("lang", "term", "source", "p", "empty").repartition("lang", "term").sortWithinPartitions(
        "lang", "term", "source").mapInArrow(_corrections, "lang string, source string, item string, value long")
    pairs = lacking.unionByName(_both_ways(alone.unionByName(shared))).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").unionByName(terms)
