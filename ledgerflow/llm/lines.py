"""Repeated lines across documents, equal up to a few edits.

Two lines of ``MIN_CHARS`` or more characters are linked if at most ``EDITS``
insertions, deletions or substitutions separate them.  Cut into ``EDITS`` + 1
segments, one of them appears unchanged in the other line, shifted by at most the
edits before it.  So:

1. Every line indexes its own segments under (length, segment number, content)
   and probes the substrings that could be segments of lines up to ``EDITS``
   characters shorter.
2. Lines that share such a key with another line are candidates; only their
   texts are shuffled.
3. At each key a banded bit-parallel edit distance verifies the links.  The walk
   stops comparing a line once it is linked, so a key with many variants of one
   line returns as many links as lines, not all pairs.

Linked lines form classes.  A class found in ``min_docs`` or more documents stays where it
first occurs, by document id, and goes elsewhere.  With two, near copies of a document are
left with the lines that differ by more; where whole copies are removed later, a larger
number leaves small groups of them to that step.

A few edits turn a shorter line into one that says something else, so shorter
lines form a class only with their exact copies.  Those without a letter, such as
rules and brackets, give a text its layout and stay.

Null texts stay null.  Rows with equal id and text count as one document.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.graph import components
from ledgerflow.llm.tables import keeps_columns, stored

EDITS = 2
#: From this length on, lines a few edits apart count as the same.
MIN_CHARS = 40
MIN_DOCS = 2
#: Candidate line ids that are small enough for every task.
BROADCAST_LINES = 4_000_000


def within(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most ``edits`` edits turn ``a`` into ``b``.

    ``reach[e]`` has a bit for each diagonal of the band around the main one:
    whether ``e`` edits reach it after the characters of ``b`` read so far.
    """
    if a == b:
        return True
    if abs(len(a) - len(b)) > edits:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    reach = [(1 << e + 1) - 1 << edits & band for e in range(edits + 1)]
    for column, char in enumerate(b):
        same = places.get(char, 0) >> column
        before = 0
        new = 0
        for e, now in enumerate(reach):
            new = (now & same | before | before >> 1 | new << 1) & band
            reach[e], before = new, now
        if not new:
            return False
    return bool(reach[edits] >> len(a) - len(b) + edits & 1)


def _bounds(length: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line."""
    cuts = [length * i // (EDITS + 1) for i in range(EDITS + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def segment_keys(line: str) -> tuple[list[int], list[int]]:
    """Keys under which a line is found, and keys that it looks up."""
    own, wanted = [], set()
    digest = xxhash.xxh64_intdigest
    for length in range(max(1, len(line) - EDITS), len(line) + 1):
        longer = len(line) - length
        for number, (start, size) in enumerate(_bounds(length)):
            if length == len(line):
                own.append(digest(line[start : start + size], length << 8 | number))
            # At most `number` edits lie before the first unchanged segment, counted
            # from the left, or EDITS - number after it, counted from the right.
            low = max(start - number, start + longer - (EDITS - number), 0)
            high = min(start + number, start + longer + (EDITS - number), len(line) - size)
            for at in range(low, high + 1):
                wanted.add(digest(line[at : at + size], length << 8 | number))
    return own, list(wanted.difference(own))


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _removable_lines(docs: DataFrame) -> DataFrame:
    """Every line that can be removed: ``document``, ``doc_id``, ``at``, ``line_id``, ``line``."""
    return (
        docs.select(_document().alias("document"), "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where((F.length("line") >= MIN_CHARS) | F.col("line").rlike(r"\p{L}")).withColumn("line_id", F.xxhash64("line"))
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(start, 2000) for start in range(0, batch.num_rows, 2000)):
            keys, ids, indexed = [], [], []
            for line, line_id in zip(part.column("line").to_pylist(), part.column("line_id").to_pylist()):
                own, wanted = segment_keys(line)
                keys += own + wanted
                ids += [line_id] * (len(own) + len(wanted))
                indexed += [True] * len(own) + [False] * len(wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()), pa.array(indexed, pa.bool_())],
                names=["key", "line_id", "indexed"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups of rows sorted by ``key``, joined across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[0].column("key")[0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of keys that an indexed line shares with another line."""
    for batch in _groups(batches):
        keys, ids = batch.column("key").to_numpy(), batch.column("line_id").to_numpy()
        indexed = batch.column("indexed").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        useful = np.logical_or.reduceat(indexed, starts)
        useful &= np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        yield batch.filter(pa.array(np.repeat(useful, np.diff([*starts, len(keys)])))).select(["key", "line_id"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the lines of each key which are within the edits."""
    for batch in _groups(batches):
        keys = batch.column("key").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])).tolist()
        links = []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            part = batch.slice(start, end - start)
            links += _walk(dict(zip(part.column("line_id").to_pylist(), part.column("line").to_pylist())))
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _parity(line: str) -> int:
    """Which hashed character pairs occur an odd number of times.

    One edit changes at most three pairs, so it flips at most four bits.
    """
    data = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = (data[1:] * np.uint64(0x9E3779B97F4A7C15) + data[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(58)
    return int(np.bitwise_xor.reduce(np.uint64(1) << pairs)) if len(pairs) else 0


def _walk(lines: dict[int, str]) -> list[tuple[int, int]]:
    ids = np.array(list(lines), np.int64)
    marks = np.array([_parity(line) for line in lines.values()], np.uint64)
    links, reached = [], deque()
    while len(ids) or reached:
        if not reached:
            reached.append((ids[0], marks[0]))
            ids, marks = ids[1:], marks[1:]
        at, mark = reached.popleft()
        near = np.flatnonzero(np.bitwise_count(marks ^ mark) <= 4 * EDITS)
        found = [i for i in near.tolist() if within(lines[at], lines[ids[i]])]
        if found:
            links += [(int(at), int(ids[i])) for i in found]
            reached.extend((ids[i], marks[i]) for i in found)
            ids, marks = np.delete(ids, found), np.delete(marks, found)
    return links


def line_links(lines: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all lines within ``EDITS`` of each other."""
    distinct = lines.select("line_id", "line")
    keys = distinct.mapInArrow(_keys, "key long, line_id long, indexed boolean")
    shared = stored(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "key long, line_id long").distinct(), "shared")
    wanted = stored(shared.select("line_id").distinct(), "candidates")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)  # else both sides are shuffled
    texts = stored(distinct.join(wanted, "line_id").dropDuplicates(["line_id"]), "candidate-lines")
    return (
        shared.join(texts, "line_id").repartition("key").sortWithinPartitions("key")
        .mapInArrow(_verified, "a long, b long").distinct()
    )


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Lines to remove: ``document``, and the positions ``at`` (array) in its text."""
    lines = _removable_lines(docs)
    found = stored(lines.select("document", "doc_id", "at", "line_id"), "line-ids")
    roots = stored(components(line_links(lines.where(F.length("line") >= MIN_CHARS))), "line-classes")
    own = found.join(roots, F.col("line_id") == F.col("node"), "left").select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document", "at").alias("place"), F.coalesce("root", "line_id").alias("line_class"))
    own = stored(own, "classed")
    # Two counts in a row, each summed up before its shuffle, instead of a distinct count.
    often = stored(
        own.groupBy("line_class", "place.document").agg(F.min("place").alias("place")).groupBy("line_class")
        .agg(F.count("*").alias("n"), F.min("place").alias("first")).where(F.col("n") >= min_docs), "often")
    return (
        own.join(often, "line_class").where("place != first")
        .groupBy("place.document").agg(F.collect_set("place.at").alias("removed"))
    )


def mark_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Add ``removed``, the positions of the repeated lines (null: none)."""
    removed = stored(repeated_lines(docs, min_docs), "removed").withColumnRenamed("removed", "_removed")
    docs = docs.drop("removed")
    # Removals grow with the documents, so both sides are shuffled at every size.
    return docs.withColumn("_document", _document()).join(
        removed.hint("merge"), F.col("_document") == F.col("document"), "left"
    ).select(*[docs[name] for name in docs.columns], F.col("_removed").alias("removed"))


def text_without(removed: Column) -> Column:
    lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(removed, at))
    return F.when(removed.isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))


@keeps_columns
def remove_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without repeated lines; those of which nothing remains are dropped."""
    marked = mark_repeated_lines(docs, min_docs)
    cleaned = marked.withColumn("text", text_without(F.col("removed")))
    return cleaned.where("removed IS NULL OR trim(text) != ''").select(*[f"`{name}`" for name in docs.columns])
