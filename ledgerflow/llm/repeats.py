"""Long byte strings that occur more than once in a corpus, and their removal.

A byte goes if a string of ``LENGTH`` (200) bytes that covers it also starts
anywhere else, in the same text or another.  Such strings are groups of suffixes
with equal first 200 bytes, so suffixes are sorted by digits, most significant
first, and never deeper than that.  A suffix leaves as soon as it is alone:

1. The first digit is the lowest-hashed run of ``DIGIT`` (100) bytes inside a
   window.  Equal windows share it, and neighbouring windows nearly always have the
   same one, so a whole range of suffixes is one row in this pass.
2. Ranges that share the digit are divided by their full content.  Equal ranges
   are repeated throughout.
3. One range of each remaining content is fetched from its text, and its suffixes
   are divided by all 200 bytes.

Digits are compared by 64-bit polynomial hashes with random byte values.  Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.lines import _groups
from ledgerflow.llm.tables import stored

LENGTH = 200
DIGIT = 100

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Hashes:
    """Hash of any byte range of a text by two lookups."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                steps = np.full(2 * len(data) + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _powers[1][start]

    def windows(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * _powers[1][:n]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first lowest value in every window of ``width`` values."""
    at, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def ranges(text: bytes) -> tuple[np.ndarray, ...]:
    """Ranges of suffixes by first digit: digit, content hash, first and last start."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none, none
    hashes = Hashes(data)
    digits = hashes.windows(DIGIT)
    mixed = (digits ^ digits >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    lowest = _lowest(mixed, LENGTH - DIGIT + 1)
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.append(first[1:], len(lowest)) - 1
    content = hashes.of(first, last + LENGTH) + (last - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return digits[lowest[first]].view(np.int64), content.view(np.int64), first, last


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "content", "row", "first", "last"]
    for batch in batches:
        for part in (batch.slice(start, 200) for start in range(0, batch.num_rows, 200)):
            found = [ranges((text.as_py() or "").encode("utf-8", "replace")) for text in part.column("text")]
            rows = np.repeat(part.column("row").to_numpy(), [len(x[0]) for x in found])
            key, content, first, last = map(np.concatenate, zip(*found))
            columns = [key, content, rows, first.astype(np.int32), last.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark ranges whose whole content is repeated, and pick those to compare further."""
    for batch in _groups(batches):
        key, content = batch.column("key").to_numpy(), batch.column("content").to_numpy()
        order = np.lexsort((content, key))
        key, content = key[order], content[order]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new = new_key | np.concatenate([[True], content[1:] != content[:-1]])
        starts = np.flatnonzero(new)
        repeated = np.repeat(np.diff([*starts, len(key)]) > 1, np.diff([*starts, len(key)]))
        keys = np.flatnonzero(new_key)
        several = np.repeat(np.add.reduceat(new.astype(np.int64), keys) > 1, np.diff([*keys, len(key)]))
        compare = new & several
        kept = repeated | compare
        picked = batch.take(pa.array(order[kept]))
        yield pa.RecordBatch.from_arrays(
            [picked.column(name) for name in ("key", "row", "first", "last")]
            + [pa.array(repeated[kept]), pa.array(compare[kept])],
            names=["key", "row", "first", "last", "repeated", "compare"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the ranges to compare."""
    for batch in (whole.slice(start, 200) for whole in batches for start in range(0, whole.num_rows, 200)):
        out = []
        for row in batch.to_pylist():
            data = row["text"].encode("utf-8", "replace")
            out += [{**part, "row": row["row"], "data": data[part["first"] : part["last"] + LENGTH]} for part in row["parts"]]
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("key", pa.int64()), ("row", pa.int64()), ("first", pa.int32()), ("repeated", pa.bool_()), ("data", pa.binary())]))


def _third_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with equal first ``LENGTH`` bytes, for ranges not yet marked."""
    for batch in _groups(batches):
        pieces = batch.column("data").to_pylist()
        sizes = np.array([len(piece) for piece in pieces]) - LENGTH + 1
        hashes = np.concatenate([Hashes(np.frombuffer(piece, np.uint8)).windows(LENGTH) for piece in pieces])
        key = np.repeat(batch.column("key").to_numpy(), sizes)
        order = np.lexsort((hashes, key))
        same = (hashes[order][1:] == hashes[order][:-1]) & (key[order][1:] == key[order][:-1])
        equal = np.zeros(len(hashes) + 1, bool)
        equal[order[1:][same]] = equal[order[:-1][same]] = True
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        known = batch.column("repeated").to_numpy(zero_copy_only=False)
        equal[:-1] &= ~known[piece]
        at = np.flatnonzero(equal)
        begins = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(piece[at]) > 0)]) if len(at) else np.empty(0, bool)
        start = at[begins]
        end = at[np.append(begins[1:], True)] if len(at) else at
        own = piece[start]
        offset = batch.column("first").to_numpy()[own] - (ends - sizes)[own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch.column("row").to_numpy()[own]), pa.array((start + offset).astype(np.int32)),
             pa.array((end + offset).astype(np.int32))], names=["row", "first", "last"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """``row``, ``first`` and ``last`` start of runs of repeated strings.

    ``docs`` has a unique ``row`` (long) and a ``text``.
    """
    by_digit = docs.select("row", "text").mapInArrow(
        _first_pass, "key long, content long, row long, first int, last int")
    divided = stored(
        by_digit.repartition("key").sortWithinPartitions("key")
        .mapInArrow(_second_pass, "key long, row long, first int, last int, repeated boolean, compare boolean"), "ranges")
    parts = divided.where("compare").groupBy("row").agg(
        F.collect_list(F.struct("key", "first", "last", "repeated")).alias("parts"))
    pieces = docs.select("row", "text").join(stored(parts, "parts"), "row").mapInArrow(
        _fetch, "key long, row long, first int, repeated boolean, data binary")
    equal = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_third_pass, "row long, first int, last int")
    return divided.where("repeated").select("row", "first", "last").unionByName(stored(equal, "equal"))


def _cut(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
        sizes, removed, spans, kept = [], [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for run in runs or ():
                edges[run["first"]] += 1
                edges[run["last"] + LENGTH] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1)))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            names=[*keep, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with sizes and the bytes that stay of each text."""
    runs = find_repeats(docs).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    kinds = [field for field in docs.schema if field.name in keep]
    schema = T.StructType([*kinds, *(T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    return (
        docs.select("row", "text", *keep).join(stored(runs, "runs"), "row", "left")
        .mapInArrow(lambda batches: _cut(batches, [field.name for field in kinds]), schema)
    )
