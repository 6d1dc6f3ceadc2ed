"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint bit is 1 if it is set in over half of the hashes of the text's
word shingles.  Two documents are linked if their fingerprints differ in at most
``DISTANCE`` (4) of 64 bits, and a component is all that links connect.

Finding the links without comparing all pairs:

1. The 64 bits form three parts, so linked fingerprints differ in at most one
   bit of some part.
2. The anchors of a part are the words of a covering code: a Hamming code on 15
   bits, with the remaining 6 or 7 bits free.  Every value is within one bit (the
   covering radius) of an anchor, its home.
3. Each fingerprint goes to all anchors within radius plus one bit.  It thereby
   meets, at their homes, all fingerprints that differ from it in at most one
   bit of the part.
4. At each anchor, fingerprints are compared in full.

Equal fingerprints are one row from step 1 on.  An anchor with a dense cluster
returns links that connect the cluster, not all pairs.

Null and empty texts have the fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.graph import components
from ledgerflow.llm.tables import keeps_columns, stored

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: First bit and number of bits of each part; the first 15 bits carry the code.
PARTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
#: Compared at once at an anchor, and links per member beyond which they are thinned.
BLOCK = 4_000_000
LINKS_EACH = 4


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a whole text."""
    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = [0, *(ends[: len(parts) - words] + 1).tolist()] if len(parts) > words else [0]
    digest = xxhash.xxh64_intdigest
    ends = ends[words - 1 :].tolist() if len(parts) > words else [len(joined)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of 255 rows fit one byte.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, keep: list[str], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` and the fingerprint of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(value.as_py(), words) for value in batch.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [values], names=[*keep, "fingerprint"])

    fields = {field.name: field for field in docs.schema}
    schema = T.StructType([*(fields[name] for name in keep), T.StructField("fingerprint", T.LongType())])
    return docs.select(*[f"`{name}`" for name in dict.fromkeys([*keep, text])]).mapInArrow(run, schema)


@lru_cache(maxsize=4)
def _masks(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to flip to get from a value to anchors, by the syndrome of its code bits.

    Returns the syndrome of every 15-bit value, the flip to the home anchor by
    syndrome, and the flips to all anchors within two bits (padded with -1).
    """
    syndrome = np.zeros(1 << CODE_BITS, np.int64)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(np.arange(1 << CODE_BITS) >> bit & 1, bit + 1, 0)
    flips = [0, *(1 << i for i in range(bits)), *(1 << i | 1 << j for i in range(bits) for j in range(i))]
    to: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for flip in flips:
        to[syndrome[flip & (1 << CODE_BITS) - 1]].append(flip)
    home = np.array([0, *(1 << bit for bit in range(CODE_BITS))])
    longest = max(map(len, to))
    return syndrome, home, np.array([[*own, *[-1] * (longest - len(own))] for own in to])


def _part(values: np.ndarray, number: int) -> np.ndarray:
    first, bits = PARTS[number]
    return (values.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)


def _homes(values: np.ndarray, number: int) -> np.ndarray:
    part = _part(values, number)
    syndrome, home, _ = _masks(PARTS[number][1])
    return part ^ home[syndrome[part & (1 << CODE_BITS) - 1]] | number << 22


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        for number, (_, bits) in enumerate(PARTS):
            part = _part(values, number)
            syndrome, _, near = _masks(bits)
            flips = near[syndrome[part & (1 << CODE_BITS) - 1]]
            row, column = np.nonzero(flips >= 0)
            anchors = part[row] ^ flips[row, column] | number << 22
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.astype(np.int32)), pa.array(values[row])], names=["anchor", "fingerprint"])


def _close(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= DISTANCE  # of signed numbers it would count the magnitude


def _connect(members: np.ndarray, homes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members of an anchor which lie close to its homes."""
    if len(members) * len(homes) <= BLOCK:
        home, member = np.nonzero(_close(homes[:, None], members))
        if len(home) <= LINKS_EACH * len(members) + len(homes):
            yield homes[home], members[member]
            return
    # Dense: walk from member to member, each time comparing with those not yet reached.
    waiting, reached = members, []
    while len(waiting) or reached:
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        near = _close(waiting, at)
        found = waiting[near]
        if len(found):
            yield np.full(len(found), at), found
            reached.extend(found)
            waiting = waiting[~near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by anchor; groups may continue in the next batch."""
    anchors, values = np.empty(0, np.int32), np.empty(0, np.int64)

    def links(anchors: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
        at_home = np.zeros(len(anchors), bool)
        for number in range(len(PARTS)):
            at_home |= anchors == _homes(values, number)
        ends = [*starts[1:], len(anchors)]
        useful = np.logical_or.reduceat(at_home, starts) if len(starts) else []
        found = []
        for start, end, any_home in zip(starts, ends, useful):
            if any_home and end - start > 1:
                found.extend(_connect(values[start:end], values[start:end][at_home[start:end]]))
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            differ = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[differ]), pa.array(b[differ])], names=["a", "b"])

    for batch in batches:
        anchors = np.concatenate([anchors, batch.column("anchor").to_numpy()])
        values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
        whole = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
        yield from links(anchors[:whole], values[:whole])
        anchors, values = anchors[whole:], values[whole:]
    yield from links(anchors, values)


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within the distance.

    ``fingerprints`` has distinct values in its only column.
    """
    at_anchors = fingerprints.mapInArrow(_to_anchors, "anchor int, fingerprint long")
    return (
        at_anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "a long, b long").distinct()
    )


def near_duplicates(marked: DataFrame, order: str = "doc_id") -> DataFrame:
    """Add ``component_id``: the smallest ``order`` among all documents reachable.

    ``marked`` is a stored table with a column ``fingerprint``.
    """
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "fingerprints")
    roots = components(close_pairs(nodes.select("fingerprint")))
    rooted = stored(
        nodes.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    least = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "least")
    named = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint")


@keeps_columns
def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component: the one with the smallest id.

    Repeated rows of one id are documents of one component, so one of them
    stays.  Rows without an id are kept only if their component has no other.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    marked = stored(add_fingerprint(rows, ["doc_id", "_row"]), "marked")
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row"))
    marked = marked.select("fingerprint", first.alias("first"))
    kept = near_duplicates(marked, "first").where("first = component_id").select(F.col("first._row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
