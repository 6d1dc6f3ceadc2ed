"""Benchmark passages in documents, found with an FM-index per shard.

A benchmark item's windows are its runs of ``window`` consecutive words; an
item of fewer words is one window.  Every occurrence of a window in a document
marks its words.  Words are compared after lower-casing A-Z; all ASCII
characters but letters and digits separate words.

Documents are never split or shuffled: each task gathers the documents of its
partition into shards of bounded size and indexes each shard.

1. Words become integer symbols.  A word that no benchmark item contains cannot
   be part of an occurrence, so it only separates runs, and runs shorter than
   the shortest window are left out.
2. The shard's suffixes are sorted, and the symbols before them (the
   Burrows-Wheeler transform) go into a wavelet matrix that counts any symbol
   before any row.
3. All windows are searched backwards at once.  Walks to sampled suffix
   positions then locate every occurrence, and overlapping spans are merged.

Null or empty texts have no words and no spans.  Items without an id or
without words are ignored.  Items that share an id count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tables import keeps_columns

#: Words per shard, and every how many positions a suffix keeps its position.
SHARD_WORDS = 2_000_000
SAMPLE_STEP = 16
#: Items shipped to the tasks at once; a larger benchmark takes several passes.
BLOCK_ITEMS = 20_000

_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256)
)
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FOUND = [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS), T.StructField("items", T.ArrayType(T.StringType()))]


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class Phrases:
    """The distinct windows of a block of benchmark items, as symbols."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.symbol: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            symbols = [self.symbol.setdefault(word, len(self.symbol) + 1) for word in words_of(text)]
            for start in range(max(1, len(symbols) - window + 1) if symbols else 0):
                owners.setdefault(tuple(symbols[start : start + window]), set()).add(item)
        self.owners = list(owners.values())
        self.length = np.array([len(phrase) for phrase in owners], np.int64)
        self.symbols = np.zeros((len(owners), window), np.int64)  # aligned to the right
        for row, phrase in enumerate(owners):
            self.symbols[row, window - len(phrase) :] = phrase
        self.shortest = int(self.length.min()) if owners else 0


class FMIndex:
    """Backward search over symbols; 0 separates runs and never matches."""

    def __init__(self, text: np.ndarray):
        """``text`` starts with a 0 and has no two zeros in a row."""
        order = _suffix_order(text)
        self.before = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = (order % SAMPLE_STEP == 0) | (self.before == 0)
        self.sampled_rows = np.flatnonzero(kept)
        self.sampled_at = order[kept]
        self.kept = kept
        self.levels = []
        row = self.before
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            zeros_before = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros_before))
            row = np.concatenate([row[~ones], row[ones]])

    def count(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the rows above ``rows``."""
        start, end = np.zeros_like(rows), rows
        for bit, zeros_before in self.levels:
            one, zeros = (symbol >> bit) & 1 == 1, zeros_before[-1]
            start_zeros, end_zeros = zeros_before[start], zeros_before[end]
            start = np.where(one, zeros + start - start_zeros, start_zeros)
            end = np.where(one, zeros + end - end_zeros, end_zeros)
        return end - start

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase: the suffixes that begin with it."""
        low = np.zeros(len(phrases.length), np.int64)
        high = np.full(len(phrases.length), len(self.before), np.int64)
        present = len(self.first) - 1
        for column in range(phrases.symbols.shape[1] - 1, -1, -1):
            symbol = phrases.symbols[:, column]
            at = np.flatnonzero((symbol > 0) & (low < high))
            symbol = symbol[at]
            absent = symbol >= present
            symbol = np.where(absent, 0, symbol)
            low[at] = self.first[symbol] + self.count(symbol, low[at])
            high[at] = np.where(absent, low[at], self.first[symbol] + self.count(symbol, high[at]))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.count(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.sampled_at[np.searchsorted(self.sampled_rows, rows)] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling; zeros are distinct, in text order."""
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text + np.count_nonzero(breaks))
    step = 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (len(text) + int(text.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


def _occurrences(codes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and start of every occurrence in a shard's symbols."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.shortest
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = ends - starts + 1  # a separator before each run
    first = np.cumsum(sizes) - sizes
    origin = np.repeat(starts - 1 - first, sizes) + np.arange(sizes.sum())
    text = codes[np.maximum(origin, 0)].astype(np.int64)
    text[first] = 0
    index = FMIndex(text)
    low, high = index.search(phrases)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return phrase, origin[index.locate(rows)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(texts: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans and item ids of each document of a shard."""
    sizes = np.array([len(codes) + 1 for codes in texts])
    first = np.cumsum(sizes) - sizes
    found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
    if phrases.shortest:
        phrase, at = _occurrences(np.concatenate([part for codes in texts for part in (codes, [0])]), phrases)
        doc = np.searchsorted(first, at, "right") - 1
        edges = np.zeros(sizes.sum() + 1, np.int32)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + phrases.length[phrase], -1)
        # A span never crosses documents: their last word is a separator.
        turns = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)))
        for start, end, own in zip(turns[::2], turns[1::2], np.searchsorted(first, turns[::2], "right") - 1):
            found[own][0].append((int(start - first[own]), int(end - first[own])))
        for own, number in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
            found[own][1].update(phrases.owners[number])
    return found


def _shards(batches: Iterator[pa.RecordBatch], text: str, phrases: Phrases):
    """Row ranges of batches with their symbols, about ``SHARD_WORDS`` words each."""
    get = phrases.symbol.get
    rows: list[pa.RecordBatch] = []
    codes: list[np.ndarray] = []
    total = 0
    for batch in batches:
        start = 0
        for row, value in enumerate(batch.column(text)):
            words = words_of(value.as_py())
            codes.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
            total += len(words) + 1
            if total >= SHARD_WORDS:
                yield [*rows, batch.slice(start, row + 1 - start)], codes
                rows, codes, total, start = [], [], 0, row + 1
        if start < batch.num_rows:
            rows.append(batch.slice(start))
    if codes:
        yield rows, codes


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to each document.

    ``spans`` are merged word ranges [start, end) that windows cover, and
    ``items`` the sorted ids of the benchmark items found.  ``items`` needs the
    columns ``item_id`` and ``text``.  ``keep`` names the document columns to
    return (all by default); columns named like the added ones are replaced.
    """
    listed = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words")).dropna()
    blocks = -(-listed.count() // BLOCK_ITEMS)
    added = {field.name for field in FOUND}
    wanted = [name for name in (keep or docs.columns) if name not in added]
    scanned = docs.select(*[f"`{name}`" for name in dict.fromkeys([*wanted, text]) if name not in added])
    for number in range(max(1, blocks)):
        last = number >= blocks - 1
        block = listed if blocks <= 1 else listed.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number)
        phrases = Phrases([tuple(row) for row in block.toLocalIterator()], window)
        scanned = _scan_block(scanned, phrases, text, wanted if last else [*dict.fromkeys([*wanted, text])], number > 0)
    return scanned


def _scan_block(docs: DataFrame, phrases: Phrases, text: str, names: list[str], again: bool) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(phrases)  # at most BLOCK_ITEMS items
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shipped.value
        for rows, codes in _shards(batches, text, phrases):
            found, done = _scan(codes, phrases), 0
            for part in rows:
                own = found[done : done + part.num_rows]
                sizes = [len(x) for x in codes[done : done + part.num_rows]]
                done += part.num_rows
                if again:
                    old = zip(part.column("spans").to_pylist(), part.column("items").to_pylist())
                    own = [
                        (_merged([*spans, *((s["start"], s["end"]) for s in more)]), {*ids, *known})
                        for (spans, ids), (more, known) in zip(own, old)
                    ]
                spans = [[{"start": start, "end": end} for start, end in spans] for spans, _ in own]
                columns = [sizes, spans, [sorted(ids) for _, ids in own]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in names] + [pa.array(x, kind) for x, kind in zip(columns, kinds)],
                    names=[*names, *(field.name for field in FOUND)],
                )

    fields = {field.name: field for field in docs.schema}
    return docs.mapInArrow(run, T.StructType([fields[name] for name in names] + FOUND))


def cut_spans(text: str | None, spans: list | None) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    data = text.encode("utf-8", "replace")
    words = np.frombuffer(data.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words, [0]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8")


@keeps_columns
def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents with the benchmark passages cut out of their texts.

    Keeps every row and the columns of ``docs``; texts without a passage stay
    as they are.
    """
    cut = F.udf(cut_spans, "string")
    found = find_passages(docs, items, window)
    hit = F.size("spans") > 0  # only these texts go through Python
    clean = F.when(hit, cut(F.when(hit, F.col("text")), F.when(hit, F.col("spans")))).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(*[f"`{name}`" for name in docs.columns])
