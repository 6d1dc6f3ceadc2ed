"""Scoring texts with a three-level n-gram trie.

Words and one end token per text are counted over all training documents, after
the word before them and after the two words before them.  The probability of a
word interpolates the discounted counts after two words with those after one, and
these with word counts.  Every sequence seen counts, also those seen once.

Spark builds the trie in shards by the hash of the context, one or two words;
their number grows with the corpus.  A shard of words holds their exact counts.  A
shard of sequences holds

- its contexts and, as an Elias-Fano sequence, where the successors of each begin;
- the successors, searched within their context's range, and their probabilities,
  quantised to the 256 values that suit the shard best.

Sequences are told apart by 32 bits of their context and 24 to 32 of their last word,
beside the shard.  Of the sequences never seen, well under one in a hundred is taken
for one that was.  Words and their counts are exact.

The shards lie in files on the shared storage.  Python workers map them into
memory in place where that storage is mounted; from other stores every executor
fetches the files first.

A null text counts as empty: it is one end token.  Repeated rows count as often as they
occur, long texts are taken whole, and without training documents every probability is one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import new_run_folder

DISCOUNT = 0.75
#: Bytes of training text for each shard of a level.
SHARD_BYTES = 16_000_000
#: Bytes of text that are counted and scored at once, or a single longer text.
COUNT_BYTES, SCORE_BYTES = 24_000_000, 12_000_000
#: Range and steps of base-10 logarithms before values are chosen for a shard.
LOWEST, STEPS = -16.0, 65_535
END = xxhash.xxh64_intdigest(b"\n end \n")
HALF = np.uint64(32)
#: Bits of the last word that tell sequences of two and three words apart.
LAST_WORD = {1: np.uint64(0xFFFFFFFF), 2: np.uint64(0xFFFFFF00)}


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words and the end, the number of each token among them, and how many tokens each text has."""
    texts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    words = texts.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) if word else END for word in distinct), np.uint64, len(distinct))
    numbers = words.indices.to_numpy()
    full = (hashes != np.uint64(END))[numbers]  # white space around a text leaves empty words
    ends = np.append(0, np.cumsum(full))[texts.offsets.to_numpy()]
    return np.append(hashes, np.uint64(END)), np.insert(numbers[full], ends[1:], len(hashes)), np.diff(ends) + 1


def _sequences(tokens: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``level`` words before each token, and the key of both within their shard."""
    if level == 0:
        return tokens, tokens
    # Before the first word of a text stands the end of another, and nothing before that counts.
    context = np.append(np.uint64(END), tokens[:-1])
    if level == 2:
        earlier = np.append(np.uint64(END), context[:-1])
        earlier[context == np.uint64(END)] = END
        context += (earlier ^ earlier >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return context, context << HALF | tokens & LAST_WORD[level]


def _by_shard(context: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that contexts belong to, each with its rows."""
    place = (context >> HALF) % np.uint64(shards)
    place = place.astype(np.uint16 if shards <= 65_536 else np.uint32)
    order = np.argsort(place, kind="stable")
    starts = _run_starts(place[order])
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        yield int(place[order[start]]), order[start:end]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _pack_counts(keys: np.ndarray) -> bytes:
    """How often each key occurs: sorted, as differences, in planes of equally significant bytes."""
    keys = np.sort(keys)
    starts = _run_starts(keys)
    rows = np.vstack([np.diff(keys[starts], prepend=np.uint64(0)), np.diff(starts, append=len(keys)).astype(np.uint64)])
    planes = rows.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    return len(starts).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    width = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 16 * width, "zstd", asbytes=True), np.uint8).reshape(2, 8, width)
    steps, count = planes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    return np.cumsum(steps, dtype=np.uint64), count.astype(np.int64)


def count_sequences(docs: DataFrame, shards: int) -> DataFrame:
    """Packed counts of words (level 0), pairs and triples, summed up within blocks of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, COUNT_BYTES):
            words, numbers, _ = _tokens(block.column("text"))
            tokens = words[numbers]
            for level in range(3):
                context, keys = _sequences(tokens, level)
                for shard, rows in _by_shard(context, shards):
                    columns = [pa.array([level], pa.int32()), pa.array([shard], pa.int32()), pa.array([_pack_counts(keys[rows])])]
                    yield pa.RecordBatch.from_arrays(columns, names=["level", "shard", "counts"])

    return docs.select("text").mapInArrow(run, "level int, shard int, counts binary")


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """A monotone sequence as up to eight low bits and a unary bit vector of the high ones."""
    low_bits = min(8, max(0, int(values[-1] // max(1, len(values))).bit_length() - 1))
    high = (values >> low_bits) + np.arange(len(values))
    bits = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
    bits[high] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return {
        "low": (values & ((1 << low_bits) - 1)).astype(np.uint8) if low_bits else np.empty(0, np.uint8),
        "low_bits": np.array([low_bits]), "high": words,
        "ones": np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)).astype(np.uint32),
    }


def elias_fano_get(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at positions ``at``."""
    word, low_bits = np.searchsorted(code["ones"], at.astype(np.uint32), "right") - 1, int(code["low_bits"][0])
    bits = np.unpackbits(np.ascontiguousarray(code["high"][word]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    place = np.argmax(np.cumsum(bits, axis=1, dtype=np.uint8) == (at - code["ones"][word] + 1)[:, None], axis=1)
    high = word * 64 + place - at
    return (high << low_bits) + code["low"][at] if low_bits else high


def _code_book(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace probabilities by numbers of at most 256 values, which lie closer where probabilities are frequent."""
    codes = np.rint(np.clip(np.log10(chances), LOWEST, 0) / LOWEST * STEPS).astype(np.uint16)
    often = np.bincount(codes, minlength=STEPS + 1)
    present = np.flatnonzero(often)
    often = often[present]
    number = np.arange(len(present)) if len(present) <= 256 else (np.cumsum(often) - often) * 256 // len(codes)
    table = np.zeros(STEPS + 1, np.uint8)
    table[present] = number
    book = np.bincount(number, present * often) / np.maximum(1, np.bincount(number, often))
    return table[codes], 10 ** (book / STEPS * LOWEST)


#: The arrays of a shard; ``about`` is its level and number, and how many tokens and keys it has.
ARRAYS = {"about": np.int64, "words": np.uint64, "counts": np.int64, "heads": np.uint32, "contexts": np.uint16,
          "low_bits": np.int64, "low": np.uint8, "high": np.uint64, "ones": np.uint32, "weights": np.uint8, "weight_book": np.float64,
          "successors": np.uint32, "chances": np.uint8, "chance_book": np.float64}


def _levels(table: pa.Table) -> pa.Table:
    """One shard of a level from the counts of its keys."""
    level, shard = table.column("level")[0].as_py(), table.column("shard")[0].as_py()
    keys, n = map(np.concatenate, zip(*(_unpack_counts(block.as_py()) for block in table.column("counts"))))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    starts = _run_starts(keys)
    keys, n = keys[starts], np.add.reduceat(n, starts)
    levels = {"about": np.array([level, shard, n.sum(), len(keys)])}
    if level == 0:
        levels |= {"words": keys, "counts": n}
    else:
        contexts = (keys >> HALF).astype(np.uint32)
        starts = _run_starts(contexts)
        ends = np.append(starts, len(keys))
        counts, successors = np.add.reduceat(n, starts), np.diff(ends)
        chances, chance_book = _code_book((n - DISCOUNT) / np.repeat(counts, successors))
        weights, weight_book = _code_book(DISCOUNT * successors / counts)
        levels |= {
            # Contexts are found by their first 16 bits in a table, and by the rest behind it.
            "heads": np.searchsorted(contexts[starts], np.arange(1 << 16, dtype=np.uint32) << np.uint32(16)), "contexts": contexts[starts] & 0xFFFF,
            **elias_fano(ends), "weights": weights, "weight_book": weight_book,
            "successors": keys & LAST_WORD[1], "chances": chances, "chance_book": chance_book}
    return pa.table({"levels": [_pack([levels.get(name, np.empty(0)).astype(kind) for name, kind in ARRAYS.items()])]})


def _pack(arrays: list[np.ndarray]) -> bytes:
    """The arrays' lengths in bytes, then the arrays, each from a multiple of eight.

    With the line end that follows in the file, the next shard starts at one too.
    """
    sizes = np.array([array.nbytes for array in arrays], np.int64)
    return b"".join([sizes.tobytes(), *(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays), bytes(7)])


def _unpack(data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The levels of each shard in a file, as views of its bytes."""
    at = 0
    while at < len(data):
        sizes = data[at : at + 8 * len(ARRAYS)].view(np.int64)
        at += 8 * len(ARRAYS)
        levels = {}
        for (name, kind), size in zip(ARRAYS.items(), sizes.tolist()):
            levels[name] = data[at : at + size].view(kind)
            at += size + -size % 8
        yield levels
        at += 8


def train(docs: DataFrame) -> tuple[list[str], int]:
    """Build the trie; returns its files and how many shards each level has."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = 1 + size // SHARD_BYTES
    folder = new_run_folder(docs.sparkSession, "trie")
    (
        count_sequences(docs, shards).groupBy("level", "shard").applyInArrow(_levels, "levels binary")
        .select(F.col("levels").cast("string"))
        .write.option("compression", "none").text(folder)
    )
    return sorted(docs.sparkSession.read.text(folder).inputFiles()), shards


@lru_cache(maxsize=1)
def _load(files: tuple[str, ...]) -> dict[tuple[int, int], dict[str, np.ndarray]]:
    """Map all shards into memory, by level and number, from full paths or names of fetched files."""
    found = {}
    for file in files:
        path = file if os.path.isabs(file) else SparkFiles.get(file)
        if os.path.getsize(path):
            for levels in _unpack(np.asarray(np.memmap(path, np.uint8, "r"))):
                found[tuple(levels["about"][:2].tolist())] = levels
    return found


def _mounted(file: str) -> str | None:
    """The path of a file that every machine can open, if its store is mounted."""
    url = urlparse(file)
    return unquote(url.path) if url.scheme in ("", "file") else None


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    return at, (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _search(values: np.ndarray, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each wanted value between its own bounds: where it would be, and whether it is there."""
    low, high, open_rows = begin.copy(), end.copy(), np.flatnonzero(begin < end)
    while len(open_rows):
        middle = (low[open_rows] + high[open_rows]) // 2
        less = values[middle] < wanted[open_rows]
        low[open_rows[less]] = middle[less] + 1
        high[open_rows[~less]] = middle[~less]
        open_rows = open_rows[low[open_rows] < high[open_rows]]
    return low, (low < end) & (values[np.minimum(low, len(values) - 1)] == wanted)


def _after(trie, level: int, tokens: np.ndarray, shards: int, shorter: np.ndarray) -> np.ndarray:
    """Probability of each token after the ``level`` words before it, from that after fewer words."""
    context, keys = _sequences(tokens, level)
    chance = shorter.copy()
    for shard, rows in _by_shard(context, shards):
        if (level, shard) not in trie:
            continue
        levels = trie[level, shard]
        rows = rows[np.argsort(keys[rows])]  # neighbours in the trie are searched one after the other
        own = (keys[rows] >> HALF).astype(np.uint32)
        starts = _run_starts(own)
        sizes = np.diff(starts, append=len(own))
        head, rest = own[starts] >> 16, (own[starts] & 0xFFFF).astype(np.uint16)
        heads = np.append(levels["heads"], len(levels["contexts"])).astype(np.int64)
        at, known = _search(levels["contexts"], rest, heads[head], heads[head + 1])
        rows, at, sizes = rows[np.repeat(known, sizes)], at[known], sizes[known]
        if not len(rows):
            continue
        begin, end = (np.repeat(elias_fano_get(levels, place), sizes) for place in (at, at + 1))
        chance[rows] *= np.repeat(levels["weight_book"][levels["weights"][at]], sizes)
        at, hit = _search(levels["successors"], (keys[rows] & LAST_WORD[1]).astype(np.uint32), begin, end)
        chance[rows[hit]] += levels["chance_book"][levels["chances"][at[hit]]]
    return chance


def _word_counts(trie, words: np.ndarray, shards: int) -> np.ndarray:
    count = np.zeros(len(words), np.int64)
    for shard, rows in _by_shard(words, shards):
        if (0, shard) in trie:
            at, known = _find(trie[0, shard]["words"], words[rows])
            count[rows[known]] = trie[0, shard]["counts"][at[known]]
    return count


ADDED = {"n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}


def score(docs: DataFrame, trie: tuple[list[str], int], keep: list[str]) -> DataFrame:
    """Scores of each text, beside the columns ``keep``, which must not have the names of scores.

    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens of the training
    texts), ``base_score`` (word counts alone) and ``score``.
    """
    files, shards = trie
    for file in files:
        if not _mounted(file):
            docs.sparkSession.sparkContext.addFile(file)
    places = tuple(_mounted(file) or os.path.basename(file) for file in files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _load(places)
        total, distinct = (sum(int(own["about"][i]) for (level, _), own in levels.items() if level == 0) for i in (2, 3))
        for block in _blocks(batches, SCORE_BYTES):
            words, numbers, sizes = _tokens(block.column("text"))
            tokens, count = words[numbers], _word_counts(levels, words, shards)[numbers]
            base = (count + 1) / (total + distinct + 1)
            chance = _after(levels, 2, tokens, shards, _after(levels, 1, tokens, shards, base))
            starts = np.cumsum(sizes) - sizes
            known, *logs = (np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(chance)))
            scores = (sizes, known, np.full(len(sizes), total), *logs)
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in keep), *map(pa.array, scores)], names=[*keep, *ADDED])

    kinds = [*docs.select(*keep).schema, *(T.StructField(*column) for column in ADDED.items())]
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, T.StructType(kinds))
