"""Byte-level BPE encoding and decoding in linear time.

A rank file gives every token's bytes and its merge priority.  Plain BPE
repeats "merge the best pair", which is quadratic on long words.  This encoder
instead walks each piece of text from left to right:

1. An Aho-Corasick automaton (its keys are token bytes mapped to Latin-1
   characters) finds the longest token that starts at every byte.
2. The walk takes that longest token if it is compatible with the token before
   it, meaning that plain BPE would keep the boundary between the two.
   Otherwise it tries the next shorter token, and backs up one token when none
   is left.  A byte offset that failed once is never tried again.

The only sequence in which all neighbours are compatible is the one that the
merges produce, so the ids are exactly those of plain BPE.  Compatibility of a
token pair and the ids of frequent pieces are memoised.

Unicode classes are those of the running Python, so letters that a newer or
older Unicode version adds may be split differently elsewhere.

Null texts are encoded as empty texts: no ids, empty decoded bytes.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ABOVE_BASIC = re.compile("[\U00010000-\U0010ffff]").search

#: Pieces whose ids a worker remembers, and the longest piece worth it.
MEMO_PIECES = 250_000
MEMO_CHARS = 48
#: Bytes of text (or ids) turned into one Arrow batch.
BATCH_BYTES = 6_000_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """Token bytes in rank order from a rank file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tuple(ranked[rank] for rank in range(len(ranked)))


@lru_cache(maxsize=2)
def _classes(last: int) -> dict[str, str]:
    """Character ranges, up to ``last``, of the Unicode classes that split patterns use."""
    letters: dict[str, list[str]] = {"L": [], "N": []}
    chars = map(chr, range(last + 1))
    for kind, run in groupby(chars, lambda c: unicodedata.category(c)[0]):
        run = list(run)
        if kind in letters:
            letters[kind].append(f"{run[0]}-{run[-1]}")
    spaces = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return {r"\p{L}": "".join(letters["L"]), r"\p{N}": "".join(letters["N"]), r"\s": spaces}


def compile_split(pattern: str, last: int = sys.maxunicode) -> re.Pattern:
    """Compile a split pattern with \\p{L}, \\p{N} and \\s spelled out as ranges.

    ``re`` looks ranges up to U+FFFF up in a bitmap and walks through those
    above, so texts without such characters deserve a pattern of their own.
    """
    classes, inside, out = _classes(last), False, []
    for part in re.findall(r"\\p\{\w\}|\\.|.", pattern, re.DOTALL):
        if part in classes:
            out.append(classes[part] if inside else f"[{classes[part]}]")
        elif part == r"\S":
            out.append(f"[^{classes[chr(92) + 's']}]")
        else:
            inside = part == "[" or (inside and part != "]")
            out.append(part)
    return re.compile("".join(out))


class Encoder:
    """Encodes text to token ids by a rank list."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.size = [len(token) for token in tokens]
        self.halves = [self._halves(token, i) for i, token in enumerate(tokens)]
        self.joined = {pair: i for i, pair in enumerate(self.halves) if pair}
        # A token that its own merges never produce is only used for a piece
        # that equals it.
        reachable = [i for i, token in enumerate(tokens) if len(token) == 1 or self.halves[i]]
        usable = {tokens[i]: i for i in reachable}
        self.shorter = [
            next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), -1)
            for token in tokens
        ]
        self.automaton = ahocorasick.Automaton()
        for i in reachable:
            self.automaton.add_word(tokens[i].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.split_any = compile_split(pattern).findall
        self.split_basic = compile_split(pattern, 0xFFFF).findall
        self.pairs = _PairMemo(self)
        self.pieces = _PieceMemo(self)

    def _halves(self, token: bytes, own: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``, if its merges reach it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.rank.get(a + b, own) for a, b in zip(parts, parts[1:])]
            best = min(merges)
            if best >= own:
                return None
            at = merges.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.rank[parts[0]], self.rank[parts[1]]) if len(parts) == 2 else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps the boundary between two adjacent tokens.

        Undoes the merges of both tokens, latest first.  The boundary is lost
        if the parts that touch it could have merged before the step undone.
        """
        a, b, before = left, right, len(self.size)
        while True:
            if self.joined.get((a, b), before) < before:
                return False
            if self.halves[a] is None and self.halves[b] is None:
                return True
            # Among equal merges the left one comes first.
            if self.halves[b] is None or (self.halves[a] is not None and a > b):
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        whole = self.rank.get(data)
        if whole is not None:
            return (whole,)
        size, shorter, pairs = self.size, self.shorter, self.pairs
        longest = [0] * (len(data) + 1)
        for last, token in self.automaton.iter(data.decode("latin-1")):
            longest[last + 1 - size[token]] = token  # later matches are longer
        open_at = bytearray(b"\x01") * (len(data) + 1)
        ids = []
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0:
                end = at + size[token]
                if open_at[end] and (not ids or pairs[ids[-1] << 32 | token]):
                    break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at, token = end, longest[end]
            else:
                open_at[at] = 0
                token = ids.pop()
                at -= size[token]
        return tuple(ids)

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if ABOVE_BASIC(text) else self.split_basic(text)

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.pieces.__getitem__, self.split(text)))


class _PairMemo(dict):
    """Compatibility by token pair, packed into one integer."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        if len(self) >= 4 * MEMO_PIECES:
            self.clear()
        kept = self[pair] = self.encoder.compatible(pair >> 32, pair & 0xFFFFFFFF)
        return kept


class _PieceMemo(dict):
    """Ids by piece; computes missing ones and starts afresh when full."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encoder.encode_piece(piece)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...], pattern: str) -> Encoder:
    return Encoder(tokens, pattern)


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes; a longer row gets its own range."""
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array, without: str) -> pa.RecordBatch:
    kept = [i for i, field in enumerate(batch.schema) if field.name != without]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + [column], names=[batch.schema[i].name for i in kept] + [name]
    )


def encode(docs: DataFrame, tokens: tuple[bytes, ...], text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the column ``text`` with ``ids``, the token ids of the whole text."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokens)  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value, pattern)
        for batch in batches:
            column = batch.column(text)
            sizes = column.cast(pa.binary()).fill_null(b"")
            sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int32)[sizes.offset : sizes.offset + len(sizes) + 1])
            for start, end in _runs(sizes, BATCH_BYTES):
                found = [
                    np.fromiter(encoder.encode(value), np.int32) if value else np.empty(0, np.int32)
                    for value in column[start:end].to_pylist()
                ]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield _with_column(batch.slice(start, end - start), ids, lists, text)

    kept = [field for field in docs.schema if field.name != text and field.name != ids]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*[f"`{field.name}`" for field in kept], f"`{text}`").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: tuple[bytes, ...], ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the column ``data``: the bytes that the token ids stand for."""
    shipped = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(b"".join(shipped.value), np.uint8)
        size = np.array([len(token) for token in shipped.value])
        first = np.cumsum(size) - size
        for batch in batches:
            column = batch.column(ids)
            counts = np.diff(column.offsets.to_numpy())
            for start, end in _runs(counts * 4, BATCH_BYTES // 2):
                part = column.slice(start, end - start)
                codes = part.flatten().to_numpy()
                sizes = size[codes]
                ends = np.cumsum(sizes)
                flat = table[np.repeat(first[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
                offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts[start:end])])]
                values = pa.Array.from_buffers(
                    pa.binary(), end - start, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)]
                )
                yield _with_column(batch.slice(start, end - start), data, values, data)

    kept = [field for field in encoded.schema if field.name != data]
    schema = T.StructType([*kept, T.StructField(data, T.BinaryType())])
    return encoded.select(*[f"`{field.name}`" for field in kept]).mapInArrow(run, schema)
