"""Quality classifier trained on weak labels.

Simple heuristics vote on each document: good, bad or no opinion.  They overlap
and err, so a label model estimates by expectation-maximisation how each of them
votes on good and on bad documents, without any hand-made label.  It sees all
documents, as counts of the few hundred possible vote patterns.  The posterior of
a document's pattern is its weak label.

A linear scorer over hashed word features learns these labels from about
``TRAIN_DOCS`` documents, picked by a hash, and then scores every whole text.
It generalises to documents on which the heuristics have no opinion.

A null or empty text has no words; its score is the scorer's bias and it is never
kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import outliers

#: Documents that the scorer is fitted on.
TRAIN_DOCS = 6_000
FEATURES = 1 << 16
EPOCHS = 60
RATE = 1.0
MEMO_WORDS = 300_000
#: Documents below this score go.  Junk is weighed up in training, so clean texts seldom come near it.
KEEP_FROM = 0.25


def votes() -> dict[str, Column]:
    """The heuristics: 1 good, 0 bad, -1 no opinion, from the counts of a text."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    accuse = lambda sign: F.when(sign, 0).otherwise(-1)
    length, symbols = share("word_chars", "n_words"), share("n_symbols", "word_chars")
    repeats, capitals, echoes = share("n_repeat_words", "n_words"), share("n_capitals", "word_chars"), share("n_echoes", "n_words")
    ordinary = (symbols < 0.01) & (repeats < 0.1) & (capitals < 0.15) & (echoes < 0.05) & length.between(3, 9)
    return {
        "few_words": accuse(F.col("n_words") < 10),
        "symbols": accuse(symbols > 0.04),
        "symbols_by_word": accuse(F.col("n_symbols") > 0.2 * F.col("n_words")),
        "repeated_words": accuse(repeats > 0.3),
        "echoes": accuse(echoes > 0.3),
        "capitals": accuse(capitals > 0.4),
        "word_length": accuse(~length.between(2.5, 12)),
        "ordinary": F.when(ordinary & (F.col("n_words") >= 10), 1).otherwise(-1),
        "long_and_plain": F.when((F.col("n_words") > 60) & (symbols < 0.01) & (echoes < 0.05) & (capitals < 0.15), 1).otherwise(-1),
    }


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each vote pattern is a good document.

    Alternates between the posteriors, given each heuristic's accuracy, and the
    accuracies, given the posteriors.  Both classes are equally likely a priori,
    so rare junk is not explained away as errors of the heuristic that finds it.
    """
    cast = patterns >= 0
    accuracy = np.full(patterns.shape[1], 0.8)
    for _ in range(rounds):
        odds = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-(np.where(patterns == 1, 1, -1) * cast * odds).sum(1)))
        agree = np.where(patterns == 1, good[:, None], 1 - good[:, None]) * cast
        # Ten imagined votes, eight of them right, steady heuristics that seldom vote.
        accuracy = np.clip((counts @ agree + 8) / (counts @ cast + 10), 0.55, 0.99)
    return good


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself, its ending and its letter case."""
    shape = b"upper" if word.isupper() and len(word) > 2 else b"other"
    return [zlib.crc32(x) % FEATURES for x in (word, b"\x00" + word[-2:], b"\x01" + shape)]


ECHO = zlib.crc32(b"\x02echo") % FEATURES


def _fit(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """Logistic regression on mean word features; the last weight is the bias."""
    rows, columns, values = [], [], []
    for row, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").split()
        found = [feature for word in words for feature in word_features(word)]
        found += [ECHO] * sum(map(eq, words, islice(words, 1, None)))
        feature, count = np.unique(np.array(found, np.int64), return_counts=True)
        rows.append(np.full(len(feature), row))
        columns.append(feature)
        values.append(count / max(1, len(words)))
    row, column, value = map(np.concatenate, (rows, columns, values))
    weights, bias, past = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-6)
    balance = np.where(labels > 0.5, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
    balance = np.minimum(balance, 10) / len(labels)
    for _ in range(EPOCHS):
        score = np.bincount(row, value * weights[column], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * balance
        slope = np.bincount(column, value * error[row], FEATURES)
        past += slope**2
        weights -= RATE * slope / np.sqrt(past)
        bias -= RATE * error.sum()
    return np.append(weights, bias)


class _WordWeights(dict):
    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        weight = self[word] = float(self.weights[word_features(word)].sum())
        return weight


def train(docs: DataFrame, counted: DataFrame) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """The label model's posterior by vote pattern, and the scorer's weights.

    ``counted`` is a stored table with the counts of ``outliers.measure``.
    """
    names = list(votes())
    table = counted.select(*[vote.alias(name) for name, vote in votes().items()]).groupBy(*names).count().collect()
    if not table:
        return {}, np.zeros(FEATURES + 1)
    patterns, counts = np.array([row[:-1] for row in table]), np.array([row[-1] for row in table])
    posterior = dict(zip(map(tuple, patterns.tolist()), fit_label_model(patterns, counts).tolist()))
    part = min(1.0, TRAIN_DOCS / counts.sum())
    picked = docs.select("text").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(part * 1_000_000))
    known = F.create_map(*[F.lit(x) for key, p in posterior.items() for x in (" ".join(map(str, key)), p)])
    labelled = outliers.measure(picked, ["text"]).select(
        "text", known[F.concat_ws(" ", *[vote.cast("string") for vote in votes().values()])].alias("label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            weights = _fit([row["text"] for row in rows], np.array([row["label"] for row in rows]))
            yield pa.RecordBatch.from_pydict({"weights": [weights.tolist()]})

    fitted = labelled.repartition(1).mapInArrow(fit, "weights array<double>").collect()  # one row
    return posterior, np.array(fitted[0].weights if fitted else np.zeros(FEATURES + 1))


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a text is good."""
    shipped = docs.sparkSession.sparkContext.broadcast(weights)  # FEATURES numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, echo, bias = _WordWeights(shipped.value), shipped.value[ECHO], shipped.value[-1]
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                total = sum(map(by_word.__getitem__, words)) + echo * sum(map(eq, words, islice(words, 1, None)))
                scores.append(total / max(1, len(words)) + bias)
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [pa.array(chance)], names=[*keep, "score"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*keep).dtypes)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{kinds}, score double")
