"""The label model on simulated voters, and the scorer on held-out texts."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm import outliers, weak_labels
from ledgerflow.llm.tables import stored


def test_label_model_beats_single_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.5
    right = np.array([0.9, 0.85, 0.8, 0.75, 0.7])
    ballots = np.where(rng.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None]).astype(int)
    ballots[rng.random(ballots.shape) < 0.3] = -1
    patterns, which, counts = np.unique(ballots, axis=0, return_inverse=True, return_counts=True)
    good = weak_labels.fit_label_model(patterns, counts)[which.ravel()] > 0.5
    assert (good == truth).mean() > 0.88  # the best single voter reaches 0.78


def test_scorer_separates_junk(make_docs, prose):
    words = [f"{a}{b}" for a in ("ka", "lor", "mi") for b in "aeioustn"]
    clean = [prose(80, i, words) for i in range(300)]
    junk = [" ".join(w + "%%%" for w in prose(80, i, words).split()) for i in range(900, 960)]
    docs = make_docs(clean + junk + [None, ""])
    _, weights = weak_labels.train(docs, stored(outliers.measure(docs, []), "counted"))
    fresh = make_docs([prose(50, 5000, words), prose(50, 5001, words).replace(" ", "%%% "), None])
    scores = {row.doc_id: row.score for row in weak_labels.score(fresh, weights, ["doc_id"]).collect()}
    assert scores[0] > 0.7 > 0.3 > scores[1] and 0 <= scores[2] <= 1


def test_empty_table(make_docs):
    docs = make_docs(["x"]).limit(0)
    _, weights = weak_labels.train(docs, stored(outliers.measure(docs, []), "counted"))
    assert weak_labels.score(docs, weights, ["doc_id"]).count() == 0
