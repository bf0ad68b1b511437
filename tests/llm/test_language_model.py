import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainpanel.llm import language_model, recurrent
from tests.llm.conftest import words


def test_unigram_score_and_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "NET", 20)
    monkeypatch.setattr(language_model, "KNOWN", 40)
    found = language_model.score(docs, F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True)))
    tokens = [(n, words(t) + [None]) for n, t in texts]
    counts = Counter(w for n, own in tokens if n is None or n % 4 != 1 for w in own)
    total = sum(counts.values())
    wanted = Counter((n, len(own), sum(w in counts for w in own), total,
                      round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), 5)) for n, own in tokens)
    rows = found.collect()
    assert Counter((*row[:4], round(row["unigram"], 5)) for row in rows) == wanted
    assert all(row["score"] < 0 for row in rows)


def test_probabilities_of_all_symbols_sum_to_one():
    counts = np.array([50.0, 20, 10, 5, 5, 3, 2, 1])
    weights, starts = recurrent.initial(counts), recurrent.classes_of(counts)
    rng = np.random.default_rng(1)
    weights = {name: value + rng.normal(0, 0.3, value.shape).astype("f4") for name, value in weights.items()}
    pairs = np.array([[a, b] for a in range(8) for b in range(8)]).ravel()
    logs = recurrent.log_probabilities(pairs, pairs, np.arange(0, 129, 2), 0, starts, weights)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_training_learns_an_order():
    texts = np.tile(np.array([1, 2, 3, 0]), 4000)
    bounds, counts = np.arange(0, len(texts) + 1, 40), np.full(4, 4000.0)
    weights, starts = recurrent.initial(counts), recurrent.classes_of(counts)
    trainer = recurrent.Trainer(weights, starts)
    before = recurrent.log_probabilities(texts, texts, bounds, 0, starts, weights).sum()
    trainer.learn(texts, texts, bounds, 0)
    assert recurrent.log_probabilities(texts, texts, bounds, 0, starts, trainer.weights).sum() > 0.3 * before


def one_by_one(weights, starts, symbols, inputs, first):
    """Log-probability of a text, symbol by symbol and with every symbol of a class summed up."""
    sigmoid, h, state, total = lambda x: 1 / (1 + np.exp(-x)), recurrent.HIDDEN, np.zeros(recurrent.HIDDEN), 0.0
    w = {name: value.astype("f8") for name, value in weights.items()}
    for before, symbol in zip([first, *inputs[:-1]], symbols):
        given, carried = w["embed"][before] @ w["input"] + w["gates"], state @ w["state"]
        keep, reset = sigmoid(given[:h] + carried[:h]), sigmoid(given[h:2 * h] + carried[h:2 * h])
        state = keep * state + (1 - keep) * np.tanh(given[2 * h:] + reset * carried[2 * h:])
        one = int(np.searchsorted(starts, symbol, "right")) - 1
        classes = np.exp(state @ w["to_class"] + w["class_bias"])
        inside = np.exp(w["to_symbol"] @ state + w["symbol_bias"])[starts[one]:starts[one + 1]]
        total += np.log(classes[one] / classes.sum() * inside[symbol - starts[one]] / inside.sum())
    return total


def test_scores_and_gradients_match_a_plain_version(monkeypatch):
    rng = np.random.default_rng(4)
    counts = np.sort(rng.integers(1, 900, 300))[::-1].astype("f8")
    weights, starts = recurrent.initial(counts, 20), recurrent.classes_of(counts)
    weights = {name: value + rng.normal(0, 0.2, value.shape).astype("f4") for name, value in weights.items()}
    bounds = np.array([0, 1, 40, 40, 95, 100])[[0, 1, 2, 4, 5]]
    symbols, inputs = rng.integers(0, 300, 100), rng.integers(0, 320, 100)
    plain = lambda w: [one_by_one(w, starts, symbols[a:b], inputs[a:b], 7) for a, b in zip(bounds, bounds[1:])]
    assert recurrent.log_probabilities(symbols, inputs, bounds, 7, starts, weights) == pytest.approx(plain(weights), rel=1e-4)

    # In a window as long as every text, the gradient is that of the whole score.
    monkeypatch.setattr(recurrent, "WINDOW", 64)
    monkeypatch.setattr(recurrent, "LEAST_WINDOWS", 1)
    monkeypatch.setattr(recurrent, "STREAMS", 3)
    trainer, found = recurrent.Trainer(weights, starts), {}
    monkeypatch.setattr(trainer, "_apply", lambda: found or found.update({k: g.copy() for k, g in trainer.grads.items()}))
    trainer.learn(symbols, inputs, bounds, 7)
    for name, at in (("embed", (7, 3)), ("state", (2, 60)), ("input", (5, 30)), ("to_class", (1, 2)), ("symbol_bias", (int(symbols[0]),))):
        moved = [{**weights, name: weights[name].astype("f8")} for _ in range(2)]
        for one, step in zip(moved, (1e-4, -1e-4)):
            one[name][at] += step
        slope = (sum(plain(moved[1])) - sum(plain(moved[0]))) / 2e-4
        assert found[name][at] == pytest.approx(slope, rel=2e-2, abs=2e-3)


def test_training_covers_whole_documents(spark):
    """An order of words that takes many steps to learn is known after a few long documents."""
    rows = [(i, " ".join(["up", "down", "left", "right"] * 1000)) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for row in language_model.score(docs, F.lit(True)).collect():
        assert row["score"] > 0.3 * row["unigram"]


def test_one_training_document(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert language_model.score(docs, F.lit(True)).first()["score"] < 0


def test_empty_table(docs):
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
    assert language_model.score(docs.limit(9), F.lit(False)).count() == 9
