"""Score texts for toxicity by the distance between two compressions.

Two zstandard dictionaries are trained, one on words typical of toxic texts and one on words of
ordinary texts.  A window is one word, repeated so that even a short one leaves room for
compression.  The window's *gain* is how many bytes shorter it gets with the toxic dictionary
than with the ordinary one; words that only share a stem with toxic ones gain as well.  How
many windows of a text pass each of several gains, and the best gains, make its score through
a logistic curve calibrated on labelled texts that the dictionaries have not seen.

Texts are lower-cased (A-Z).  Every word of a text counts, wherever it stands; a null or empty
text has no windows and gets the score of a text without gains.  Without labels of both kinds
every text gets the share of toxic ones among the labels seen, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainpanel.session import cut_lineage

REPEATS = 3
LEVEL = 19
DICTIONARY_BYTES = 16_384
#: Labelled texts that the model learns from, at most, of each kind.
SAMPLE = {1: 4_000, 0: 12_000}
#: Words that a dictionary is trained on, at most.
TYPICAL = 30_000
GAINS = (2, 3, 4, 5, 6, 8)
CACHED_WORDS = 1_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _window(word: bytes) -> bytes:
    return b" " + (word + b" ") * REPEATS


class _Gains(dict):
    """The gain of each word, computed once."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.compress = []
        for content in (ordinary, toxic):
            shape = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(compression_params=shape)
            self.compress.append(zstandard.ZstdCompressor(dict_data=words, compression_params=shape).compress)

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        window = _window(word)
        ordinary, toxic = self.compress
        self[word] = gain = len(ordinary(window)) - len(toxic(window))
        return gain


@lru_cache(maxsize=1)
def _gains(toxic: bytes, ordinary: bytes) -> _Gains:
    """The gains known to this process, so that later tasks find them."""
    return _Gains(toxic, ordinary)


def _features(text: str | None, gains: _Gains) -> list[float]:
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    found = np.fromiter(map(gains.__getitem__, words), "i8", len(words))
    best = np.sort(np.partition(found, -3)[-3:] if len(found) > 3 else np.append(found, [0] * 3))[::-1]
    passed = [int((found >= gain).sum()) for gain in GAINS]
    return [*(np.log((n + 0.1) / (len(words) + 10)) for n in passed), *(np.log1p(n) for n in passed[2:5]),
            best[0] / 4, best[:3].mean() / 4, np.log1p(len(words))]


@dataclass(frozen=True)
class Model:
    """Dictionaries and the calibrated curve; without dictionaries ``share`` is every score."""

    toxic: bytes
    ordinary: bytes
    share: float
    means: np.ndarray | None = None
    scales: np.ndarray | None = None
    weights: np.ndarray | None = None

    def features(self) -> Column:
        """Gains of the windows of ``text``, summed up."""
        toxic, ordinary = self.toxic, self.ordinary

        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            gains = _gains(toxic, ordinary)
            return pd.Series([_features(text, gains) for text in texts])

        return measure("text")

    def score(self) -> Column:
        """The probability that ``text`` is toxic."""
        if self.weights is None:
            return F.lit(self.share)
        model = self

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            gains = _gains(model.toxic, model.ordinary)
            for texts in batches:
                found = np.array([_features(text, gains) for text in texts]).reshape(len(texts), -1)
                at = (found - model.means) / model.scales @ model.weights[:-1] + model.weights[-1]
                yield pd.Series(1 / (1 + np.exp(-np.clip(at, -50, 50))))

        return probability("text")


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and, last, the constant of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights = weights + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _dictionary(words: list[tuple[str, int]]) -> bytes:
    """A dictionary trained on the windows of (word, weight), heavier words more often."""
    samples = [_window(word.encode()) for word, weight in words for _ in range(weight)]
    order = np.random.default_rng(5).permutation(len(samples))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [samples[i] for i in order]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:].rjust(8)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (doc_id, toxic: 0 or 1) of the texts of ``docs``.

    At most ``SAMPLE`` labels of each kind are used, those with the smallest hashes, so they can
    be sent to all tasks.  Two thirds of them train the dictionaries, the others calibrate the
    scores.  Only word counts and features reach the driver.
    """
    ranked = labels.filter("toxic in (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id", F.lit(3)).alias("rank"))
    drawn = [ranked.filter(F.col("toxic") == kind).orderBy("rank").limit(most) for kind, most in SAMPLE.items()]
    drawn = F.broadcast(drawn[0].union(drawn[1]))
    sample = cut_lineage(docs.join(drawn, docs["doc_id"] == drawn["_id"]).select("text", "toxic", "rank"))
    counts = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return Model(b"", b"", float(share))
    trains = F.pmod(F.col("rank"), F.lit(3)) != 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = cut_lineage(
        sample.filter(trains).select("toxic", F.explode(F.array_distinct(F.split(lower, r"[ \t-\r]+"))).alias("word"))
        .filter("word != ''").groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    odds = counts[0] / counts[1]
    typical = words.filter((F.col("toxic") >= 3) & (F.col("toxic") * odds > 20 * (F.col("ordinary") + 0.2)))
    typical = typical.orderBy(F.desc("toxic"), "word").limit(TYPICAL).collect()
    common = words.filter("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(2 * TYPICAL).collect()
    if not typical or not common:
        return Model(b"", b"", float(share))
    model = Model(_dictionary([(row["word"], min(8, max(1, row["toxic"] // 3))) for row in typical]),
                  _dictionary([(row["word"], 1) for row in common]), float(share))
    rows = sample.filter(~trains).select("toxic", model.features().alias("found")).collect()
    y = np.array([row["toxic"] for row in rows], float)
    if len(set(y.tolist())) < 2:
        return Model(b"", b"", float(share))
    x = np.array([row["found"] for row in rows])
    means, scales = x.mean(axis=0), x.std(axis=0) + 1e-3
    return replace(model, means=means, scales=scales, weights=_logistic((x - means) / scales, y))
