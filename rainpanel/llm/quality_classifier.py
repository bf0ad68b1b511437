"""Classify texts by quality with a regularised quadratic discriminant over text statistics.

Each text is measured once: rates of kinds of characters, word lengths and repetition, as logs
or logits so that they are closer to normal.  Each class (good and poor) is a normal
distribution with its own covariance, shrunk towards the pooled one and its diagonal, and held
as a Cholesky factor.  A text's score is the probability of the good class, from the
difference of the two log-densities and the classes' shares.

The fit uses sums, squares and products over all labelled rows, added up by Spark, so the
driver gets one small matrix per class.  A null or empty text is measured like any other: all
its counts are 0.  When only one class has labels its share decides; without labels the score
is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainpanel.llm.words import stretches, word_hashes

POOLED, DIAGONAL = 0.1, 0.02
#: Characters counted, by name.
KINDS = {
    "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "digits": b"0123456789",
    "symbols": b"#*$%&|<>", "exclamations": b"!", "stops": b".,;:?", "marks": b"\"'()[]{}/\\=+-_@~^`",
    "newlines": b"\n", "accents": bytes(range(194, 245)),
}
_TABLES = np.stack([np.isin(np.arange(256), np.frombuffer(kind, "u1")) for kind in KINDS.values()])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in stretches(batch.column("text")):
            n_bytes = np.diff(offsets)
            upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])[offsets]
            kinds = np.stack([np.diff(upto(table[data])) for table in _TABLES], axis=1)
            words, bounds = word_hashes(data, offsets)
            n_words = np.diff(bounds)
            text = np.repeat(np.arange(len(n_words)), n_words)
            again = np.zeros(len(words), bool)
            again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
            keyed = np.sort((text.astype("u8") << np.uint64(52)) | (words >> np.uint64(12)))
            fresh = np.concatenate([[True], keyed[1:] != keyed[:-1]])[:len(keyed)]
            owner = (keyed >> np.uint64(52)).astype("i8")
            distinct = np.bincount(owner[fresh], minlength=len(n_words))
            at = np.flatnonzero(fresh)
            runs = np.diff(np.append(at, len(keyed)))
            most = np.zeros(len(n_words), "i8")
            np.maximum.at(most, owner[at], runs)
            rate = lambda part, whole: np.log((part + 0.5) / (np.maximum(whole - part, 0) + 1.5))
            visible = n_bytes - (n_words - 1).clip(0)
            found = np.column_stack([
                rate(kinds, n_bytes[:, None]), np.log(n_words + 1.0), np.log((visible + 1) / (n_words + 1)),
                rate(distinct, n_words), rate(most, n_words),
                rate(np.bincount(text[again], minlength=len(n_words)), n_words)])
            rows = batch.slice(first, len(n_words))
            width = found.shape[1]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, found.size + 1, width, dtype="i4")), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "found"])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the statistics of every text."""
    return docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, found array<double>")


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    factor: np.ndarray  # inverse of the covariance's Cholesky factor
    level: float  # log of the class's share and of the density's scale

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.level - 0.5 * np.square((x - self.mean) @ self.factor.T).sum(axis=1)


@dataclass(frozen=True)
class Model:
    good: Gaussian | None
    poor: Gaussian | None
    share: float

    def score(self) -> Column:
        """The probability that the text measured in ``found`` is good."""
        good, poor = self.good, self.poor
        if good is None or poor is None:
            return F.lit(self.share)

        @F.pandas_udf("double")
        def probability(found: pd.Series) -> pd.Series:
            x = np.stack(found.to_numpy()) if len(found) else np.zeros((0, len(good.mean)))
            return pd.Series(1 / (1 + np.exp(np.clip(poor.log_density(x) - good.log_density(x), -500, 500))))

        return probability("found")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of 1, x and x x' of each class in this task, as numbered values."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        found = batch.column("found")
        x = found.flatten().to_numpy().reshape(len(batch), -1)
        x = np.column_stack([np.ones(len(x)), x])
        kind = batch.column("good").to_numpy()
        for one in np.unique(kind).tolist():
            part = x[kind == one]
            totals[one] = totals.get(one, 0) + part.T @ part
    for one, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(total.size, one, "i4")), pa.array(np.arange(total.size, dtype="i4")), pa.array(total.ravel())],
            ["good", "place", "value"])


def fit(labelled: DataFrame) -> Model:
    """Learn from all rows of ``found`` and ``good`` (0 or 1)."""
    rows = (
        labelled.filter("good in (0, 1)").select(F.col("good").cast("int").alias("good"), "found")
        .mapInArrow(_sums, "good int, place int, value double")
        .groupBy("good", "place").agg(F.sum("value").alias("value")).orderBy("good", "place").collect())
    sums = {}
    for kind in (0, 1):
        values = np.array([row["value"] for row in rows if row["good"] == kind])
        if len(values):
            sums[kind] = values.reshape(int(len(values) ** 0.5), -1)
    n = {kind: total[0, 0] for kind, total in sums.items()}
    if len(sums) < 2:
        return Model(None, None, float(next(iter(sums), 0.5)))
    means = {kind: total[0, 1:] / n[kind] for kind, total in sums.items()}
    own = {kind: total[1:, 1:] / n[kind] - np.outer(means[kind], means[kind]) for kind, total in sums.items()}
    total = n[0] + n[1]
    pooled = (n[0] * own[0] + n[1] * own[1]) / total

    def gaussian(kind: int) -> Gaussian:
        # The fewer rows a class has, the more it leans on the pooled covariance.
        weight = POOLED + (1 - POOLED) * len(pooled) / (len(pooled) + n[kind])
        spread = (1 - weight) * own[kind] + weight * pooled
        spread = (1 - DIAGONAL) * spread + DIAGONAL * np.diag(np.diag(pooled)) + 1e-4 * np.eye(len(pooled))
        lower = np.linalg.cholesky(spread)
        level = np.log(n[kind] / total) - np.log(np.diag(lower)).sum()
        return Gaussian(means[kind], np.linalg.inv(lower), float(level))

    return Model(gaussian(1), gaussian(0), float(n[1] / total))
