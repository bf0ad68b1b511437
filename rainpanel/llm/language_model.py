"""Score whole documents with a recurrent language model trained on the collection.

Tokens are words (A-Z lower-cased) and one end for each text.  All training texts are counted.
The ``NET`` most frequent words are symbols of the recurrent model; all others share one
symbol, after which the word itself has its add-one share of their counts.  So every text has a
probability, whatever its words.  As inputs those others stay apart, in ``RARE_INPUTS`` groups by
their hashes, and so tell the model something of what follows them.

Training runs in rounds, and each training document has its turn in one of them.  In a round,
every task carries the model through all words of its documents, and the tasks' weights are
averaged by their words in a tree of partial sums.  Scoring carries the state through each whole
text as well.

Counts of the ``KNOWN`` most frequent words, a few megabytes, go to all tasks.  Counts of the
rest are joined to the documents by word.

A null text counts as empty and is an end alone.  Without training texts no word is known, and
the model's score is that of a uniform choice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainpanel.llm import recurrent
from rainpanel.llm.words import stretches, word_hashes
from rainpanel.session import job_dir

NET = 8192
RARE_INPUTS = 4096
KNOWN = 400_000
ROUNDS = 2
#: Names of the end of a text and of all words outside the net; hashes of words are no smaller.
END, OTHER = 1, 0
#: Tokens counted, trained on or scored together in a task.
TOGETHER = 2_000_000


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Ids, tokens (as hashes) and text bounds of the rows of a task, many texts at a time."""
    ids, hashes, sizes, held = [], [], [], 0
    for batch in batches:
        for first, data, offsets in stretches(batch.column("text")):
            words, bounds = word_hashes(data, offsets)
            hashes.append(np.insert(np.maximum(words, np.uint64(2)), bounds[1:], np.uint64(END)))
            sizes.append(np.diff(bounds) + 1)
            ids.append(batch.column("doc_id").slice(first, len(offsets) - 1))
            held += len(hashes[-1])
            if held >= TOGETHER:
                yield ids, np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
                ids, hashes, sizes, held = [], [], [], 0
    if hashes:
        yield ids, np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _tokens(batches):
        words, counts = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view("i8")), pa.array(counts)], ["word", "n"])


class Lexicon:
    """Known words in order of their hashes, with their counts and symbols."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        """``words`` descend by count; ``total`` counts all training tokens."""
        inside = min(NET - 1, len(words))
        names = np.append(words[:inside], np.uint64(OTHER))
        sizes = np.append(counts[:inside], total - counts[:inside].sum()).astype("f8")
        order = np.argsort(-sizes, kind="stable")
        self.counts = sizes[order] + 0.5  # no symbol is impossible
        self.starts = recurrent.classes_of(self.counts)
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        self.other = int(place[-1])
        ends = np.flatnonzero(names == END)
        self.end = int(place[ends[0]]) if len(ends) else self.other
        by_hash = np.argsort(words, kind="stable")
        self.words = np.append(words[by_hash], np.uint64((1 << 64) - 1))
        self.known = np.append(counts[by_hash], 0)
        self.symbols = np.append(np.where(by_hash < inside, np.append(place[:-1], 0)[np.minimum(by_hash, inside)], self.other), self.other)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol, input and count of each token; the count is 0 when it is not among the known."""
        at = np.searchsorted(self.words, tokens)
        same = self.words[at] == tokens
        symbols = np.where(same, self.symbols[at], self.other)
        rare = len(self.counts) + (tokens % np.uint64(RARE_INPUTS)).astype("i8")
        return symbols, np.where(symbols == self.other, rare, symbols), np.where(same, self.known[at], 0)


def _packed(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([value.ravel() for value in weights.values()])


def _unpacked(packed: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    edges = np.cumsum([value.size for value in like.values()])[:-1]
    return {name: part.reshape(value.shape).astype("f4")
            for (name, value), part in zip(like.items(), np.split(packed, edges))}


def train(docs: DataFrame, lexicon) -> dict[str, np.ndarray]:
    """Weights learned from ``docs``; ``lexicon`` is a broadcast ``Lexicon``."""
    spark = docs.sparkSession
    weights = recurrent.initial(lexicon.value.counts, RARE_INPUTS)
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, trainer, n = lexicon.value, None, 0
            for _, tokens, bounds in _tokens(batches):
                trainer = trainer or recurrent.Trainer(sent.value, known.starts)
                trainer.learn(*known.find(tokens)[:2], bounds, known.end)
                n += len(tokens)
            if trainer:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(_packed(trainer.weights) * np.float32(n)).tobytes()]), pa.array([n])], ["weights", "n"])

        own = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn)
        learned = own.mapInArrow(learn, "weights binary, n long").rdd.map(
            lambda row: (np.frombuffer(row["weights"], "f4"), row["n"]))
        add = lambda a, b: (a[0] + b[0], a[1] + b[1])
        total, n = learned.treeAggregate((np.float32(0), 0), add, add, depth=3)
        if n:  # a small collection can leave a round without documents
            weights = _unpacked(total / n, weights)
    return weights


def score(docs: DataFrame, trains: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, ``unigram`` (log10 probability of the text by
    add-one counts) and ``score`` (by the model) of every row; ``trains`` marks training rows."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "language_model")
    texts = docs.select("doc_id", "text")
    training = docs.filter(trains).select("doc_id", "text")
    training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_all, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    words, sizes = top["word"].to_numpy().view("u8"), top["n"].to_numpy()
    lexicon = spark.sparkContext.broadcast(Lexicon(words, sizes, n_all))
    weights = spark.sparkContext.broadcast(train(training, lexicon) if n_all else recurrent.initial(lexicon.value.counts, RARE_INPUTS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        for ids, tokens, bounds in _tokens(batches):
            symbols, inputs, found = known.find(tokens)
            add = lambda values: np.add.reduceat(values, bounds[:-1])
            logs, other = np.log10(found + 1.0), symbols == known.other
            net = recurrent.log_probabilities(
                symbols, inputs, bounds, known.end, known.starts, weights.value) / np.log(10)
            rest = np.flatnonzero(found == 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rest, bounds).astype("i4")), pa.array(tokens[rest].view("i8")))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array(np.diff(bounds)), pa.array(add((found > 0).astype("i8"))),
                 pa.array(add(logs)), pa.array(net + add(np.where(other, logs, 0.0))), pa.array(add(other.astype("i8"))), lists],
                ["doc_id", "n_tokens", "n_known", "logs", "net", "n_other", "rest"])

    kind = "doc_id long, n_tokens long, n_known long, logs double, net double, n_other long, rest array<long>"
    numbered = texts.mapInArrow(measure, kind).withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    rest = (
        measured.select("row", F.explode("rest").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    )
    inside = int(sizes[:NET - 1].sum())
    n_other, other_types = n_all - inside, max(0, n_types - (NET - 1))
    more = F.coalesce("more", F.lit(0.0))
    return (
        measured.drop("rest").join(rest, "row", "left")
        .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                F.lit(int(n_all)).cast("long").alias("train_tokens"),
                (F.col("logs") + more - F.col("n_tokens") * float(np.log10(n_all + n_types + 1))).alias("unigram"),
                (F.col("net") + more - F.col("n_other") * float(np.log10(n_other + other_types + 1))).alias("score"))
    )
