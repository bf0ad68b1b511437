"""Remove passages that also stand earlier in the collection, to the byte.

A byte goes when any string of ``LENGTH`` bytes over it also starts earlier: in a document with
a smaller id, or earlier in its own.  Every repeat of that length is found:

1. *Anchors* are chosen by content: in any ``LENGTH`` bytes the ``GRAM`` bytes with the smallest
   hash are one.  So equal strings share an anchor at the same place, and only one byte in
   about forty starts one.
2. Equal anchors meet by a shuffle.  An anchor's *context* is all that a string over it can
   reach.  When an earlier context is the same, by 96 bits of hash, the whole of it is a repeat.
3. The other contexts, where repeats begin or end, go into an enhanced suffix array for each
   group of anchors: one order by what follows and one by what stands before, each with its
   common-prefix lengths.  The intervals of both at matching depths are the repeats with all
   their occurrences; a differing byte on the left ends a repeat just as one on the right does.
   All occurrences but the first are marked.  Groups of more than ``MOST_CONTEXTS`` are
   compared string by string through a shuffle instead, as one task should not hold them.

A null text counts as empty.  Texts shorter than ``LENGTH`` bytes lose nothing, and longer ones
are read whole.  In place of a null id stands a negative number made from the text's hash, so such
rows come before all ids from 0.  Of different texts with the same id, one counts as earlier throughout.
Copies of a whole text under the same id all count as its first occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.llm.words import mixed, powers, stretches
from rainpanel.session import job_dir

LENGTH = 100
GRAM = 24
REACH = LENGTH - GRAM
MOST_CONTEXTS = 50_000
#: Contexts of small groups put into one suffix array.
TOGETHER = 20_000
MARKS_TOGETHER = 500_000
#: A spot is a position in a text, with some bits of the text's hash above it.
SPOT_BITS = 40
TAGS = (1 << 22) - 1
_VALUES = [mixed(np.arange(256, dtype="u8") + np.uint64(seed)) | np.uint64(1) for seed in (99, 1_000_099)]


def _hasher(data: np.ndarray, which: int = 0):
    """A function that gives the hash of data[start:end] for arrays of starts and ends; ``which``
    of two independent ones."""
    raised, inverses = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(_VALUES[which][data] * raised[:len(data)], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * inverses[start])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` successive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - width + done], values[width - done:]) if done < width else values


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Position and text of each anchor of a stretch, a hash of its context, and one of the anchor
    itself with half of another of its context below."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in ("i8", "i8", "u8", "u8"))
    hashed = _hasher(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = (hashed(slice(0, len(at)), slice(GRAM, None)) >> np.uint64(32)).astype("u4")
    least = _sliding(grams, REACH + 1, np.minimum)
    inside = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] >= np.arange(len(least)) + LENGTH
    least = np.where(inside, least, 0)
    padded = np.concatenate([np.zeros(REACH, "u4"), least, np.zeros(REACH, "u4")])
    at = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == grams)
    text = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(at - REACH, offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
    reach = (at - start).astype("u8") * np.uint64(1000) + (end - at).astype("u8")
    context, other = (mixed(of(start, end) + reach) for of in (hashed, _hasher(data, 1)))
    return at, text, context, (grams[at].astype("u8") << np.uint64(32)) | (other >> np.uint64(32))


def _sorted_marks(marks: np.ndarray, others: np.ndarray, ids: np.ndarray, spots: np.ndarray) -> pa.RecordBatch:
    """Marks of a task's texts; those that repeat one before them are dealt out by text instead."""
    order = np.lexsort((spots, ids, others, marks))
    marks, others, ids, spots = (column[order] for column in (marks, others, ids, spots))
    sure = np.concatenate([[False], (marks[1:] == marks[:-1]) & (others[1:] == others[:-1])])
    own = mixed(ids.view("u8") ^ (spots >> SPOT_BITS).astype("u8"))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(sure, np.uint64(0), marks).view("i8")), pa.array(np.where(sure, own, others).view("i8")),
         pa.array(sure), pa.array(ids), pa.array(spots)], ["mark", "other", "sure", "id", "spot"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of all anchors; a text met again in this task is skipped unless its id is smaller."""
    least: dict[int, int] = {}
    held, n = [], 0
    for batch in batches:
        ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
        fresh = np.zeros(len(ids), bool)
        for i, (whole, one) in enumerate(zip(batch.column("whole").to_pylist(), ids.tolist())):
            if one < least.get(whole, one + 1):
                least[whole] = one
                fresh[i] = True
        rows = np.flatnonzero(fresh)
        for first, data, offsets in stretches(batch.column("text").take(pa.array(rows))):
            at, text, *marks = _anchors(data, offsets)
            row = rows[first + text]
            held.append((*marks, ids[row], (tags[row] << SPOT_BITS) | (at - offsets[text])))
            n += len(at)
            if n >= MARKS_TOGETHER:
                yield _sorted_marks(*map(np.concatenate, zip(*held)))
                held, n = [], 0
    if held:
        yield _sorted_marks(*map(np.concatenate, zip(*held)))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands before (backwards) and from each anchor in ``wanted``."""
    names = ["anchor", "id", "spot", "before", "after"]
    for batch in batches:
        rows = []
        for one, tag, text, marks in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text", "wanted"))):
            data = text.encode("utf-8", "surrogatepass")
            for mark in marks:
                at = mark["at"]
                rows.append((mark["anchor"], one, tag << SPOT_BITS | at,
                             data[max(0, at - REACH):at][::-1], data[at:at + LENGTH]))
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _prefix_order(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts, and how many bytes each shares with the one before it."""
    table = np.array(texts, f"S{width}")
    order = np.argsort(table, kind="stable")
    rows = table.view("u1").reshape(len(texts), width)[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.concatenate([[-1], common])


def repeats(groups: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """Furthest and nearest start, in bytes before its anchor, of the strings of each context
    that an earlier context of its group has as well; -1 without any.

    Contexts come in their order of occurrence.
    """
    spans = np.full((len(groups), 2), -1)
    order, common = _prefix_order(after, LENGTH)
    back, behind = _prefix_order(before, REACH)
    left, right = np.array(list(map(len, before))), np.array(list(map(len, after)))
    ahead, aback = np.empty(len(groups), "i8"), np.empty(len(groups), "i8")
    for reach in range(REACH + 1):
        # Intervals of contexts that share all bytes of a string starting ``reach`` before.
        ahead[order] = np.cumsum(common < LENGTH - reach)
        aback[back] = np.cumsum(behind < reach)
        whole = np.flatnonzero((left >= reach) & (right >= LENGTH - reach))
        keys = (ahead[whole] << 32) | aback[whole]
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        again = whole[first[which] != np.arange(len(whole))]
        spans[again, 0] = reach
        spans[again, 1] = np.where(spans[again, 1] < 0, reach, spans[again, 1])
    return spans


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of contexts that repeat earlier ones; rows come in order of anchor, id and spot."""
    held: list[tuple] = []

    def close(rows: list[tuple]) -> pa.RecordBatch:
        anchors, ids, spots, before, after = zip(*rows)
        found = repeats(np.array(anchors), list(before), list(after))
        spots, some = np.array(spots), found[:, 0] >= 0
        at = spots & ((1 << SPOT_BITS) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids)[some]), pa.array((spots >> SPOT_BITS)[some]), pa.array((at - found[:, 0])[some]),
             pa.array((at - found[:, 1] + LENGTH)[some])], ["id", "tag", "start", "end"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "spot", "before", "after"))):
            if held and row[:3] == held[-1][:3]:
                continue
            if len(held) >= TOGETHER and row[0] != held[-1][0]:
                yield close(held)
                held = []
            held.append(row)
    if held:
        yield close(held)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string of ``LENGTH`` bytes in each context."""
    for batch in batches:
        for one, spot, before, after in zip(*(batch.column(c).to_pylist() for c in ("id", "spot", "before", "after"))):
            data = np.frombuffer(before[::-1] + after, "u1")
            starts = np.arange(len(data) - LENGTH + 1)
            starts = starts[starts <= len(before)]
            found = [pa.array(_hasher(data, which)(starts, starts + LENGTH).view("i8")) for which in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*found, pa.array(np.full(len(starts), one)), pa.array(spot - len(before) + starts)],
                ["string", "other", "id", "spot"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text and hash what is left of it."""
    for batch in batches:
        spans, digests = [], []
        for text, repeated, more in zip(*(batch.column(c).to_pylist() for c in ("text", "repeated", "more"))):
            data = text.encode("utf-8", "surrogatepass")
            found = [(max(0, at - REACH), min(len(data), at + LENGTH)) for at in repeated]
            joined: list[list[int]] = []
            for start, end in sorted(found + [(m["start"], m["end"]) for m in more or ()]):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([start, end])
            kept, place = hashlib.sha256(), 0
            for start, end in joined:
                kept.update(data[place:start])
                place = end
            kept.update(data[place:])
            spans.append([{"start": start, "end": end} for start, end in joined])
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("tag"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(digests)],
            ["id", "tag", "spans", "kept"])


def find(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``spans`` (start and end of each run of bytes to remove) and
    ``kept_sha256`` of the bytes that stay, for every row of ``docs``."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "repeated_passages")
    text = F.coalesce("text", F.lit(""))
    unnamed = F.xxhash64(text, F.lit(1)).bitwiseOR(F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("doc_id", unnamed).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("whole")).withColumn("tag", F.col("whole").bitwiseAND(TAGS))

    anchor = F.shiftright("other", 32)
    by_anchor = Window.partitionBy("sure", "anchor")
    position, bits = F.col("spot").bitwiseAND((1 << SPOT_BITS) - 1), F.shiftright("spot", SPOT_BITS)
    again = (F.col("last.mark") == F.col("mark")) & (F.col("last.other") == F.col("other")) & (F.struct("id", "spot") != F.struct("last.id", "last.spot"))
    marks = (
        rows.mapInArrow(_mark, "mark long, other long, sure boolean, id long, spot long")
        .repartition(anchor).withColumn("anchor", anchor)
        .withColumns({"last": F.lag(F.struct("mark", "other", "id", "spot")).over(
                          by_anchor.orderBy("mark", "other", "id", "spot")),
                      "low": F.min("mark").over(by_anchor), "high": F.max("mark").over(by_anchor)})
        .withColumn("repeated", F.col("sure") | F.coalesce(again, F.lit(False)))
        .filter("repeated or low != high")
        .withColumn("large", F.count_if(~F.col("repeated")).over(by_anchor) > MOST_CONTEXTS)
        .groupBy("id", bits.alias("tag"))
        .agg(F.collect_list(F.when(F.col("repeated"), position)).alias("repeated"),
             F.collect_list(F.when(~F.col("repeated"), F.struct(position.alias("at"), "anchor", "large"))).alias("wanted"))
    )
    rows.select("id", "tag", "text").join(marks, ["id", "tag"]).write.option("compression", "zstd").parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")

    def contexts(large: bool) -> DataFrame:
        wanted = F.filter("wanted", lambda mark: mark["large"] == large)
        return (marked.select("id", "tag", "text", wanted.alias("wanted")).filter(F.size("wanted") > 0)
                .mapInArrow(_contexts, "anchor long, id long, spot long, before binary, after binary"))

    compared = (
        contexts(large=False).repartition("anchor").sortWithinPartitions("anchor", "id", "spot")
        .mapInArrow(_compare, "id long, tag long, start long, end long")
    )
    strings = contexts(large=True).mapInArrow(_strings, "string long, other long, id long, spot long")
    earliest = strings.groupBy("string", "other").agg(F.min(F.struct("id", "spot")).alias("first"))
    more = strings.join(earliest, ["string", "other"]).filter(F.struct("id", "spot") > F.col("first")).select(
        "id", bits.alias("tag"), position.alias("start"), (position + LENGTH).alias("end"))
    spans = compared.union(more).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("more"))
    found = marked.drop("wanted").join(spans, ["id", "tag"], "left").mapInArrow(
        _remove, "id long, tag long, spans array<struct<start: long, end: long>>, kept string").dropDuplicates(["id", "tag"])

    narrow = rows.select("doc_id", "id", "tag", "whole", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2("text", 256).alias("own"))
    firsts = narrow.groupBy("whole").agg(F.min("id").alias("first"))
    copy = (F.col("id") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return (
        narrow.join(firsts, "whole").join(found, ["id", "tag"], "left")
        .select("doc_id", "n_bytes",
                F.when(copy, everything).otherwise(F.coalesce("spans", F.slice(everything, 1, 0))).alias("spans"),
                F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "own")).alias("kept_sha256"))
    )
