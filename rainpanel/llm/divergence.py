"""Audit how far the sources of a language differ in the words they use.

Every group of documents (one source in one language) gets a smoothed share for each term of the
language's vocabulary, in billionths.  The divergence of a group from another is the sum over all
terms of the squared difference of their shares, relative to the other's.

Each unordered pair of groups is one task, or several by ranges of terms.  It takes both groups'
counts as arrays sorted by term id, finds the terms that they share by galloping through the
longer one, and prices the pair in both directions: shared terms, terms that only one side has,
and, for all remaining terms at once, those that neither has.

Terms are runs of ASCII letters and any non-ASCII characters, with A-Z lower-cased; a language
keeps those that enough of its documents hold.  All arithmetic is on integers.  Null texts, langs
and sources are read as empty.  Repeated rows are documents of their own.  A group without terms
has only smoothed shares; a language without kept terms has divergences of 0.  Whole texts are
counted, long ones in pieces.  An empty table gives an empty audit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.session import cut_lineage

#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Distinct terms that a task counts before it hands them on, and bytes it splits at once.
HELD_TERMS = 400_000
PIECE = 1 << 20
#: Terms of a language that one task merges.
BLOCK_TERMS = 250_000

_TERM_BYTES = bytes(
    b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("n_docs", pa.int64())])


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in stretches of about ``PIECE`` bytes."""
    text = text.translate(_TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, added up within the task."""
    groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in groups.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                pa.array(map(n_docs.__getitem__, n), pa.int64())], schema=_COUNTS)
        groups.clear()

    size = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            n, n_docs = groups[lang, source]
            size -= len(n)
            distinct = set()
            for found in terms_of(text.as_py()):
                n.update(found)
                distinct.update(found)
            n_docs.update(distinct)
            size += len(n)
            if size > HELD_TERMS:
                yield from held()
                size = 0
    yield from held()


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, source, term, n, lang_n (the term's occurrences in the language) and term_id, of all
    terms that ``least_docs`` documents of their language hold."""
    counted = docs.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
    # One shuffle by term serves the sums of a group, those of the language and the ids.
    summed = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term = Window.partitionBy("lang", "term")
    return (
        summed.withColumn("row", F.monotonically_increasing_id())
        .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                F.sum("n_docs").over(term).alias("lang_docs"), F.min("row").over(term).alias("term_id"), "row")
        .filter(F.col("lang_docs") >= least_docs)
        .select("lang", "source", "term", "n", "lang_n", "term_id", (F.col("row") == F.col("term_id")).alias("first"))
    )


def share(n: Column, total: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times; ``total`` is all occurrences and terms."""
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(SCALE), total) + 1


def apart(p: Column, q: Column) -> Column:
    """How far share ``p`` lies from ``q``, relative to ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def shares(n: np.ndarray, total: int) -> np.ndarray:
    """``share`` for an array: by long division, three digits at a time, so that nothing overflows."""
    found, rest = np.zeros(len(n), "i8"), n + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digit
    return found + 1


def gallop(few: np.ndarray, many: np.ndarray, stride: int = 1024) -> np.ndarray:
    """Where the ascending ``few`` stand, or would stand, in the ascending ``many``.

    Each stretch of ``few`` is looked up from where the last one ended, in a range that doubles
    until it holds the whole stretch.
    """
    places, low = np.empty(len(few), "i8"), 0
    for at in range(0, len(few), stride):
        part = few[at:at + stride]
        reach = len(part)
        while low + reach < len(many) and many[low + reach] < part[-1]:
            reach *= 2
        places[at:at + stride] = found = low + np.searchsorted(many[low:low + reach + 1], part)
        low = int(found[-1])
    return places


def priced(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], a_total: int,
           b_total: int) -> tuple[int, int, int]:
    """Terms that either side has, and how far a lies from b and b from a over them."""
    swapped = len(a[0]) > len(b[0])
    (few, few_n), (many, many_n) = (b, a) if swapped else (a, b)
    few_total, many_total = (b_total, a_total) if swapped else (a_total, b_total)
    at = gallop(few, many)
    inside = at < len(many)
    inside[inside] = many[at[inside]] == few[inside]
    p, q = shares(few_n, few_total), shares(many_n, many_total)
    none = lambda total: shares(np.zeros(1, "i8"), total)[0]
    others = np.ones(len(many), bool)
    others[at[inside]] = False
    there = back = 0
    for x, y in ((p[inside], q[at[inside]]), (p[~inside], none(many_total)), (none(few_total), q[others])):
        squared = (x - y) ** 2
        there += int((squared // y).sum())
        back += int((squared // x).sum())
    union = len(few) + int(others.sum())
    return (union, back, there) if swapped else (union, there, back)


def _packed(key: tuple, rows: pa.Table) -> pa.Table:
    """A group's ids and counts in one range of terms, by id, as compressed bytes."""
    ids, n = rows["term_id"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(ids)
    data = np.concatenate([np.diff(ids[order], prepend=0), n[order]]).astype("<i8")
    return pa.table({"lang": [key[0].as_py()], "source": [key[1].as_py()], "block": [key[2].as_py()],
                     "size": pa.array([len(ids)], pa.int64()),
                     "counts": pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary())})


def _merged(key: tuple, rows: pa.Table) -> pa.Table:
    """Price one pair of groups over one range of terms; a side without terms there has no row."""
    lang, first, second, _ = (value.as_py() for value in key)
    sides = {first: (np.zeros(0, "i8"),) * 2, second: (np.zeros(0, "i8"),) * 2}
    for row in rows.select(["source", "size", "counts"]).to_pylist():
        data = np.frombuffer(pa.decompress(row["counts"], 16 * row["size"], "zstd"), "<i8")
        sides[row["source"]] = np.cumsum(data[:row["size"]]), data[row["size"]:]
    totals = rows.slice(0, 1).select(["a_total", "b_total"]).to_pylist()[0]
    union, there, back = priced(sides[first], sides[second], totals["a_total"], totals["b_total"])
    return pa.table({"lang": [lang], "a": [first], "b": [second], "n_terms": [union], "there": [there], "back": [back]})


def pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, other and how far source lies from other, for all pairs of a language."""
    most = groups.agg(F.max("n_terms")).first()[0] or 0
    block = F.pmod(F.xxhash64("term_id"), F.lit(-(-most // BLOCK_TERMS) or 1))
    packed = cut_lineage(
        terms.select("lang", "source", block.alias("block"), "term_id", "n").groupBy("lang", "source", "block")
        .applyInArrow(_packed, "lang string, source string, block long, size long, counts binary"))

    side = lambda name: groups.select("lang", "n_terms", F.col("source").alias(name), F.col("total").alias(f"{name}_total"))
    both = cut_lineage(side("a").join(side("b"), ["lang", "n_terms"]).filter("a < b"))
    tasks = packed.join(both.withColumn("source", F.explode(F.array("a", "b"))), ["lang", "source"])
    merged = tasks.select("lang", "a", "b", "block", "source", "size", "counts", "a_total", "b_total") \
        .groupBy("lang", "a", "b", "block").applyInArrow(
            _merged, "lang string, a string, b string, n_terms long, there long, back long")
    sums = merged.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("n_terms", "there", "back")])

    known = both.withColumnRenamed("n_terms", "size").join(sums, ["lang", "a", "b"], "left")
    absent = F.col("size") - F.coalesce("n_terms", F.lit(0))
    none = lambda name: share(F.lit(0), F.col(f"{name}_total"))
    value = lambda sum_of, p, q: F.when(F.col("size") == 0, F.lit(0)).otherwise(
        F.coalesce(sum_of, F.lit(0)) + absent * apart(none(p), none(q))).cast("long")
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other"), value("there", "a", "b").alias("value")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("other"), value("back", "b", "a").alias("value")))
    return known.select("lang", F.inline(ways))


def audit(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank, from 1 for each group and part.

    Part ``pair`` has the group's divergence from every other source of its language.  Part
    ``term`` has the terms that it uses more than its language does as a whole, up to rank
    ``top_terms``.  Equal values are ranked by item.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    terms = cut_lineage(vocabulary(docs, least_docs))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("n_terms"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    groups = cut_lineage(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", zero("n_terms").alias("n_terms"), (zero("total") + zero("n_terms")).alias("total"),
                (zero("lang_total") + zero("n_terms")).alias("lang_total")))

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best))
    found = (
        terms.join(groups.drop("n_terms"), ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                share(F.col("n"), F.col("total")).alias("p"), share(F.col("lang_n"), F.col("lang_total")).alias("q"))
        .filter("p > q").select("lang", "source", "part", "item", apart(F.col("p"), F.col("q")).alias("value"))
    )
    others = pairs(terms, groups).select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return ranked(others).unionByName(ranked(found).filter(F.col("rank") <= top_terms))
