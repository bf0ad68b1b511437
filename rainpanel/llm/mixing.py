"""Mix sources towards target weights, by capped water-filling and seeded repetition.

Each source gets words in proportion to its weight, but never more than ``max_epochs`` times
what it has.  What a capped source cannot use goes to the others by weight, until no target is
above its cap.  A target is then met by whole repetitions of all the source's documents plus a
seeded selection of whole documents for the fraction that is left.

The selection orders a source's documents by a seeded hash and takes them up to a cut.  The cut
is found from word counts per hash range, in two steps of 1,024 ranges, so a source that holds
most rows is summed in parallel and never gathered in one task.  The same rows and seed give
the same mix, however they are partitioned.

Null sources form one source, ordered last.  Null and empty texts have no words: they are
repeated with their source and add nothing.  Equal rows share a hash and are taken together.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rainpanel.operators.ordering import with_position
from rainpanel.session import cut_lineage

RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+")
    edges = F.when(parts[0] == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return (F.size(parts) - edges).cast("long")


def by_code_point(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code-point order with null last."""
    placed = with_position(sources, [F.col("source").isNull(), F.col("source")], "place")
    table = F.create_map(*chain(*((F.lit(i), F.lit(float(w))) for i, w in enumerate(weights))))
    return placed.withColumn("weight", table[(F.col("place") - 1) % len(weights)]).drop("place")


def fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): ``total`` by weight, capped.

    Each round sums what capped sources take and shares the rest among the others.  The level
    only rises, so a source once capped stays so, and the rounds end when no new one joins.
    Only these sums reach the driver, never the sources.
    """
    cap = max_epochs * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = cap <= level * F.col("weight")
        row = sources.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], max(level, (total - row["taken"]) / row["open"])
    share = F.lit(level) * F.col("weight")
    everything = F.lit(not row["open"])
    return sources.withColumn("target", F.when(everything | (cap <= share), cap).otherwise(share))


def _cut(ranges: DataFrame, keys: list[str], at: str) -> DataFrame:
    """The range ``at`` in which the running ``words`` of each source pass ``wanted``."""
    running = F.sum("words").over(Window.partitionBy(*keys).orderBy(at))
    return (
        ranges.withColumn("upto", running).withColumn("below", F.col("upto") - F.col("words"))
        .filter((F.col("below") < F.col("wanted")) & (F.col("upto") >= F.col("wanted")))
    )


def repetitions(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size`` (words), its source's ``source_size`` and ``target``, and
    ``copies``, how often the mix takes the document whole."""
    own = ["size", "source_size", "target", "copies"]
    ranked = F.xxhash64(F.lit(seed), "doc_id", "text")
    hashed = docs.drop(*own).withColumns({
        "size": word_count(F.col("text")),
        "_high": F.shiftrightunsigned(ranked, 64 - RANGE_BITS).cast("int"),
        "_low": F.shiftrightunsigned(ranked, 64 - 2 * RANGE_BITS).cast("int")})
    sizes = cut_lineage(hashed.groupBy("source", "_high", "_low").agg(F.sum("size").alias("words")))
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = cut_lineage(by_code_point(sources, weights))
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    plan = fill(weighted, total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(epochs + 1e-12).cast("int")).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size"))

    part = plan.select("source", "wanted")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    coarse = sizes.groupBy("source", "_high").agg(F.sum("words").alias("words"))
    coarse = coarse.join(part, same(coarse, part)).select(coarse["*"], "wanted")
    coarse = _cut(coarse, ["source"], "_high").select(
        "source", F.col("_high").alias("cut_high"), (F.col("wanted") - F.col("below")).alias("wanted"))
    fine = sizes.join(coarse, same(sizes, coarse) & (sizes["_high"] == coarse["cut_high"]))
    fine = _cut(fine.select(sizes["*"], "cut_high", "wanted"), ["source"], "_low")
    # Take the last range as well when that comes nearer to the target than leaving it.
    nearer = 2 * (F.col("wanted") - F.col("below")) >= F.col("words")
    cuts = fine.select("source", (F.col("_low") + nearer.cast("int")).alias("cut"))
    plan = plan.join(cuts, same(plan, cuts), "left").select(
        plan["source"].alias("_source"), "source_size", "target", "whole",
        F.coalesce("cut", F.lit(0)).alias("_cut"))
    plan = cut_lineage(plan)
    taken = F.col("whole") + (F.col("_low") < F.col("_cut")).cast("int")
    return (
        hashed.join(plan, hashed["source"].eqNullSafe(plan["_source"]))
        .withColumn("copies", taken)
        .drop("_high", "_low", "_source", "_cut", "whole")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection: each document as often as ``repetitions`` says, in its own columns."""
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
                       "doc_id", "source", "text")
    taken = repetitions(rows, **options).filter("copies > 0")
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
