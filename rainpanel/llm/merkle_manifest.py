"""A tamper-evident manifest of documents: a hash tree per source, and one tree over the sources.

A leaf is the SHA-256 of a document's fields.  Runs of ``FANOUT`` consecutive nodes become the
hash of their digests until one node is left; the last run may be shorter.  A source's documents
are its leaves by doc_id, and the roots of all sources, ordered by source, make the upper tree.
A document's *proof* holds the digests beside it on every level, so that whoever has the document
and the root can check one against the other without the rest of the collection.

Documents are dealt into blocks of ``BLOCK`` consecutive leaves, and each block hashes its own
part of the tree.  Above that, the blocks exchange as in a butterfly: in every round, a block and
its counterparts in the neighbouring subtrees swap the roots that they have reached, and each
hashes the next ancestor for itself.  So every block collects its proof on the way up and nothing
is sent back down, no task holds more than ``FANOUT`` roots of a round, and the number of rounds
grows with the logarithm of the number of blocks.

Null fields have a mark of their own, apart from empty ones.  Null sources form one source, which
comes first, as do null ids.  Rows with equal ids are ordered by their digests, so the manifest is
the same however the rows are partitioned.  Texts are hashed whole, where they are read, and only
digests are shuffled.  An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.session import cut_lineage

FANOUT = 3
#: Leaves in a block: a power of the fanout, so that a block is one whole subtree.
BLOCK = FANOUT ** 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf(*values: Column) -> Column:
    """Digest of a document's fields: each as its length in bytes and its value, or a mark for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(
        F.concat(step["before"], below, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _places(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order``, as ``place``.

    Rows are sorted across partitions, which count on their own.  Only the first tree of a
    partition can have rows in earlier ones, so the offsets are at most one row a partition.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(tree).asc_nulls_first(), *order]
    counted = cut_lineage(
        rows.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part", tree).orderBy(*order)) - 1))
    sizes = counted.groupBy("_part", F.col(tree).alias("_tree")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part").alias("_at"), "_tree", F.sum("_size").over(earlier).alias("_offset"))
    same = (F.col("_part") == F.col("_at")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return (
        counted.join(F.broadcast(offsets.filter("_offset > 0")), same, "left")
        .withColumn("place", F.col("_local") + F.coalesce("_offset", F.lit(0)))
        .drop("_part", "_local", "_at", "_tree", "_offset")
    )


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a block from its leaves up to its root, ``height`` levels above them at most.

    A whole tree smaller than a block ends at its single node; the last block of a larger tree
    goes on to the height of the others, however few leaves it has.
    """
    levels = [leaves]
    while len(levels) <= height:
        below = levels[-1]
        levels.append([_digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _height(n_leaves: int, block: int, size: int) -> int:
    """Levels above the leaves that a block builds."""
    n = size if block else min(n_leaves, size)
    height = 0
    while n > 1:
        n, height = -(-n // FANOUT), height + 1
    return height


def _exchange(nodes: DataFrame, tree: list[str]) -> DataFrame:
    """Carry every node of a level up to the root of its ``tree``.

    ``nodes`` has ``place`` (from 0), ``node`` and ``size``, the number of nodes of its tree.
    ``node`` becomes the root and ``steps`` is the proof from the old node to it.
    """
    most = nodes.agg(F.max("size")).first()[0] or 1
    rows, span = nodes.withColumn("steps", F.array().cast(STEPS)), 1
    while span < most:
        # Subtrees of this round hold ``span`` nodes each.  Counterparts have the same offset in
        # neighbouring subtrees; the last subtree, if it is short, takes the part of several.
        subtree, offset = F.floor(F.col("place") / span), F.col("place") % span
        last = F.floor((F.col("size") - 1) / span)
        short = F.col("size") - last * span
        stands_in = (subtree == last) & (short < span) & (last % FANOUT > 0)
        sent = rows.withColumns({"_subtree": subtree, "_offset": F.explode(
            F.when(stands_in, F.sequence(offset, F.lit(span - 1).cast("long"), short)).otherwise(F.array(offset)))})
        met = Window.partitionBy(*tree, F.floor(F.col("_subtree") / FANOUT), "_offset")
        # The window itself carries the roots met, at most FANOUT of them.
        joined = sent.withColumn("_met", F.sort_array(F.collect_list(F.struct("_subtree", "node")).over(met)))
        joined = joined.filter(F.col("_offset") == F.col("place") % span)
        beside = lambda which: F.array_join(F.transform(F.filter("_met", which), lambda m: m["node"]), "")
        step = F.struct(beside(lambda m: m["_subtree"] < F.col("_subtree")).alias("before"),
                        beside(lambda m: m["_subtree"] > F.col("_subtree")).alias("after"))
        grows = F.col("size") > span
        rows = joined.select(
            *tree, "place", "size",
            F.when(grows, F.sha2(beside(lambda m: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"))
        span *= FANOUT
    return rows


def _block_root(key: tuple, rows: pa.Table, size: int) -> pa.Table:
    leaves = rows.sort_by("place")["leaf"].to_pylist()
    source, block = key[0].as_py(), key[1].as_py()
    root = _levels(leaves, _height(len(leaves), block, size))[-1][0]
    return pa.table({"source": pa.array([source], pa.string()), "place": [block], "node": [root]})


def _proofs(leaves: list[str], block: int, upper: list[dict], size: int) -> pa.Array:
    """The proof of each leaf: the steps inside the block, then those above it."""
    n, height = len(leaves), _height(len(leaves), block, size)
    steps, picks = [], []
    for depth, level in enumerate(_levels(leaves, height)[:height]):
        picks.append(len(steps) + np.arange(n) // FANOUT ** depth)
        for i in range(len(level)):
            first = i - i % FANOUT
            steps.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1:first + FANOUT])})
    for step in upper:
        picks.append(np.full(n, len(steps)))
        steps.append(step)
    ends = np.arange(n + 1, dtype="i4") * len(picks)
    places = np.column_stack(picks).ravel() if picks else np.zeros(0, "i8")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(steps, _STEP).take(pa.array(places)))


def manifest(docs: DataFrame, digest: str | None = None, keep: tuple[str, ...] = (), block: int = BLOCK) -> DataFrame:
    """doc_id, leaf, subroot (of the document's source), root and proof of every document.

    ``digest`` names a column of ``docs`` that already holds the leaf; ``keep`` names further
    columns to carry along, which should be narrow.
    """
    if block < FANOUT or FANOUT ** round(np.log(block) / np.log(FANOUT)) != block:
        raise ValueError(f"a block must hold a power of {FANOUT} leaves")
    kept = {f"kept_{i}": name for i, name in enumerate(keep)}
    leaves = cut_lineage(docs.select(
        "doc_id", "source", (F.col(digest) if digest else leaf(*map(F.col, FIELDS))).alias("leaf"),
        *[F.col(f"`{name}`").alias(own) for own, name in kept.items()]))
    placed = _places(leaves, "source", [F.col("doc_id").asc_nulls_first(), F.col("leaf")])
    placed = placed.withColumn("block", F.floor(F.col("place") / block))

    roots = cut_lineage(placed.select("source", "block", "place", "leaf").groupBy("source", "block").applyInArrow(
        lambda key, rows: _block_root(key, rows, block), "source string, place long, node string"))
    sizes = roots.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("size"))
    sized = roots.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    subtrees = cut_lineage(_exchange(sized, ["source"]))

    tops = subtrees.filter("place = 0").select("source", "node", F.lit(0).alias("all"))
    tops = cut_lineage(_places(tops, "all", [F.col("source").asc_nulls_first()]))
    upper = _exchange(tops.withColumn("size", F.lit(tops.count())), ["all"]).select(
        F.col("place").alias("at"), F.col("node").alias("root"), F.col("steps").alias("top"))
    upper = upper.join(tops.select(F.col("place").alias("at"), F.col("source").alias("_source")), "at")
    above = subtrees.join(upper, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", F.col("place").alias("block"), F.col("node").alias("subroot"), "root",
        F.concat("steps", "top").alias("upper"))

    def prove(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, top = left.sort_by("place"), right.to_pylist()[0]
        proofs = _proofs(rows["leaf"].to_pylist(), top["block"], top["upper"], block)
        same = lambda name: pa.array([top[name]] * len(rows), pa.string())
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": same("subroot"),
                         "root": same("root"), "proof": proofs, **{own: rows[own] for own in kept}})

    kinds = "".join(f", {own} {placed.schema[own].dataType.simpleString()}" for own in kept)
    proved = placed.groupBy("source", "block").cogroup(above.groupBy("source", "block")).applyInArrow(
        prove, f"doc_id {placed.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, "
               f"root string, proof {STEPS}{kinds}")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof",
                         *[F.col(own).alias(name) for own, name in kept.items()])
