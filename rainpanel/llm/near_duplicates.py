"""Group documents whose sets of word shingles are similar, by a join over signature trees.

A document's set is its distinct shingles of five consecutive words (A-Z lower-cased); with
fewer words, all of them as one shingle.  Two documents are linked when their sets have a
Jaccard similarity of 0.75 or more, and groups are what links connect.

1. Documents with equal sets become one set, so copies cost nothing from there on.
2. Sets meet in *bands*.  The smallest hash in each of 150 slices of the hash space is taken,
   and three slices make a band key.  Two sets over the threshold agree on no key at all with a
   probability below one in 10^11, which is less than that of two shingles sharing a hash.
   Sets of up to 42 shingles also file themselves under their smallest quarter of hashes, where
   similar ones cannot miss each other; a set of up to 31 needs no band.
3. Bands with the same members are one, and their sets are joined by signature trees in one
   task.  Bands of more than ``MOST_SETS`` sets are dealt out as blocks and pairs of blocks, so
   that any number of them can be joined.
4. Links are connected into groups by joins.

A null text, or one without words, has an empty set and is linked with nothing.  Rows with
equal ids are separate documents; a group goes by its smallest id, and null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.operators.components import components
from rainpanel.llm.signature_trees import Links, similar_pairs
from rainpanel.llm.words import mixed, shingle_sets, stretches
from rainpanel.session import cut_lineage

WIDTH = 5
PERCENT = 75
SLICES, IN_BAND = 150, 3
SMALL, SURE = 31, 42
MOST_SETS = 1000


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), pa.array(values.view("i8")))


def _band_keys(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the bands of each text, and their texts; bands of empty slices have none."""
    at = text * SLICES + ((hashes >> np.uint64(20)) * np.uint64(SLICES) >> np.uint64(32)).astype("i8")
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    least = np.zeros(n_texts * SLICES, "u8")
    least[at[first]] = hashes[first] + np.uint64(1)
    least = least.reshape(-1, SLICES // IN_BAND, IN_BAND)
    keys = np.broadcast_to(np.arange(SLICES // IN_BAND, dtype="u8"), least.shape[:2])
    for i in range(IN_BAND):
        keys = mixed(keys * np.uint64(3) + least[:, :, i])
    owner, _ = used = np.nonzero(least.any(axis=2))
    return keys[used], owner


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash and meeting keys of each text; keys once for each set of a task."""
    seen: set[int] = set()
    for batch in batches:
        for first, data, offsets in stretches(batch.column("text")):
            hashes, bounds = shingle_sets(data, offsets, WIDTH)
            sizes = np.diff(bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(mixed(hashes + np.uint64(7)))])
            names = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype("u8"))
            new = np.zeros(len(sizes), bool)
            for i, name in enumerate(names.tolist()):
                if sizes[i] and name not in seen:
                    seen.add(name)
                    new[i] = True
            banded = (new & (sizes > SMALL))[text]
            keys, owner = _band_keys(hashes[banded], text[banded], len(sizes)) if banded.any() \
                else (np.zeros(0, "u8"), np.zeros(0, "i8"))
            # With percent p, all but p / 100 of a set's smallest hashes, and one more, must meet.
            prefix = sizes - -(-PERCENT * sizes // 100) + 1
            rank = np.arange(len(hashes)) - bounds[text]
            sure = (new & (sizes <= SURE))[text] & (rank < prefix[text])
            owner = np.concatenate([owner, text[sure]])
            keys = np.concatenate([keys, mixed(hashes[sure] + np.uint64(11))])[np.argsort(owner, kind="stable")]
            rows = batch.slice(first, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("at"), pa.array(sizes.astype("i8")), pa.array(names.view("i8"), mask=sizes == 0),
                 _lists(keys, np.searchsorted(np.sort(owner), np.arange(len(sizes) + 1)))],
                ["doc_id", "at", "n_shingles", "name", "keys"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in stretches(batch.column("text")):
            hashes, bounds = shingle_sets(data, offsets, WIDTH)
            groups = batch.column("groups").slice(first, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name").slice(first, len(bounds) - 1), groups, _lists(hashes, bounds)],
                ["name", "groups", "shingles"])


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sets of each run of equal (meet, block, other); a link to its root for each set."""
    links, held, current = Links(), [], None

    def close() -> None:
        if len(held) > 1:
            names, own, sets = zip(*held)
            blocks = None if current[1] == current[2] else np.array(own)
            for _ in similar_pairs(np.array(names), list(sets), PERCENT, links, blocks):
                pass

    for batch in batches:
        shingles = batch.column("shingles")
        bounds, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        rows = zip(*(batch.column(c).to_pylist() for c in ("meet", "block", "other", "own", "name")))
        for i, (*key, own, name) in enumerate(rows):
            if key != current:
                close()
                held, current = [], key
            held.append((name, own, values[bounds[i]:bounds[i + 1]].copy()))
    close()
    linked = list(links.above)
    yield pa.RecordBatch.from_arrays(
        [pa.array(linked, pa.int64()), pa.array([links.root(x) for x in linked], pa.int64())], ["a", "b"])


def groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, ``component_id`` (the group's smallest doc_id), ``component`` (a number
    that only rows of one group share; null without words) and ``at`` (a hash of id and text)."""
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("at"))
    sketches = cut_lineage(texts.mapInArrow(
        _sketch, "doc_id long, at long, n_shingles long, name long, keys array<long>"))
    sets = sketches.filter("name is not null").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))

    by_key = Window.partitionBy("key")
    meets = (
        sketches.select(F.explode("keys").alias("key"), "name").repartition("key").distinct()
        .withColumns({"n": F.count("*").over(by_key), "meet": F.bit_xor(F.xxhash64("name")).over(by_key)})
        .filter("n > 1")
        .select("n", F.xxhash64("meet", "n").alias("meet"), "name").distinct()
    )
    memberships = cut_lineage(meets.groupBy("name").agg(F.collect_list(F.struct("meet", "n")).alias("groups")))
    blocks = F.ceil(F.col("g.n") / MOST_SETS).cast("int")
    own = F.pmod(F.col("name"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)  # with its own, where sets of one block meet
    live = memberships.join(sets, "name").select("name", "groups", "at")
    joined = (
        live.join(texts, "at")
        .select("name", "groups", "text")
        .mapInArrow(_shingles, "name long, groups array<struct<meet: long, n: long>>, shingles array<long>")
        .select("name", "shingles", F.explode("groups").alias("g"))
        .select("name", "shingles", "g.meet", own.alias("own"), F.explode(every).alias("to"))
        .select("name", "shingles", "meet", "own", F.least("own", "to").alias("block"),
                F.greatest("own", "to").alias("other"))
        .repartition("meet", "block", "other").sortWithinPartitions("meet", "block", "other")
        .mapInArrow(_join_groups, "a long, b long")
    )
    roots = components(joined)
    named = cut_lineage(
        sets.join(roots, sets["name"] == roots["node"], "left")
        .select("name", F.coalesce("root", "name").alias("component"), "doc_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.select("name", "component").join(least, "component")
    return (
        sketches.select("doc_id", "at", "n_shingles", "name").join(named, "name", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                "component", "at")
    )


def unique(docs: DataFrame) -> DataFrame:
    """One document of each group, with its smallest id, and every document without words."""
    found = groups(docs)
    first = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("component").isNotNull())
    kept = first.groupBy("component").agg(F.min("at").alias("_at")).select("_at", F.lit(1).alias("_most"))
    wordless = found.filter("component is null").select(F.col("at").alias("_at")).distinct()
    kept = kept.union(wordless.withColumn("_most", F.lit(None).cast("int")))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(own.alias("_row"), F.xxhash64("doc_id", "text").alias("_at")).join(kept, "_at")
    repeat = F.row_number().over(Window.partitionBy("_at").orderBy("_at"))
    return (
        rows.withColumn("_repeat", repeat).filter("_most is null or _repeat <= _most")
        .select("_row.*")
    )
