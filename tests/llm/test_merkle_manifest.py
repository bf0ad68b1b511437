import hashlib

import pytest
from pyspark.sql import functions as F

from rainpanel.llm import merkle_manifest as merkle
from tests.llm.conftest import SCHEMA

digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of digests, and the digests beside each of them, level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            beside[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], beside


def proved(rows):
    """Leaf, root of the source, root and proof of every row (doc_id, source, lang, n_chars, text)."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for source in sources:
        own = sorted((row[0] is not None, row[0] or 0, leaf(row), row[0]) for row in rows if row[1] == source)
        subroot, beside = tree([x[2] for x in own])
        subroots.append(subroot)
        found.append([(x[3], x[2], steps) for x, steps in zip(own, beside)])
    root, above = tree(subroots)
    return [(i, node, subroot, root, steps + upper)
            for own, subroot, upper in zip(found, subroots, above) for i, node, steps in own]


def plain(rows):
    return sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("block, sizes", [(3, [40, 1, 9, 2, 28]), (9, [100, 9, 10, 3]), (3 ** 8, [50, 4])])
def test_proofs_match_a_tree_built_in_one_piece(spark, block, sizes):
    names = ["é", None, "b", "", "Z"]
    rows = [(i * 7 % 1009, names[s], [None, "en"][i % 2], i if i % 3 else None, [None, "", "a\nb", "ñ"][i % 4])
            for s, size in enumerate(sizes) for i in range(size)]
    rows += [rows[0], (None, "b", None, None, None), (None, "b", None, None, "x")]
    docs = spark.createDataFrame([(i, t, l, s, n, "x", 1) for i, s, l, n, t in rows],
                                 SCHEMA + ", place string, kept int").repartition(4)
    found = merkle.manifest(docs, keep=("place", "text"), block=block)
    assert plain(found.collect()) == sorted(proved(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert found.filter(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.filter(merkle.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_any_change_moves_the_root(spark, docs):
    root = lambda rows: {r["root"] for r in merkle.manifest(rows).select("root").distinct().collect()}
    first = root(docs)
    assert len(first) == 1 and root(docs.repartition(7)) == first
    assert root(docs.withColumn("text", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))) != first
    assert root(docs.limit(0)) == set()


def test_a_block_must_be_a_subtree(spark, docs):
    with pytest.raises(ValueError):
        merkle.manifest(docs, block=10)
