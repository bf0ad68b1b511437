from collections import Counter

from pyspark.sql import functions as F

from rainpanel.llm import near_duplicates
from tests.llm.conftest import words


def shingles(text):
    found = words(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected_groups(texts):
    sets, group = [shingles(t) for _, t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda i: min((n for (n, _), g in zip(texts, group) if g == group[i] and n is not None), default=None)
    return [(n, len(sets[i]), least(i)) for i, (n, _) in enumerate(texts)], group, sets


def test_groups_match_all_pairs(docs, texts):
    found = near_duplicates.groups(docs).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == Counter(expected_groups(texts)[0])


def test_large_bands_are_joined_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_SETS", 3)
    found = near_duplicates.groups(docs).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == Counter(expected_groups(texts)[0])


def test_similar_sets_of_one_block_are_linked(spark, monkeypatch):
    """Short texts that begin alike share one large band; each is similar only to its longer twin."""
    monkeypatch.setattr(near_duplicates, "MOST_SETS", 20)
    short = [f"some short words come first x{i} y{i}" for i in range(40)]
    texts = list(enumerate(short + [f"{text} z{i}" for i, text in enumerate(short)]))
    found = near_duplicates.groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == {n: n % 40 for n, _ in texts}


def test_one_document_of_each_group_stays(docs, texts):
    _, group, sets = expected_groups(texts)
    n = len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    kept = near_duplicates.unique(docs.withColumnRenamed("lang", "component"))
    assert kept.count() == n and kept.columns == ["doc_id", "text", "component", "source", "n_chars"]


def test_extra_columns_come_back_unchanged(docs):
    names = ["_at", "_most", "_repeat", "_row", "component", "a.b"]
    extra = docs.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names])
    kept = near_duplicates.unique(extra)
    assert kept.columns == extra.columns and kept.count() == near_duplicates.unique(docs).count()
    for row in kept.filter("doc_id is not null").collect():
        assert [row[name] for name in names] == [f"{name} {row['doc_id']}" for name in names]


def test_empty_table(docs):
    assert near_duplicates.groups(docs.limit(0)).count() == 0
    assert near_duplicates.unique(docs.limit(0)).count() == 0
