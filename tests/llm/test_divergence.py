from collections import Counter, defaultdict

import numpy as np
import pytest

from rainpanel.llm import divergence
from tests.llm.conftest import SCHEMA, words


def audited(rows, least_docs=3, top_terms=200):
    """Every share and difference in plain integers."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        own = {source: n for (of, source), n in groups.items() if of == lang}

        def shares(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (n[t] + 1) // total for t in kept}

        q, p = shares(sum(own.values(), Counter())), {source: shares(n) for source, n in own.items()}
        apart = lambda p, q: (p - q) ** 2 // q
        for source, n in own.items():
            pair = [(-sum(apart(p[source][t], p[other][t]) for t in kept), other) for other in own if other != source]
            term = [(-apart(p[source][t], q[t]), t) for t in kept if n[t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top_terms])):
                found += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_terms", [250_000, 7])
def test_audit_matches_plain_sums(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rows = [(text, [None, "", "en", "xx"][n % 4], [None, "b", "a", "ñ", "Z"][n % 5]) for n, (_, text) in enumerate(texts)]
    rows += [("only here", "lonely", "one"), (None, "xx", "silent"), ("", "mute", "a"), ("1 2 3", "mute", "b")]
    docs = spark.createDataFrame(
        [(i, text, lang, source, 0, "x") for i, (text, lang, source) in enumerate(rows)], SCHEMA + ", term string")
    found = divergence.audit(docs.repartition(5), top_terms=9)
    assert sorted(map(tuple, found.collect())) == audited(rows, top_terms=9)


def test_no_documents(spark, docs):
    assert divergence.audit(docs.limit(0)).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 10)
    text = "Ab cd, éf " * 50 + "x" * 100 + " end"
    assert [t.decode() for part in divergence.terms_of(text.encode()) for t in part] == words(
        text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_shares_of_large_counts_are_exact():
    total = 8 * 10 ** 15
    for n in (0, 1, 10 ** 12, total // 3, total - 1):
        assert divergence.shares(np.array([n]), total)[0] == 1 + 10 ** 9 * (n + 1) // total


def test_galloping_finds_what_a_full_search_finds():
    draw = np.random.default_rng(3)
    for size in (0, 1, 50, 5000):
        many = np.unique(draw.integers(0, 20000, size))
        for n in (0, 1, 40, 3000):
            few = np.unique(draw.integers(-5, 20010, n))
            assert (divergence.gallop(few, many, 16) == np.searchsorted(many, few)).all()
