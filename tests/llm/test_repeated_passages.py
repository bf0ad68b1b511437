import hashlib
from collections import Counter

import numpy as np
import pytest

from rainpanel.llm import repeated_passages


def expected(texts):
    """Spans and checksum by looking at every string of 100 bytes."""
    rows = sorted({(n, t) for n, t in texts if n is not None and t is not None})
    seen, found = {}, {}
    for n, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (n, i)) != (n, i):
                gone[i:i + 100] = b"\1" * 100
        starts = sum(1 for i in range(len(data)) if gone[i] and (not i or not gone[i - 1]))
        found[n] = (len(data), sum(gone), starts, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return found


@pytest.mark.parametrize("most", [50_000, 0])
def test_removes_each_repeat_but_the_first(docs, texts, most, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_CONTEXTS", most)
    rows = repeated_passages.find(docs.filter("doc_id is not null")).collect()
    found = [(r["doc_id"], (r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), r["kept_sha256"]))
             for r in rows]
    wanted = expected(texts)
    assert Counter(n for n, _ in found) == Counter(n for n, _ in texts if n is not None)
    for n, row in found:
        assert row == wanted.get(n, (0, 0, 0, hashlib.sha256(b"").hexdigest()))


def test_texts_without_an_id_keep_their_own_result(spark):
    phrase = "all rights are reserved."
    around = np.random.default_rng(2).integers(97, 123, (8000, 180), dtype="u1")
    texts = [(row[:90].tobytes().decode() + phrase + row[90:].tobytes().decode()) for row in around]
    rows = spark.createDataFrame([(None, t) for t in texts + texts[:50]], "doc_id long, text string")
    found = repeated_passages.find(rows.repartition(4)).select("n_bytes", "spans", "kept_sha256").collect()
    assert Counter(r["kept_sha256"] for r in found) == Counter(
        hashlib.sha256(t.encode()).hexdigest() for t in texts + texts[:50])


def test_contexts_of_a_stock_phrase_stay_apart():
    """Many different surroundings of one phrase, none of which may pass for another."""
    draw = np.random.default_rng(1)
    n, phrase = 400_000, b"all rights are reserved."
    seen = []
    for _ in range(n // 4000):
        texts = draw.integers(97, 123, (4000, 200), dtype="u1")
        texts[:, 88:88 + len(phrase)] = np.frombuffer(phrase, "u1")
        at, text, *context = repeated_passages._anchors(texts.ravel(), np.arange(4001) * 200)
        seen.append(np.column_stack(context))
    seen = np.concatenate(seen)
    assert len(seen) > n and len(np.unique(seen, axis=0)) == len(seen)


def test_empty_table(docs):
    assert repeated_passages.find(docs.limit(0)).count() == 0
