import random
import zlib

import numpy as np
import pytest

from rainpanel.llm import token_counts, token_files
from rainpanel.llm.tokenizing import Encoder, default_tokenizer


@pytest.fixture(scope="module")
def encode():
    return Encoder(default_tokenizer())


def whole(encode, text):
    return encode.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_give_back_all_tokens(spark, docs, texts, encode, scratch):
    token_files.write(docs, f"{scratch}/tokens", default_tokenizer())
    rows = sorted(token_files.read(spark, f"{scratch}/tokens").collect(), key=lambda row: row["start"])
    assert [row["start"] for row in rows] == np.cumsum([0] + [row["n_tokens"] for row in rows])[:-1].tolist()
    ids = [row["doc_id"] for row in rows]
    assert ids == sorted(ids, key=lambda n: (n is not None, n or 0))
    key = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((row["doc_id"], row["tokens"]) for row in rows), key=key) == sorted(
        ((n, whole(encode, text) + [0]) for n, text in texts), key=key)
    sums = {(row["start"], row["ids_crc32"]) for row in token_files.checksums(spark, f"{scratch}/tokens").collect()}
    assert sums == {(row["start"], zlib.crc32(np.array(row["tokens"], "<u4").tobytes())) for row in rows}


def test_no_documents_make_an_empty_index(spark, docs, scratch):
    token_files.write(docs.limit(0), f"{scratch}/none", default_tokenizer())
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_edits_keep_the_count(texts, encode):
    draw = random.Random(2)
    for _, text in texts:
        text = text or ""
        counted = token_counts.CountedText(text, encode)
        for _ in range(5):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 1, 7, 300]))
            new = draw.choice(["", " ", "<email>", "\n\nnew words", "don't"])
            counted.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert counted.text == text and counted.n_tokens == len(whole(encode, text))


@pytest.mark.parametrize("text, clean", [
    # All secrets, numbers and addresses here are made up for the test.
    ("Api_Key=made-up", "<secret>"), ("PassWord: made-up", "<secret>"), ("pa\u017fsword: made-up", "<secret>"),
    ("0.12345678901", None), ("AB123456789", None), ("v1.2.3.4", None), ("12345678901.5", None),
    ("at 10.0.0.1, or 1-800-555-0100.", "at <address>, or <phone>."), ("+44 20 7946 0000", "<phone>"),
    ("token: 123 456 789 0123", "<secret> <phone>"),
])
def test_what_is_redacted(text, clean):
    found = text
    for start, end, new in reversed(list(token_counts.redactions(text))):
        found = found[:start] + new + found[end:]
    assert found == (clean or text)


def test_counts_around_redaction(spark, encode):
    text = "Write to someone@example.org, password: made-up-for-this-test now"
    clean = "Write to <email>, <secret> now"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain")], "doc_id long, text string")
    found = [row["n"] for row in rows.select(token_counts.counts(default_tokenizer()).alias("n")).collect()]
    n, after, plain = (len(whole(encode, t)) for t in (text, clean, "plain"))
    assert [(row["n_tokens"], row["n_edits"], row["n_tokens_after"]) for row in found] == [
        (n, 2, after), (0, 0, 0), (plain, 0, plain)]
