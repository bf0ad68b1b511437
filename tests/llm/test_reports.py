"""What the jobs derive from their operators, on whole tables."""

import hashlib
import zlib

import pytest

from rainpanel.llm import reports
from tests.llm.test_divergence import audited
from tests.llm.test_merkle_manifest import digest, leaf, proved
from tests.llm.test_secrets import common


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").collect()


def test_secret_counts_and_checksums(spark, sf001, rows):
    found = {r["doc_id"]: r for r in reports.secret_spans(spark, sf001).collect()}
    assert len(found) == len(rows)
    for row in rows:
        spans, own = common(row["text"] or ""), found[row["doc_id"]]
        assert [own["n_assign"], own["n_access"], own["n_hex"]] == [
            sum(kind == name for kind, _, _ in spans) for name in ("assign", "access", "hex")]
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert own["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(own["spans"].split(","))


def test_divergence_of_a_whole_table(spark, sf001, rows):
    found = sorted(map(tuple, reports.source_divergence(spark, sf001).collect()))
    assert found == audited([(r["text"], r["lang"], r["source"]) for r in rows])


def test_tampered_documents_are_told_from_others(spark, sf001, rows):
    fields = lambda r: (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])
    wanted = {i: rest for i, *rest in proved([fields(r) for r in rows])}
    texts = {r["doc_id"]: r for r in rows}
    found = reports.tamper_check(spark, sf001).collect()
    assert len(found) == len(rows) and {r["verified"] for r in found} == {True, False}
    for row in found:
        own, subroot, root, steps = wanted[row["doc_id"]]
        doc = fields(texts[row["doc_id"]])
        if zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0 and doc[4] is not None:
            doc = (*doc[:4], doc[4].replace("\n", ""))
        node = leaf(doc)
        for before, after in steps:
            node = digest(before, node, after)
        assert tuple(row) == (row["doc_id"], own, subroot, root, digest(*(b + a for b, a in steps)), node, node == root)
