"""All secrets in these texts are made up for the tests."""

import random
import re

import pytest

from rainpanel.llm import secrets

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PIECES = ["password", "Token", "SECRET", "api_key", "apikey", "passwd", "=", ":", " ", "'", '"', "abcdef0123", "AKIA",
          "ABCDEFGH12345678", "x", "==", "0" * 23, "a1" * 12, "\n", "é", "/+", "token=", "secret: ", "ſecret=", "日本"]


def common(text):
    """Kind, start and end of secrets of the common kinds, by one expression for each."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_one_pass_finds_what_each_expression_finds(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(5000)]
    texts += [None, "", "f" * 100_000 + "g", "é " * 50_000 + "secret=abcdef", "password=" * 3000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = rows.select("doc_id", secrets.spans(secrets.COMMON).alias("found")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["found"]] for r in found} == {
        i: common(t or "") for i, t in enumerate(texts)}
    assert sum(len(r["found"]) for r in found) > 2000
    assert rows.limit(0).select(secrets.spans()).count() == 0


@pytest.mark.parametrize("text, kind", [
    ("see ghp_" + "aB3" * 12 + ".", "host_token"), ("ghp_short", None), ("eyJhbGci.eyJzdWIi.c2ln-bmF0_dXJl", "web_token"),
    ("eyJhbGci.other.text", None)])
def test_secrets_known_by_their_first_characters(text, kind):
    found = secrets.scanner(secrets.PREFIXED).find(text.encode())
    assert [secrets.PREFIXED[i].kind for _, i, _ in found] == ([kind] if kind else [])


def test_minimal_automaton_keeps_the_language():
    expressions = [("(ab|cb)*x?", False), ("a{2,3}[b-d]+", True), (r"\.\x20", False)]
    plain = [re.compile("(?i:%s)" % e if any_case else e) for e, any_case in expressions]
    table = secrets.Automaton(expressions)
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices("abcdxA. ", k=draw.randint(0, 7)))
        state = table.start
        for byte in text.encode():
            state = table.steps[state][byte]
        assert table.found[state] == sum(1 << i for i, e in enumerate(plain) if e.fullmatch(text))
