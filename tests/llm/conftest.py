"""A small collection, made up for the tests, with odd rows among ordinary ones."""

from __future__ import annotations

import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(4)
    stems = [a + b for a in ("lo", "ri", "Ta", "mé", "st", "qu") for b in ("an", "be", "or", "ín", "ug", "sa", "tem")]
    prose = lambda n: " ".join(draw.choice(stems) + draw.choice(["", "", "s", ".", "\n"]) for _ in range(n))
    rows: list[tuple[int | None, str | None]] = [(i, prose(draw.choice([8, 40, 90, 150]))) for i in range(1, 41)]
    passage = prose(60)
    rows += [(i, f"{prose(30)} {passage} {prose(30)}") for i in range(50, 56)]
    base = prose(120).split(" ")
    for i in range(60, 66):
        near = list(base)
        near[draw.randrange(len(near))] = "other"
        rows.append((i, " ".join(near)))
    rows += [(70, rows[3][1]), (71, rows[3][1]), (72, None), (73, ""), (74, " \t\n "), (75, "one"), (76, "ONE"),
             (77, "one two three"), (78, "ab " * 400), (79, "x" * 3000), (80, prose(6000)), (81, "a\x0bb c \x1c d")]
    rows += [rows[5], rows[5], (None, prose(40)), (None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if n % 7 == 0 else "bac"[n % 3] * (n % 2 + 1), len(t or "")) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
