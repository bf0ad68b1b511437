import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rainpanel.llm import decontaminate, mixing, quality_rules
from tests.llm.conftest import words

PLAIN = r"[^\x20\x09-\x0D]+"


def test_measurements(docs, texts):
    wanted = Counter()
    for n, text in texts:
        text = text or ""
        found = re.findall(PLAIN, text)
        lines = [line for line in text.split("\n") if re.search(PLAIN, line)]
        places = defaultdict(list)
        for i in range(len(found) - 4):
            places[tuple(found[i:i + 5])].append(i)
        inside = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        wanted[(n, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(inside), len(found) < 10 or 100 * len(inside) > 20 * len(found))] += 1
    rows = quality_rules.ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected_by(quality_rules.LENGTH_AND_REPETITION))
    assert Counter(map(tuple, rows.collect())) == wanted


def test_rejected_documents_go_and_columns_stay(docs):
    kept = quality_rules.keep(docs.withColumn("n_words", F.lit("mine")))
    rejected = quality_rules.ledger(docs).filter(quality_rules.rejected_by(quality_rules.STANDARD)).count()
    assert kept.count() == docs.count() - rejected and kept.columns == [*docs.columns, "n_words"]
    alone = {row["rule"]: row["n_failed"] for row in quality_rules.ablation(quality_rules.ledger(docs)).collect()}
    assert alone["few_words"] == quality_rules.ledger(docs).filter("n_words < 10").count()


def test_passages_of_test_items(spark, docs, texts):
    long = [t for n, t in texts if n == 50][0].split()
    items = [("b", " ".join(long[31:50])), ("a", "one, TWO three"), ("c", None), ("d", "!!"), (None, " ".join(long[60:75])),
             ("e", " ".join(long[5:14]) + " nothing else"), ("b", " ".join(long[31:50]))]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        own = words(text, pattern)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    wanted = Counter()
    for n, text in texts:
        own, hit, found = words(text, pattern), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        wanted[(n, len(own), len(hit), ",".join(sorted(found - {None})))] += 1
    tests = spark.createDataFrame(items, "item_id string, text string")
    rows = docs.select("doc_id", decontaminate.passages(tests).alias("f"))
    assert Counter(map(tuple, rows.select("doc_id", "f.n_words", "f.n_hit", F.array_join("f.items", ",")).collect())) == wanted
    assert decontaminate.clean(docs, tests).count() == sum(n for row, n in wanted.items() if not row[2])


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    items = [(f"i{n}", " ".join(f"w{n * k % 97}" for k in range(1, 15))) for n in range(1, 60)]
    texts = [(n, f"before {text} after {items[n // 2][1]}") for n, (_, text) in enumerate(items)] + [(99, "w1 w2 w3"), (98, None)]
    docs, tests = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    found = lambda: sorted(map(str, docs.select("doc_id", decontaminate.passages(tests).alias("f")).collect()))
    whole = found()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    assert len(decontaminate._blocks(tests)) > 3 and found() == whole
    assert sum("items=[]" in row for row in whole) == 2


def test_mix_meets_capped_targets(docs, texts):
    rows = mixing.repetitions(docs).collect()
    assert len(rows) == len(texts)
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(re.findall(PLAIN, row["text"] or "")) and row["copies"] <= 2
        by_source[row["source"]].append(row)
    for own in by_source.values():
        total, target = sum(r["size"] for r in own), own[0]["target"]
        assert own[0]["source_size"] == total and target <= 2 * total + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in own)
    total = sum(r["size"] for r in rows)
    assert sum(own[0]["target"] for own in by_source.values()) <= 1.5 * total + 1e-6
    again = mixing.repetitions(docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    assert mixing.mix(docs).count() == sum(r["copies"] for r in rows)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.keep(none).count() == mixing.mix(none).count() == 0
    assert decontaminate.clean(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
