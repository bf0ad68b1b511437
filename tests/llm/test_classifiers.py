import random

from pyspark.sql import functions as F

from rainpanel.llm import quality_classifier, toxicity


def labelled(spark):
    """Ordinary texts, texts with an invented insult, and texts of shouted symbols."""
    draw = random.Random(7)
    stems = ["lan", "ber", "tor", "min", "sug", "sat", "tem", "ol"]
    prose = lambda: [draw.choice(stems) + draw.choice(stems) for _ in range(60)]
    rows = []
    for i in range(240):
        own = prose()
        if i % 3 == 0:
            own[5::12] = ["grobnik"] * len(own[5::12])
        if i % 4 == 0:
            own = [word.upper() + "%%%" for word in own]
        rows.append((i, " ".join(own), int(i % 3 == 0), int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int").repartition(4)


def test_toxic_texts_score_higher_on_unseen_documents(spark, docs):
    rows = labelled(spark)
    model = toxicity.fit(rows.select("doc_id", "text"), rows.filter("doc_id < 160").select("doc_id", "toxic"))
    right = rows.filter("doc_id >= 160").select(((model.score() > 0.5).cast("int") == F.col("toxic")).alias("right"))
    assert right.filter("right").count() >= 72
    scores = [row[0] for row in docs.select(model.score()).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_toxicity_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {row[0] for row in docs.select(toxicity.fit(docs, labels).score()).collect()} == {0.0}


def test_quality_on_unseen_documents(spark, docs):
    rows = labelled(spark)
    found = quality_classifier.measure(rows).join(rows.select("doc_id", "good"), "doc_id")
    model = quality_classifier.fit(found.filter("doc_id < 160"))
    right = found.filter("doc_id >= 160").select(((model.score() > 0.5).cast("int") == F.col("good")).alias("right"))
    assert right.filter("right").count() == 80
    scores = [row[0] for row in quality_classifier.measure(docs).select(model.score()).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    assert quality_classifier.fit(found.limit(0)).share == 0.5
