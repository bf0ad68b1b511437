"""Jobs over a folder of tables: each applies one operator to all its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.llm import decontaminate, divergence, language_model, merkle_manifest, mixing, near_duplicates
from rainpanel.llm import quality_classifier, quality_rules, repeated_passages, token_counts
from rainpanel.llm import secrets, token_files, toxicity
from rainpanel.llm.tokenizing import default_tokenizer
from rainpanel.session import cut_lineage, job_dir
from rainpanel.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of similar documents it is in."""
    return near_duplicates.groups(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def token_checksums(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum."""
    folder = job_dir(spark, "token_files")
    token_files.write(_table(spark, tables_dir, "documents"), folder, tokenizer or default_tokenizer())
    return token_files.checksums(spark, folder)


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items found."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", decontaminate.passages(_table(spark, tables_dir, "benchmark")).alias("f"))
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"),
        (F.col("f.n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.repetitions(docs).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the standard policy for each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected_by(quality_rules.LENGTH_AND_REPETITION).alias("base_failed"),
        (~quality_rules.rejected_by(quality_rules.STANDARD)).alias("kept"), "failures")


def _held_out(parts: int, part: int):
    """Whether a document's part by the CRC-32 of its id, out of ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit(docs, labels.filter(~_held_out(4, 2)))
    return (
        docs.select("doc_id", _held_out(4, 2).alias("held_out"), model.score().alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels of two thirds of them."""
    measured = cut_lineage(quality_classifier.measure(_table(spark, tables_dir, "documents")))
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    model = quality_classifier.fit(measured.filter(~_held_out(3, 1)).join(labels, "doc_id"))
    return (
        measured.select("doc_id", _held_out(3, 1).alias("held_out"), model.score().alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document in passages that stand earlier, and a checksum of the others."""
    found = repeated_passages.find(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def redacted_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document before and after personal data and secrets are replaced."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_counts.counts(tokenizer or default_tokenizer()).alias("n")).select("doc_id", "n.*")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document by word counts and by the recurrent model, both learned
    from six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score(docs, ~_held_out(7, 2)).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("unigram").alias("base_score"), "score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: how many of the common kinds, a checksum of those, and all."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.spans().alias("found"))
    common = [rule.kind for rule in secrets.COMMON]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in common],
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
        written("found").alias("spans"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in the words they use, and by which words."""
    return divergence.audit(_table(spark, tables_dir, "documents"))


def tamper_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the manifest, checked against a copy of the table in which half the
    documents have lost their line breaks."""
    docs = _table(spark, tables_dir, "documents")
    field = {name: F.col(name) for name in merkle_manifest.FIELDS}
    own = merkle_manifest.leaf(*field.values())
    copied = merkle_manifest.leaf(*(field | {"text": F.translate("text", "\n", "")}).values())
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.col("text").contains("\n")
    leaves = docs.select("doc_id", "source", own.alias("own"), F.when(altered, copied).alias("copied"))
    seen = leaves.withColumn("seen", F.coalesce("copied", "own"))
    proved = merkle_manifest.manifest(seen, digest="own", keep=("seen",))
    checked = proved.withColumn("folded_root", merkle_manifest.folded(F.col("seen"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
