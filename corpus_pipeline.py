"""Turn raw documents into training data: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one
returns each document's place in the written token files.  ``run`` writes what a stage returns
before the next one starts, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainpanel.llm import decontaminate, mixing, near_duplicates, quality_rules, token_files
from rainpanel.llm.tokenizing import default_tokenizer
from rainpanel.session import job_dir
from rainpanel.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the standard policy of the quality rules."""
    return quality_rules.keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.unique(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.clean(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents; returns doc_id, start, n_tokens and checksum of each."""
    folder = job_dir(spark, "pipeline_tokens")
    token_files.write(docs, folder, default_tokenizer())
    return token_files.checksums(spark, folder)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = job_dir(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
