"""Scan the input tables of a dataset folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainpanel.schemas import INPUT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (a file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (no inference pass)."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_from(spark: SparkSession, tables_dirs: list[str], name: str) -> DataFrame:
    """Table ``name`` from several folders (say, one export per place) as one
    DataFrame: a single multi-path scan, so the union costs nothing extra.
    Duplicate rows stay."""
    paths = [table_path(d, name) for d in tables_dirs]
    return spark.read.schema(INPUT_TABLES[name]).parquet(*paths)
