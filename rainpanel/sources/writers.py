"""Dataset writers.  Every write replaces what the same path held before."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing the dataset at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_index_text(lines: DataFrame, path: str) -> None:
    """Land raw index lines unparsed, one folder per source file, in line order."""
    ordered = lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
    ordered.select("source_file", "value").write.mode("overwrite").partitionBy("source_file").text(path)
