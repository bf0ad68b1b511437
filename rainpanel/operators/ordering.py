"""Report positions over a global order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  Here the rows are range-partitioned on the order keys instead;
each partition numbers its own rows, a tiny per-partition count table (one row
per partition, a proven size bound) is turned into running offsets, and the
offsets are broadcast back.  The numbered rows are checkpointed first, so
both uses read one materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.session import cut_lineage


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  partitions: int | None = None, type_name: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    Tables that may pass two billion rows need positions of type ``long``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    # Sizes and rows must see the same partition assignment even if a lost
    # executor forces a recomputation, so the numbered rows are checkpointed once.
    local = cut_lineage(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast(type_name)).drop(
        "_part", "_local", "_offset"
    )


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """First ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most k rows per partition, so no task ever holds more than that.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
