"""Pick the current version of each key from an append log.

The staged daily log holds several versions of one (location, day), exact
repeats and rows that land late.  The current version is the one with the
greatest landing time: ``row_number() = 1`` over the key ordered by version,
newest first.  Spark plans this filter as a window group limit in two steps:
a partial limit sorts each map task's rows and keeps one row per key *before*
the shuffle, and a final limit after it.  A key landed millions of times (a
location refreshed every few minutes) therefore reaches the shuffle as one row
per map task, as with a combiner, and no struct has to be packed per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ("location_id", "obs_date")


def newest_per_key(df: DataFrame, key: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``newest_first`` order.

    Rows that tie on the whole order must be equal (copies), so the result
    does not depend on which one is kept.
    """
    w = Window.partitionBy(*key).orderBy(*newest_first)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_versions(
    log: DataFrame,
    key: Sequence[str] = DAY_KEY,
    version_col: str = "ingested_at",
    landed_before: Column | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    Rows equal in key and version must be equal in every column (they are
    copies).  With ``landed_before`` only versions strictly earlier than that
    instant count, which gives the table as it was at that moment.  Columns
    keep their order.
    """
    if landed_before is not None:
        log = log.where(F.col(version_col) < landed_before)
    return newest_per_key(log, key, [F.col(version_col).desc()])
