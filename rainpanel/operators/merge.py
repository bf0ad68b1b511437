"""Upsert newer versions into a current table of one row per key.

Plain Parquet has no MERGE, so the table is partitioned by the month of its date and merged
copy-on-write, one month at a time: the months that receive something newer are read, combined
with the batch, reduced to the newest version per key and written to a new folder, which then
takes their place in one step.  Other months are never read or written.  The merge is idempotent:
re-applying a batch, or applying one whose versions are older than the stored ones, changes
nothing, and a job that dies at any moment leaves every stored row and can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.functions import month_start
from rainpanel.operators.versions import DAY_KEY, latest_versions
from rainpanel.session import tasks_for
from rainpanel.sources.published import PARTITION, deal_by_month, read_months, replace_months


def touched_months(rows: DataFrame) -> list:
    """Distinct ``month_start`` values of a batch: at most one per calendar month."""
    return list(rows_by_month(rows))


def rows_by_month(rows: DataFrame) -> dict:
    """Number of rows of each ``month_start`` value."""
    return {r[0]: r[1] for r in rows.groupBy(PARTITION).agg(F.count(F.lit(1))).collect()}


def upsert_latest(batch: DataFrame, path: str, version_col: str = "ingested_at",
                  key: tuple[str, ...] = DAY_KEY) -> list:
    """Merge ``batch`` into the current table at ``path``; returns every month
    the batch touches.  ``key`` must hold the columns of ``DAY_KEY``.

    New keys are inserted; a stored row is replaced only by a strictly newer
    version (equal versions are copies).  Incoming versions are first compared
    with the stored ones on narrow (key, version) columns, so months that
    receive nothing newer are neither read in full nor rewritten: a rerun of
    the same batch writes nothing.  Callers still get all touched months, so
    tables derived from the current one are refreshed for each of them even
    when this batch replays one whose merge had already landed before a crash.

    Tasks get a bounded number of rows each, whatever the size of the batch and of the table.
    """
    spark = batch.sparkSession
    batch = batch.withColumn(PARTITION, month_start("obs_date"))
    landed = rows_by_month(batch)
    months, n_rows = list(landed), sum(landed.values())
    if not months:
        return months
    both, current = batch, read_months(spark, path, months)
    if current is not None:
        n_rows += current.count()
        by_key = lambda rows: rows.repartition(tasks_for(n_rows), *key)
        stored = by_key(current.select(*key, F.col(version_col).alias("_stored")))
        newer = by_key(batch.select(*key, version_col, PARTITION)).join(stored, list(key), "left").where(
            F.col("_stored").isNull() | (F.col(version_col) > F.col("_stored")))
        changed = touched_months(newer)
        if not changed:
            return months
        in_changed = F.col(PARTITION).isin(changed)
        both = current.where(in_changed).select(*batch.columns).unionByName(batch.where(in_changed))
    # A day has one month, so months in the key change no group, and the rows need to move only once:
    # dealt as the table stores them, the versions of a key are together.
    merged = latest_versions(deal_by_month(both, n_rows), (PARTITION, *key), version_col)
    # Every incoming key of a changed month survives the merge, so no month ends up empty.
    replace_months(spark, merged, path, in_place=True)
    return months
