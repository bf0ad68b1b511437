"""Rebuild the enriched panel incrementally from the daily log, in landing batches.

A landing batch is every row whose ``ingested_at`` falls on one UTC calendar day; batches are
applied oldest first.  Several consecutive batches may be applied in one commit (merging by
newest version makes that equal to applying them one by one).  After each commit a ledger
records the latest ``ingested_at`` applied and how many rows bore it.  A restarted job goes on
from that instant, so rows that landed later on a day already begun are not missed, and a commit
cut short is simply applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.functions import utc_day, utc_instant
from rainpanel.operators.incremental import PanelTables, apply_readings, read_enriched
from rainpanel.plans.panel import ENRICHED_DAYS_SQL
from rainpanel.session import job_dir, path_exists
from rainpanel.sources.tables import read_table

DAYS_PER_COMMIT = 1000


def landing_days(readings: DataFrame) -> list[dt.date]:
    """Distinct UTC landing days, oldest first: at most one per calendar day."""
    days = readings.select(utc_day("ingested_at").alias("d")).distinct()
    return sorted(r[0] for r in days.collect())


def applied_until(spark: SparkSession, ledger: str) -> tuple[int | None, int]:
    """The latest landing time applied so far, in microseconds, and the number of rows that bore it."""
    if not path_exists(spark, ledger):
        return None, 0
    last = spark.read.parquet(ledger).agg(F.max(F.struct("latest", "n_latest")).alias("last")).first()["last"]
    return tuple(last) if last else (None, 0)


def _latest(rows: DataFrame) -> DataFrame:
    """One row: the latest landing time of ``rows`` and how many bear it."""
    newest = rows.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return newest.agg(F.max(F.struct("ingested_at", "n")).alias("l")).select(
        F.unix_micros("l.ingested_at").alias("latest"), F.col("l.n").alias("n_latest"))


def run_incremental_enrich(spark: SparkSession, readings: DataFrame, index: DataFrame, root: str,
                           days_per_commit: int = DAYS_PER_COMMIT,
                           max_commits: int | None = None) -> int:
    """Apply pending landing batches to the panel under ``root``; returns the
    number of commits made.  ``max_commits`` stops the job early.

    Commits go oldest first, so each is one contiguous range of landing time, which the Parquet
    scan can skip to by its row-group statistics.
    """
    tables = PanelTables(root)
    ledger = f"{root}/_ledger"
    latest, n_latest = applied_until(spark, ledger)
    if latest is not None:
        readings = readings.where(F.unix_micros("ingested_at") >= latest)
        if tuple(_latest(readings).first()) == (latest, n_latest):
            return 0
    pending = landing_days(readings)
    commits = 0
    for start in range(0, len(pending), days_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = pending[start:start + days_per_commit]
        batch = readings.where(
            (F.col("ingested_at") >= utc_instant(chunk[0]))
            & (F.col("ingested_at") < utc_instant(chunk[-1] + dt.timedelta(days=1)))
        )
        # Read before the batch is applied: a row that lands meanwhile then counts as pending.
        until = spark.createDataFrame([tuple(_latest(batch).first())], "latest long, n_latest long")
        apply_readings(batch, tables, index)
        until.coalesce(1).write.mode("append").parquet(ledger)
        commits += 1
    return commits


def incremental_enrich_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               stop_after: int = 2, days_per_commit: int = 2000) -> DataFrame:
    """Run the incremental build, stop after ``stop_after`` commits, resume it
    to the end, and return the enriched panel it maintains."""
    root = out_dir or job_dir(spark, "incremental_enrich")
    readings = read_table(spark, tables_dir, "daily_readings")
    index = read_table(spark, tables_dir, "climate_index")
    run_incremental_enrich(spark, readings, index, root, days_per_commit, max_commits=stop_after)
    run_incremental_enrich(spark, readings, index, root, days_per_commit)
    return read_enriched(spark, PanelTables(root))


INCREMENTAL_ENRICH_RESTART_SQL = ENRICHED_DAYS_SQL + "SELECT * FROM enriched"
