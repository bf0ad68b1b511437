"""Storage jobs: write the panel and the current daily table in their layouts.

Each job returns what it wrote, read back from storage, so its result also
proves the write.  Without ``out_dir`` a fresh folder under the session's
shared checkpoint folder is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rainpanel.operators import reports
from rainpanel.operators.merge import upsert_latest
from rainpanel.operators.versions import latest_versions
from rainpanel.plans.panel import ENRICHED_DAYS_SQL, enriched_days
from rainpanel.schemas import DAILY_READINGS_COLUMNS
from rainpanel.session import job_dir
from rainpanel.sources import layouts
from rainpanel.sources.published import read_months
from rainpanel.sources.tables import read_table
from rainpanel.functions import utc_instant

OPTIMIZED_TABLE = "rainpanel_optimized_days"
REPORT_TABLE = "rainpanel_reported_days"
SNAPSHOT_ZONE = "current_daily"
SNAPSHOT_DATES = ("2027-01-01", "2027-01-09", "2027-01-09")


def build_enriched(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join current days to the labelled index and store the panel by location,
    replacing the previous dataset."""
    root = f"{out_dir or job_dir(spark, 'enriched')}/enriched"
    layouts.write_by_location(enriched_days(spark, tables_dir), root)
    return layouts.read_by_location(spark, root)


def write_optimized_table(spark: SparkSession, tables_dir: str, table: str = OPTIMIZED_TABLE,
                          out_dir: str | None = None) -> DataFrame:
    """Create or replace the month-partitioned, location- and phase-ordered table."""
    path = f"{out_dir or job_dir(spark, 'optimized')}/{table}"
    layouts.write_optimized_table(enriched_days(spark, tables_dir), table, path)
    return layouts.read_optimized(spark, table)


def stored_panel_report(spark: SparkSession, tables_dir: str, start: str = "2017-01-01", end: str = "2017-04-30",
                        table: str = REPORT_TABLE, out_dir: str | None = None, rebuild: bool = True) -> DataFrame:
    """The standard rainfall questions per location, answered from the stored panel alone.

    The panel is stored first, replacing the previous one; with ``rebuild`` off, a panel stored
    earlier answers as it is, and neither the log nor the index is read.
    """
    if rebuild:
        write_optimized_table(spark, tables_dir, table, out_dir)
    return reports.location_summary(layouts.read_optimized(spark, table), start, end)


def snapshot_as_of(readings: DataFrame, day: dt.date | str) -> DataFrame:
    """The current daily table as it stood at 00:00 UTC of ``day`` (values uncleaned)."""
    return latest_versions(readings, landed_before=utc_instant(day))


def write_snapshot(spark: SparkSession, tables_dir: str, zone: str = SNAPSHOT_ZONE,
                   dates: tuple[str, ...] = SNAPSHOT_DATES, out_dir: str | None = None) -> DataFrame:
    """Publish the current daily table as of each date in turn under one zone.

    Republishing a date replaces only that date's partition.  Returns the
    whole snapshot table after all publications.
    """
    root = out_dir or job_dir(spark, "snapshots")
    readings = read_table(spark, tables_dir, "daily_readings")
    folder = f"{root}/{zone}"
    for day in dates:
        folder = layouts.write_snapshot(snapshot_as_of(readings, day), root, zone, day)
    snap = spark.read.parquet(folder)
    return snap.select("ingest_date", *DAILY_READINGS_COLUMNS)


def upsert_current_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the staged daily log into the current table (one row per location
    and day, newest landed version), then merge it again to show a rerun
    changes nothing; returns the table."""
    path = f"{out_dir or job_dir(spark, 'current')}/current_readings"
    readings = read_table(spark, tables_dir, "daily_readings")
    upsert_latest(readings, path)
    upsert_latest(readings, path)
    return read_months(spark, path).select(*DAILY_READINGS_COLUMNS)


BUILD_ENRICHED_SQL = ENRICHED_DAYS_SQL + "SELECT * FROM enriched"

WRITE_OPTIMIZED_TABLE_SQL = ENRICHED_DAYS_SQL + """
SELECT obs_date, location_id, city, precip_mm, temp_max, temp_min, latitude, longitude, phase, anomaly,
       CAST(date_trunc('month', obs_date) AS DATE) AS month_start
FROM enriched
"""


def _as_of_sql(day: str) -> str:
    return f"""
SELECT DATE '{day}' AS ingest_date, location_id, obs_date, precip_mm, temp_max, temp_min, city,
       latitude, longitude, ingested_at
FROM daily_readings WHERE ingested_at < TIMESTAMPTZ '{day} 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
"""


# Snapshot table after publishing as of 2027-01-01 and (twice) 2027-01-09.
WRITE_SNAPSHOT_SQL = _as_of_sql("2027-01-01") + "UNION ALL" + _as_of_sql("2027-01-09")


def _mean_sql(where: str = "true") -> str:
    mean = f"avg(CAST(precip_mm AS DECIMAL(38, 9))) FILTER (WHERE {where})"
    return f"CAST(round(CAST({mean} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


STORED_PANEL_REPORT_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, count(*) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date,
       {_mean_sql()} AS avg_precip, CAST(round(CAST(max(precip_mm) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max_precip,
       count(*) FILTER (WHERE phase = 'El Nino') AS nino_days, {_mean_sql("phase = 'El Nino'")} AS nino_avg,
       count(*) FILTER (WHERE phase = 'La Nina') AS nina_days, {_mean_sql("phase = 'La Nina'")} AS nina_avg,
       count(*) FILTER (WHERE phase = 'Neutral') AS neutral_days, {_mean_sql("phase = 'Neutral'")} AS neutral_avg,
       {_mean_sql("obs_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-30'")} AS event_avg
FROM enriched GROUP BY location_id
"""
