"""Fetch jobs: request every configured location's daily weather for a period, or only what the
stored readings lack of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import backfill
from rainpanel.session import job_dir
from rainpanel.sources.fetch import Transport, fetch_answers, http_get, weather_requests
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_parquet

FETCH_START = "2010-01-01"
BACKFILL_END = "2026-12-31"


def fetch_weather(spark: SparkSession, tables_dir: str, base_url: str,
                  start: str = FETCH_START, end: str | None = None,
                  transport: Transport = http_get, partitions: int = 8,
                  out_dir: str | None = None) -> DataFrame:
    """Fetch ``[start, end]`` (end defaults to today) for every location and
    keep each raw answer."""
    end = end or dt.date.today().isoformat()
    requests = weather_requests(read_table(spark, tables_dir, "locations"), start, end, base_url)
    path = f"{out_dir or job_dir(spark, 'fetch')}/raw_answers"
    return fetch_answers(requests, path, transport, partitions)


def _missing(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    return backfill.missing_periods(read_table(spark, tables_dir, "locations"),
                                    read_table(spark, tables_dir, "daily_readings"), start, end)


def plan_backfill_requests(spark: SparkSession, tables_dir: str, start: str = FETCH_START,
                           end: str = BACKFILL_END, out_dir: str | None = None) -> DataFrame:
    """The periods of ``[start, end]`` still to be requested for each location.  Locations that
    cannot be requested, for want of coordinates, are listed in ``without_coordinates``."""
    out_dir = out_dir or job_dir(spark, "backfill")
    locations = read_table(spark, tables_dir, "locations")
    write_parquet(locations.where(~backfill.requestable()), f"{out_dir}/without_coordinates")
    return _missing(spark, tables_dir, start, end).select(
        "location_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "start_date", "end_date", "n_days")


def fetch_missing_days(spark: SparkSession, tables_dir: str, base_url: str, start: str = FETCH_START,
                       end: str = BACKFILL_END, transport: Transport = http_get, partitions: int = 8,
                       out_dir: str | None = None) -> DataFrame:
    """Send the requests that ``plan_backfill_requests`` lists and keep each raw answer."""
    missing = _missing(spark, tables_dir, start, end)
    requests = weather_requests(missing, F.col("start_date"), F.col("end_date"), base_url)
    path = f"{out_dir or job_dir(spark, 'backfill')}/raw_answers"
    return fetch_answers(requests, path, transport, partitions)


# Runs of days of the default period that no reading covers.
PLAN_BACKFILL_REQUESTS_SQL = f"""
WITH asked AS (SELECT * FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
period AS (SELECT CAST(unnest(generate_series(DATE '{FETCH_START}', DATE '{BACKFILL_END}', INTERVAL 1 DAY)) AS DATE) AS d),
missing AS (
    SELECT location_id, lat, lon, d FROM asked CROSS JOIN period
    ANTI JOIN daily_readings r ON r.location_id = asked.location_id AND r.obs_date = period.d
),
runs AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY location_id ORDER BY d) AS INTEGER) AS run FROM missing
)
SELECT location_id, lat AS latitude, lon AS longitude, min(d) AS start_date, max(d) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days
FROM runs GROUP BY location_id, lat, lon, run
"""
