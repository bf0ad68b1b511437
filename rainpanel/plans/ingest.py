"""Ingest jobs: from raw weather-service answers and index downloads to staged tables.

Each job takes ``(spark, tables_dir)`` and an optional ``out_dir``; without
one it writes into a fresh folder under the session's shared checkpoint
folder.  Outputs are replaced on every run, so a rerun with the same inputs
leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import weather
from rainpanel.plans.index import build_climate_index
from rainpanel.session import job_dir
from rainpanel.sources.documents import land_documents, read_documents
from rainpanel.sources.staged_csv import read_staged_csv, write_staged_csv
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_parquet
from rainpanel.schemas import WEATHER_RESPONSES

# Default full-refresh period.
INGEST_START = "2010-01-01"
INGEST_END = "2026-12-31"


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def answers_of(spark: SparkSession, tables_dir: str, fresh: DataFrame | None) -> DataFrame:
    """The landed answers, with those that ``fetch_weather`` has just returned, if any."""
    landed = _responses(spark, tables_dir)
    return landed if fresh is None else landed.unionByName(fresh.select(*landed.columns))


def write_quarantine(responses: DataFrame, path: str) -> None:
    """Set rejected fetches aside with their reason."""
    write_parquet(weather.rejected_fetches(responses), path)


def quarantine_bad_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetches that cannot become daily rows, with the first reason, as quarantined."""
    out_dir = out_dir or job_dir(spark, "quarantine")
    write_quarantine(_responses(spark, tables_dir), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def land_weather_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each location's newest successful answer as a JSON document under
    its location folder, replacing the one landed before; returns what was
    landed, read back from the documents."""
    out_dir = out_dir or job_dir(spark, "documents")
    root = f"{out_dir}/documents"
    land(spark, _responses(spark, tables_dir), root)
    return landed_summary(spark, root)


def land(spark: SparkSession, responses: DataFrame, root: str) -> None:
    """Write the newest successful answer of every location under ``root``."""
    land_documents(weather.landed_documents(responses), root, key="location_id")


def landed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Identity, period and day count of the documents landed under ``root``."""
    return weather.landing_summary(read_documents(spark, root, WEATHER_RESPONSES))


def build_daily_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rejected fetches and write the cleaned staged daily table as
    CSV; returns the staged rows read back with their fixed schema."""
    out_dir = out_dir or job_dir(spark, "daily_weather")
    responses = _responses(spark, tables_dir)
    write_quarantine(responses, f"{out_dir}/quarantine")
    write_staged_csv(weather.daily_weather(responses), f"{out_dir}/staged_daily")
    return read_staged_csv(spark, f"{out_dir}/staged_daily")


def run_ingest(spark: SparkSession, tables_dir: str, start: str = INGEST_START,
               end: str = INGEST_END, out_dir: str | None = None,
               fresh: DataFrame | None = None) -> DataFrame:
    """Full refresh for ``[start, end]``: land documents, quarantine rejects,
    rewrite the staged daily table and the labelled index.  Only each day's
    date counts toward the period, not the fetch's requested period.
    ``fresh`` adds answers just returned by ``fetch_weather``."""
    out_dir = out_dir or job_dir(spark, "ingest")
    responses = answers_of(spark, tables_dir, fresh)
    land(spark, responses, f"{out_dir}/documents")
    write_quarantine(responses, f"{out_dir}/quarantine")
    write_staged_csv(weather.daily_weather(responses, start, end), f"{out_dir}/staged_daily")
    build_climate_index(spark, tables_dir, f"{out_dir}/climate_index")
    return read_staged_csv(spark, f"{out_dir}/staged_daily")


# Rejected fetches: first failing check per distinct fetch.
REJECTED_FETCHES_SQL = """
WITH r AS (SELECT DISTINCT response_id, location_id, status, daily FROM weather_responses),
c AS (
    SELECT response_id, location_id, status,
           CASE WHEN status <> 200 OR daily IS NULL THEN 'status'
                WHEN daily.time IS NULL OR daily.precipitation_sum IS NULL
                     OR daily.temperature_2m_max IS NULL OR daily.temperature_2m_min IS NULL
                     THEN 'missing_array'
                WHEN len(daily.precipitation_sum) <> len(daily.time)
                     OR len(daily.temperature_2m_max) <> len(daily.time)
                     OR len(daily.temperature_2m_min) <> len(daily.time) THEN 'length_mismatch'
                WHEN len(list_filter(daily.time, lambda t: t IS NULL
                         OR NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         OR TRY_STRPTIME(t, '%Y-%m-%d') IS NULL)) > 0 THEN 'bad_date'
           END AS reason
    FROM r
)
SELECT response_id, location_id, status, reason FROM c WHERE reason IS NOT NULL
"""


def _daily_sql(where: str = "") -> str:
    return REJECTED_FETCHES_SQL.replace(
        "SELECT response_id, location_id, status, reason FROM c WHERE reason IS NOT NULL", ""
    ).replace(
        "WITH r AS (SELECT DISTINCT response_id, location_id, status, daily FROM weather_responses)",
        "WITH r AS (SELECT * FROM weather_responses)",
    ).replace(
        "    SELECT response_id, location_id, status,\n           CASE", "    SELECT *,\n           CASE", 1
    ) + f""",
days AS (
    SELECT response_id, location_id, file_name, latitude, longitude, fetched_at, i AS pos,
           CAST(daily.time[i] AS DATE) AS obs_date, daily.precipitation_sum[i] AS p,
           daily.temperature_2m_max[i] AS tmax, daily.temperature_2m_min[i] AS tmin
    FROM (SELECT *, unnest(range(1, len(daily.time) + 1)) AS i FROM c WHERE reason IS NULL)
),
newest AS (
    SELECT * FROM days {where}
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date
                               ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT location_id, obs_date, CASE WHEN p IS NULL OR isnan(p) THEN 0.0 ELSE p END AS precip_mm,
       tmax AS temp_max, tmin AS temp_min,
       lower(regexp_replace(regexp_replace(file_name, '^\\s*wx_|\\.json\\s*$', '', 'g'),
                            '^\\s+|\\s+$', '', 'g')) AS city,
       latitude, longitude, response_id
FROM newest
WHERE tmax IS NOT NULL AND NOT isnan(tmax) AND tmin IS NOT NULL AND NOT isnan(tmin)
"""


# Staged daily rows: newest valid fetch per location-day, cleaned.
DAILY_WEATHER_SQL = _daily_sql()

# Staged daily rows of the default refresh period.
RUN_INGEST_SQL = _daily_sql(
    f"WHERE obs_date BETWEEN DATE '{INGEST_START}' AND DATE '{INGEST_END}'"
)

# Newest successful fetch per location.
LANDED_DOCUMENTS_SQL = """
SELECT location_id, response_id, fetched_at, start_date, end_date,
       CAST(len(daily.time) AS INTEGER) AS n_days
FROM weather_responses WHERE status = 200 AND daily IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
