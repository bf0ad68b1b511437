"""Data-quality jobs over the raw daily log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import quality
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.versions import latest_versions
from rainpanel.operators.weather import daily_weather
from rainpanel.plans.ingest import DAILY_WEATHER_SQL
from rainpanel.schemas import DAILY_READINGS
from rainpanel.session import cut_lineage, job_dir
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_parquet


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_readings")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null and non-null counts per column of the staged daily log."""
    return quality.profile_columns(_log(spark, tables_dir))


def revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days landed more than once and extra rows, per location."""
    return quality.revision_counts(_log(spark, tables_dir))


def approx_days_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct days and exact rows per location."""
    return quality.approx_days_per_location(_log(spark, tables_dir))


def season_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar keys and text forms of every current day."""
    return quality.season_keys(_log(spark, tables_dir))


def upsert_current_readings_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every location-day, values as landed."""
    return latest_versions(_log(spark, tables_dir))


def reconcile_staged_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the staged log against the raw answers: days per location that match, disagree or
    stand on one side only.  The latter two are written to ``disagreements``, with both values."""
    staged = clean_days(latest_versions(_log(spark, tables_dir)))
    raw = daily_weather(read_table(spark, tables_dir, "weather_responses"))
    compared = cut_lineage(quality.compare_days(staged, raw))
    agree = F.col("in_staged") & F.col("in_raw")
    for measure in quality.MEASURES:
        agree = agree & ~quality.differs(measure)
    write_parquet(compared.where(~agree), f"{out_dir or job_dir(spark, 'reconcile')}/disagreements")
    return quality.reconciliation(compared)


def _profile_sql() -> str:
    parts = []
    for f in DAILY_READINGS.fields:
        missing = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
        parts.append(
            f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) FILTER (WHERE {missing}) AS n_null, "
            f"count(*) FILTER (WHERE NOT ({missing})) AS n_non_null, count(*) AS n_rows "
            f"FROM daily_readings"
        )
    return "\nUNION ALL\n".join(parts)


# Null counts per column of the daily log (NaN counts as null for doubles).
PROFILE_COLUMNS_SQL = _profile_sql()

REVISION_COUNTS_SQL = """
WITH v AS (
    SELECT location_id, obs_date, ingested_at, count(*) AS r FROM daily_readings GROUP BY ALL
),
d AS (SELECT location_id, obs_date, count(*) AS nv, sum(r) AS r FROM v GROUP BY ALL)
SELECT location_id, count(*) AS n_days, sum(nv) AS n_versions,
       count(*) FILTER (WHERE nv >= 2) AS n_revised_days, CAST(sum(r) - sum(nv) AS BIGINT) AS n_repeat_rows
FROM d GROUP BY location_id
"""

# Newest version of every location-day, values unchanged.
CURRENT_READINGS_SQL = """
SELECT location_id, obs_date, precip_mm, temp_max, temp_min, city, latitude, longitude, ingested_at
FROM daily_readings
QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
"""

SEASON_KEYS_SQL = """
WITH c AS (
    SELECT * FROM daily_readings
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
)
SELECT location_id, obs_date, CAST(year(obs_date) AS INTEGER) AS obs_year,
       CAST(month(obs_date) AS INTEGER) AS obs_month,
       CAST(date_trunc('month', obs_date) AS DATE) AS month_start,
       ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'][month(obs_date)] AS season,
       strftime(obs_date, '%Y-%m-%d') AS date_text,
       'wx_' || lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) || '.json' AS file_name,
       abs(temp_max - temp_min) AS abs_temp_gap
FROM c
"""

# Days of the staged log beside those of the raw answers.
RECONCILE_STAGED_DAYS_SQL = f"""
WITH s AS (
    SELECT location_id, obs_date, CASE WHEN precip_mm IS NULL OR isnan(precip_mm) THEN 0.0 ELSE precip_mm END AS p,
           temp_max AS hi, temp_min AS lo
    FROM ({CURRENT_READINGS_SQL})
    WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
),
r AS (SELECT location_id, obs_date, precip_mm AS p, temp_max AS hi, temp_min AS lo FROM ({DAILY_WEATHER_SQL}))
SELECT location_id, count(*) FILTER (WHERE s.p IS NOT NULL AND r.p IS NOT NULL) AS n_matched,
       count(*) FILTER (WHERE s.p <> r.p) AS n_precip_differs, count(*) FILTER (WHERE s.hi <> r.hi) AS n_temp_max_differs,
       count(*) FILTER (WHERE s.lo <> r.lo) AS n_temp_min_differs, count(*) FILTER (WHERE r.p IS NULL) AS n_staged_only,
       count(*) FILTER (WHERE s.p IS NULL) AS n_raw_only
FROM s FULL JOIN r USING (location_id, obs_date) GROUP BY location_id
"""
