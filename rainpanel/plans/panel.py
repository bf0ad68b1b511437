"""Rainfall questions answered over the enriched panel.

Each job takes ``(spark, tables_dir)``: it scans ``daily_readings`` and
``climate_index`` from that folder, builds the enriched panel (current version
of every location-day, cleaned, season-keyed and joined to the labelled index)
and runs one report on it.  Parameters default to the periods the reports were
written for: the coastal rain event of early 2017 and the first quarter of 2023.

Every ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import rankings, reports, windows
from rainpanel.operators.enrich import enrich
from rainpanel.operators.versions import newest_per_key
from rainpanel.operators.reports import DateLike, in_period
from rainpanel.session import cut_lineage
from rainpanel.sources.tables import read_table

# Default location of single-location reports.
DEFAULT_LOCATION = 1000000000000


def enriched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel built from the raw daily log and the index table."""
    return enrich(read_table(spark, tables_dir, "daily_readings"),
                  read_table(spark, tables_dir, "climate_index"))


# Exact mean and sum of rain in SQL, matching the decimal arithmetic of the jobs.
_MEAN = "avg(CAST(precip_mm AS DECIMAL(38, 9)))"
_SUM = "CAST(sum(CAST(precip_mm AS DECIMAL(38, 9))) AS DOUBLE)"


def _r2(expr: str) -> str:
    """DuckDB rounding to 2 decimals, halves away from zero on the decimal form."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


# The enriched panel in SQL: newest version per location-day, days with a
# missing temperature dropped, missing rain set to 0, season keys, index rows
# labelled by their anomaly and left-joined on (season, season_year).
ENRICHED_DAYS_SQL = """
WITH current_days AS (
    SELECT * FROM daily_readings
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
),
clean_days AS (
    SELECT obs_date,
           CASE WHEN precip_mm IS NULL OR isnan(precip_mm) THEN 0.0 ELSE precip_mm END AS precip_mm,
           temp_max, temp_min, city, latitude, longitude,
           CAST(month(obs_date) AS INTEGER) AS obs_month,
           CAST(year(obs_date) AS INTEGER) AS season_year,
           ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'][month(obs_date)] AS season,
           location_id
    FROM current_days
    WHERE temp_max IS NOT NULL AND NOT isnan(temp_max)
      AND temp_min IS NOT NULL AND NOT isnan(temp_min)
),
labelled_index AS (
    SELECT season, season_year, anomaly,
           CASE WHEN anomaly IS NULL OR isnan(anomaly) THEN 'Neutral'
                WHEN anomaly >= 0.5 THEN 'El Nino'
                WHEN anomaly <= -0.5 THEN 'La Nina'
                ELSE 'Neutral' END AS phase
    FROM climate_index
),
enriched AS (
    SELECT d.obs_date, d.precip_mm, d.temp_max, d.temp_min, d.city, d.latitude, d.longitude,
           d.obs_month, d.season_year, d.season, i.phase, i.anomaly, d.location_id
    FROM clean_days d
    LEFT JOIN labelled_index i ON i.season = d.season AND i.season_year = d.season_year
)
"""

_SERIES = "PARTITION BY location_id ORDER BY obs_date, anomaly ASC NULLS FIRST"


# ---------------------------------------------------------------- filters

def known_phase_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose phase is known, repeats kept."""
    return enriched_days(spark, tables_dir).where(F.col("phase").isNotNull())


KNOWN_PHASE_DAYS_SQL = ENRICHED_DAYS_SQL + "SELECT * FROM enriched WHERE phase IS NOT NULL"


def slice_days(spark: SparkSession, tables_dir: str, location_id: int | None = DEFAULT_LOCATION,
               phase: str | None = "El Nino", year: int | None = 2016) -> DataFrame:
    """Enriched rows of one location, phase and calendar year; a ``None``
    parameter adds no condition.  The year becomes a date range so the scan
    can skip row groups."""
    df = enriched_days(spark, tables_dir)
    if location_id is not None:
        df = df.where(F.col("location_id") == F.lit(location_id).cast("long"))
    if phase is not None:
        df = df.where(F.col("phase") == phase)
    if year is not None:
        df = df.where(in_period(f"{year:04d}-01-01", f"{year:04d}-12-31"))
    return df


SLICE_DAYS_SQL = ENRICHED_DAYS_SQL + """
SELECT * FROM enriched
WHERE location_id = 1000000000000 AND phase = 'El Nino' AND year(obs_date) = 2016
"""


def period_days(spark: SparkSession, tables_dir: str, start: DateLike = "2023-01-01",
                end: DateLike = "2023-03-31") -> DataFrame:
    """Enriched rows dated within ``[start, end]``."""
    return enriched_days(spark, tables_dir).where(in_period(start, end))


PERIOD_DAYS_SQL = ENRICHED_DAYS_SQL + """
SELECT * FROM enriched WHERE obs_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""


# ---------------------------------------------------------------- aggregates

def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the panel covers: rows, first and last date."""
    return reports.coverage(enriched_days(spark, tables_dir))


COVERAGE_SQL = ENRICHED_DAYS_SQL + """
SELECT count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date FROM enriched
"""


def location_precip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum daily rain and day count per location, wettest first."""
    return reports.location_precip_stats(enriched_days(spark, tables_dir))


LOCATION_PRECIP_STATS_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, {_r2(_MEAN)} AS avg_precip, {_r2('max(precip_mm)')} AS max_precip,
       count(*) AS n_days
FROM enriched GROUP BY location_id ORDER BY avg_precip DESC, location_id
"""


def location_phase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much it rains at each location under El Nino, La Nina and Neutral."""
    return reports.location_phase_stats(enriched_days(spark, tables_dir))


LOCATION_PHASE_STATS_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, phase, count(*) AS n_days, {_r2(_MEAN)} AS avg_precip
FROM enriched WHERE phase IS NOT NULL GROUP BY location_id, phase ORDER BY location_id, phase
"""


def location_period_mean(spark: SparkSession, tables_dir: str, start: DateLike = "2017-01-01",
                         end: DateLike = "2017-04-30") -> DataFrame:
    """Mean rain per location during an event period, wettest first."""
    return reports.location_period_mean(enriched_days(spark, tables_dir), start, end)


LOCATION_PERIOD_MEAN_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, {_r2(_MEAN)} AS avg_precip FROM enriched
WHERE obs_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-30'
GROUP BY location_id ORDER BY avg_precip DESC, location_id
"""


def annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rain per location and calendar year."""
    return reports.annual_totals(enriched_days(spark, tables_dir))


ANNUAL_TOTALS_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, CAST(year(obs_date) AS INTEGER) AS obs_year, {_SUM} AS total_precip
FROM enriched GROUP BY ALL
"""


def wettest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's wettest calendar year, every tie returned."""
    return reports.wettest_year(enriched_days(spark, tables_dir))


WETTEST_YEAR_SQL = ENRICHED_DAYS_SQL + f""",
totals AS (
    SELECT location_id, CAST(year(obs_date) AS INTEGER) AS obs_year, {_SUM} AS total_precip
    FROM enriched GROUP BY ALL
)
SELECT location_id, obs_year, total_precip FROM totals
QUALIFY total_precip >= max(total_precip) OVER (PARTITION BY location_id)
                        - abs(max(total_precip) OVER (PARTITION BY location_id)) * 1e-9
ORDER BY location_id, obs_year
"""


def nino_above_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations wetter on El Nino days than the mean of the whole panel."""
    return reports.nino_above_global_mean(enriched_days(spark, tables_dir))


NINO_ABOVE_GLOBAL_MEAN_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, {_r2(_MEAN)} AS avg_precip FROM enriched
WHERE phase = 'El Nino' GROUP BY location_id
HAVING {_MEAN} > (SELECT {_MEAN} FROM enriched)
ORDER BY avg_precip DESC, location_id
"""


def days_above_location_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the number of days wetter than its own mean."""
    return reports.days_above_location_mean(enriched_days(spark, tables_dir))


DAYS_ABOVE_LOCATION_MEAN_SQL = ENRICHED_DAYS_SQL + """,
means AS (
    SELECT location_id, sum(CAST(precip_mm AS DECIMAL(38, 9))) AS s, count(*) AS n
    FROM enriched GROUP BY location_id
)
SELECT e.location_id, count(*) AS n_days
FROM enriched e JOIN means USING (location_id)
WHERE CAST(e.precip_mm AS DECIMAL(38, 9)) * means.n > means.s
GROUP BY e.location_id ORDER BY n_days DESC, e.location_id
"""


def nino_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """El Nino days against other known-phase days, per location."""
    return reports.nino_vs_rest(enriched_days(spark, tables_dir))


NINO_VS_REST_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, CASE WHEN phase = 'El Nino' THEN 'Nino' ELSE 'No Nino' END AS phase_group,
       {_r2(_MEAN)} AS avg_precip, count(*) AS n_days
FROM enriched WHERE phase IS NOT NULL GROUP BY ALL ORDER BY location_id, phase_group
"""


def phase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days per phase, unknown phase included."""
    return reports.phase_counts(enriched_days(spark, tables_dir))


PHASE_COUNTS_SQL = ENRICHED_DAYS_SQL + "SELECT phase, count(*) AS n_days FROM enriched GROUP BY phase"


def location_mean(spark: SparkSession, tables_dir: str,
                  location_id: int = DEFAULT_LOCATION) -> DataFrame:
    """Mean rain of one location; empty when the location is unknown."""
    return reports.location_mean(enriched_days(spark, tables_dir), location_id)


LOCATION_MEAN_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, {_r2(_MEAN)} AS avg_precip FROM enriched
WHERE location_id = 1000000000000 GROUP BY location_id
"""


def period_mean(spark: SparkSession, tables_dir: str, start: DateLike = "2023-01-01",
                end: DateLike = "2023-03-31") -> DataFrame:
    """Mean rain of all locations within a period; one null row if none."""
    return reports.period_mean(enriched_days(spark, tables_dir), start, end)


PERIOD_MEAN_SQL = ENRICHED_DAYS_SQL + f"""
SELECT CAST({_MEAN} AS DOUBLE) AS avg_precip FROM enriched
WHERE obs_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""


def monthly_phase_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal climatology: rain per location, calendar month and phase."""
    return reports.monthly_phase_climatology(enriched_days(spark, tables_dir))


MONTHLY_PHASE_CLIMATOLOGY_SQL = ENRICHED_DAYS_SQL + f"""
SELECT location_id, obs_month, phase, count(*) AS n_days, {_r2(_MEAN)} AS avg_precip
FROM enriched WHERE phase IS NOT NULL GROUP BY ALL
"""


def period_vs_normal(spark: SparkSession, tables_dir: str, start: DateLike = "2017-01-01",
                     end: DateLike = "2017-04-30") -> DataFrame:
    """Event-period mean rain against each location's overall mean."""
    return reports.period_vs_normal(enriched_days(spark, tables_dir), start, end)


PERIOD_VS_NORMAL_SQL = ENRICHED_DAYS_SQL + f""",
stats AS (
    SELECT location_id,
           {_MEAN} FILTER (WHERE obs_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-30') AS p,
           {_MEAN} AS o,
           count(*) FILTER (WHERE obs_date BETWEEN DATE '2017-01-01' AND DATE '2017-04-30') AS n
    FROM enriched GROUP BY location_id
)
SELECT location_id, {_r2('p')} AS period_avg, {_r2('o')} AS overall_avg,
       CASE WHEN o <> 0 THEN CAST(p AS DOUBLE) / CAST(o AS DOUBLE) END AS ratio
FROM stats WHERE n > 0
"""


def phase_rain_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each location's rain that fell under each phase."""
    return reports.phase_rain_share(enriched_days(spark, tables_dir))


PHASE_RAIN_SHARE_SQL = ENRICHED_DAYS_SQL + """,
totals AS (
    SELECT location_id, phase, sum(CAST(precip_mm AS DECIMAL(38, 9))) AS t FROM enriched GROUP BY ALL
)
SELECT location_id, phase, CAST(t AS DOUBLE) AS total_precip,
       CASE WHEN sum(t) OVER (PARTITION BY location_id) <> 0
            THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER (PARTITION BY location_id) AS DOUBLE) END AS share
FROM totals
"""


def approx_precip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rain per location."""
    return reports.approx_precip_quantiles(enriched_days(spark, tables_dir))


# ---------------------------------------------------------------- ordered reports

def wettest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wettest location-days with their phase."""
    return rankings.wettest_days(enriched_days(spark, tables_dir))


WETTEST_DAYS_SQL = ENRICHED_DAYS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY precip_mm DESC, obs_date, location_id, anomaly ASC NULLS FIRST)
            AS INTEGER) AS pos,
       obs_date, location_id, precip_mm, phase
FROM enriched ORDER BY pos LIMIT 10
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten enriched rows by location and date."""
    return rankings.preview_rows(enriched_days(spark, tables_dir))


PREVIEW_ROWS_SQL = ENRICHED_DAYS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY location_id, obs_date, anomaly ASC NULLS FIRST) AS INTEGER) AS pos,
       obs_date, location_id, precip_mm, temp_max, phase, anomaly
FROM enriched ORDER BY pos LIMIT 10
"""


def ranked_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rain statistics numbered in report order."""
    return rankings.ranked_location_report(enriched_days(spark, tables_dir))


RANKED_LOCATION_REPORT_SQL = ENRICHED_DAYS_SQL + f""",
stats AS (
    SELECT location_id, {_r2(_MEAN)} AS avg_precip, {_r2('max(precip_mm)')} AS max_precip,
           count(*) AS n_days
    FROM enriched GROUP BY location_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_precip DESC, max_precip DESC, location_id) AS INTEGER) AS pos,
       location_id, avg_precip, max_precip, n_days
FROM stats ORDER BY pos
"""


def top_days_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five wettest days (ties kept) of every location and year."""
    return rankings.top_days_per_year(enriched_days(spark, tables_dir))


TOP_DAYS_PER_YEAR_SQL = ENRICHED_DAYS_SQL + """
SELECT * FROM (
    SELECT obs_date, location_id, precip_mm, CAST(year(obs_date) AS INTEGER) AS obs_year,
           CAST(rank() OVER (PARTITION BY location_id, year(obs_date) ORDER BY precip_mm DESC) AS INTEGER)
               AS precip_rank
    FROM enriched
) WHERE precip_rank <= 5
"""


# ---------------------------------------------------------------- series windows

def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row trailing mean of rain per location."""
    return windows.moving_average(enriched_days(spark, tables_dir))


MOVING_AVERAGE_SQL = ENRICHED_DAYS_SQL + f"""
SELECT obs_date, location_id, precip_mm,
       {_r2(f'{_MEAN} OVER ({_SERIES} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS moving_avg
FROM enriched
"""


def year_to_date_precip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rain total per location and calendar year."""
    return windows.year_to_date_precip(enriched_days(spark, tables_dir))


YEAR_TO_DATE_PRECIP_SQL = ENRICHED_DAYS_SQL + f"""
SELECT obs_date, location_id, precip_mm,
       {_r2('sum(CAST(precip_mm AS DECIMAL(38, 9))) OVER (PARTITION BY location_id, year(obs_date) ORDER BY obs_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS ytd_precip
FROM enriched
"""


def phase_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a location's known phase changes."""
    return windows.phase_transitions(enriched_days(spark, tables_dir))


PHASE_TRANSITIONS_SQL = ENRICHED_DAYS_SQL + f"""
SELECT obs_date, location_id, prev_phase, new_phase FROM (
    SELECT obs_date, location_id, lag(phase) OVER ({_SERIES}) AS prev_phase, phase AS new_phase
    FROM enriched WHERE phase IS NOT NULL
) WHERE new_phase <> prev_phase
"""


def phase_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and age of the current phase run of every known-phase day."""
    return windows.phase_episodes(enriched_days(spark, tables_dir))


PHASE_EPISODES_SQL = ENRICHED_DAYS_SQL + f""",
known AS (
    SELECT obs_date, location_id, phase, anomaly, lag(phase) OVER ({_SERIES}) AS prev
    FROM enriched WHERE phase IS NOT NULL
),
runs AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> phase THEN 1 ELSE 0 END)
                  OVER ({_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM known
)
SELECT obs_date, location_id, phase,
       min(obs_date) OVER (PARTITION BY location_id, run) AS episode_start,
       CAST(obs_date - min(obs_date) OVER (PARTITION BY location_id, run) AS INTEGER) AS days_in_phase
FROM runs
"""


# ---------------------------------------------------------------- status

def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase and anomaly of every location on the newest date of the panel.

    The newest date is global, so a location that lags is absent.
    """
    enriched = enriched_days(spark, tables_dir)
    newest = enriched.agg(F.max("obs_date")).scalar()
    return enriched.where(F.col("obs_date") == newest).select(
        "location_id", "city", "obs_date", "phase", "anomaly"
    )


LATEST_STATUS_SQL = ENRICHED_DAYS_SQL + """
SELECT location_id, city, obs_date, phase, anomaly FROM enriched
WHERE obs_date = (SELECT max(obs_date) FROM enriched)
"""


def latest_status_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's newest day, its phase and how far it lags the newest data."""
    return latest_per_location(enriched_days(spark, tables_dir))


def latest_per_location(enriched: DataFrame) -> DataFrame:
    """Newest row per location (greatest anomaly, nulls last, among repeats of
    that day) and ``days_behind`` the newest date of any location."""
    order = [F.col("obs_date").desc(), F.col("anomaly").desc_nulls_last()]
    per = newest_per_key(enriched, ["location_id"], order).select(
        "location_id", "city", F.col("obs_date").alias("last_date"), "phase", "anomaly")
    # One row per location, read twice: checkpoint it rather than rebuild the panel.
    per = cut_lineage(per)
    overall = per.agg(F.max("last_date")).scalar()
    return per.withColumn("days_behind", F.datediff(overall, F.col("last_date")))


LATEST_STATUS_PER_LOCATION_SQL = ENRICHED_DAYS_SQL + """
SELECT location_id, city, obs_date AS last_date, phase, anomaly,
       CAST((SELECT max(obs_date) FROM enriched) - obs_date AS INTEGER) AS days_behind
FROM enriched
QUALIFY row_number() OVER (PARTITION BY location_id
                           ORDER BY obs_date DESC, anomaly DESC NULLS LAST) = 1
"""


# ---------------------------------------------------------------- further climate reports

def phase_episode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each phase occurs at a location and how long its runs last."""
    return windows.phase_episode_summary(enriched_days(spark, tables_dir))


PHASE_EPISODE_SUMMARY_SQL = PHASE_EPISODES_SQL.replace(
    """SELECT obs_date, location_id, phase,
       min(obs_date) OVER (PARTITION BY location_id, run) AS episode_start,
       CAST(obs_date - min(obs_date) OVER (PARTITION BY location_id, run) AS INTEGER) AS days_in_phase
FROM runs""",
    """episodes AS (
    SELECT location_id, phase, run, max(obs_date) - min(obs_date) + 1 AS length FROM runs GROUP BY ALL
)
SELECT location_id, phase, count(*) AS n_episodes,
       CAST(round(CAST(avg(length) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_days,
       CAST(max(length) AS INTEGER) AS max_days
FROM episodes GROUP BY ALL""",
).replace("FROM known\n)\n", "FROM known\n),\n")


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest dry spell (rain under 1 mm) per location and year."""
    return windows.dry_spells(enriched_days(spark, tables_dir))


DRY_SPELLS_SQL = ENRICHED_DAYS_SQL + """,
dry AS (SELECT DISTINCT location_id, obs_date FROM enriched WHERE precip_mm < 1.0),
islands AS (
    SELECT location_id, obs_date,
           obs_date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY obs_date) AS INTEGER) AS island
    FROM dry
),
runs AS (
    SELECT location_id, min(obs_date) AS spell_start, count(*) AS spell_days
    FROM islands GROUP BY location_id, island
)
SELECT location_id, CAST(year(spell_start) AS INTEGER) AS obs_year, spell_start,
       CAST(spell_days AS INTEGER) AS spell_days
FROM runs
QUALIFY row_number() OVER (PARTITION BY location_id, year(spell_start)
                           ORDER BY spell_days DESC, spell_start) = 1
"""


def phase_rain_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rain under each phase against the same calendar month's mean."""
    return reports.phase_rain_anomaly(enriched_days(spark, tables_dir))


PHASE_RAIN_ANOMALY_SQL = ENRICHED_DAYS_SQL + f""",
cells AS (
    SELECT location_id, obs_month, phase, sum(CAST(precip_mm AS DECIMAL(38, 9))) AS s, count(*) AS n_days
    FROM enriched WHERE phase IS NOT NULL GROUP BY ALL
)
SELECT location_id, obs_month, phase, n_days, {_r2('s / n_days')} AS avg_precip,
       {_r2('s / n_days - sum(s) OVER (PARTITION BY location_id, obs_month) / sum(n_days) OVER (PARTITION BY location_id, obs_month)')} AS anomaly_vs_month
FROM cells
"""
