"""Jobs about phase labels: keep them true as downloads arrive, and explain the missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import changes, labels
from rainpanel.plans.index import parsed_lines_sql
from rainpanel.session import job_dir
from rainpanel.sources.published import read_months
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_parquet

# Default instants between which changes are exported.
CHANGES_SINCE, CHANGES_UNTIL = "2026-12-01", "2027-01-01"


def relabel_after_index_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the current days, then apply every index download in turn to the stored panel;
    returns each day's label and the download that last changed it."""
    path = f"{out_dir or job_dir(spark, 'relabelled')}/panel"
    labels.store_days(read_table(spark, tables_dir, "daily_readings"), path)
    lines = read_table(spark, tables_dir, "index_lines")
    for source_file in labels.downloads_in_order(lines):
        labels.apply_download(spark, path, source_file, lines.where(F.col("source_file") == source_file))
    return read_months(spark, path).select("location_id", "obs_date", *labels.LABELS)


def index_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons of the weather span that each source of labels lacks, with the days they leave
    without a phase."""
    return labels.coverage_gaps(*(read_table(spark, tables_dir, name)
                                  for name in ("daily_readings", "index_lines", "climate_index")))


def export_panel_changes(spark: SparkSession, tables_dir: str, since: str = CHANGES_SINCE,
                         until: str = CHANGES_UNTIL, out_dir: str | None = None) -> DataFrame:
    """Write what changed in the labelled panel from ``since`` to ``until`` (both 00:00 UTC), new
    index values included, for a loader to take; returns the changes as written."""
    tables = [read_table(spark, tables_dir, name) for name in ("daily_readings", "index_lines")]
    path = f"{out_dir or job_dir(spark, 'changes')}/changes"
    write_parquet(changes.panel_changes(*(changes.panel_as_of(*tables, at) for at in (since, until))), path)
    return spark.read.parquet(path)


_CLEAN_DAYS = """
clean_days AS (
    SELECT location_id, obs_date, date_trunc('month', obs_date) AS m FROM (
        SELECT * FROM daily_readings
        QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
    ) WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
),
seasons AS (
    SELECT season, m FROM (SELECT ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'] AS s),
    LATERAL (SELECT unnest(s) AS season, generate_subscripts(s, 1) AS m)
)"""

# Each month's label after every download, and the last download that changed it.
RELABEL_AFTER_INDEX_UPDATE_SQL = parsed_lines_sql() + "," + _CLEAN_DAYS + """,
downloads AS (
    SELECT source_file, row_number() OVER (ORDER BY max(downloaded_at), source_file) AS k
    FROM index_lines GROUP BY source_file
),
labels AS (
    SELECT source_file, make_date(season_year, seasons.m, 1) AS m, arg_max_null(anomaly, line_no) AS a
    FROM parsed JOIN seasons USING (season) WHERE status = 'ok' GROUP BY ALL
),
states AS (
    SELECT d.m, k, source_file, l.a,
           CASE WHEN l.m IS NULL THEN NULL WHEN l.a >= 0.5 THEN 'El Nino' WHEN l.a <= -0.5 THEN 'La Nina'
                ELSE 'Neutral' END AS phase
    FROM (SELECT DISTINCT m FROM clean_days) d CROSS JOIN downloads LEFT JOIN labels l USING (source_file, m)
),
changes AS (
    SELECT *, phase IS DISTINCT FROM lag(phase) OVER w OR a IS DISTINCT FROM lag(a) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY m ORDER BY k)
),
final AS (
    SELECT m, arg_max_null(phase, k) AS phase, arg_max_null(a, k) AS anomaly,
           arg_max(source_file, k) FILTER (WHERE changed) AS changed_by
    FROM changes GROUP BY m
)
SELECT location_id, obs_date, phase, anomaly, changed_by FROM clean_days LEFT JOIN final USING (m)
"""

INDEX_COVERAGE_GAPS_SQL = parsed_lines_sql() + "," + _CLEAN_DAYS + """,
held AS (
    SELECT source_file AS source, season, season_year FROM parsed WHERE status = 'ok'
    UNION SELECT 'climate_index', season, season_year FROM climate_index
),
span AS (
    SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM clean_days
),
wanted AS (
    SELECT source, season, CAST(year(span.m) AS INTEGER) AS season_year, span.m
    FROM span JOIN seasons ON seasons.m = month(span.m)
    CROSS JOIN (SELECT DISTINCT source_file AS source FROM index_lines UNION SELECT 'climate_index')
)
SELECT source, season, season_year, (SELECT count(*) FROM clean_days c WHERE c.m = wanted.m) AS n_days
FROM wanted ANTI JOIN held USING (source, season, season_year)
"""


def _as_of_sql(at: str) -> str:
    before = f"< TIMESTAMPTZ '{at} 00:00:00+00'"
    return f"""
    SELECT location_id, obs_date, CASE WHEN precip_mm IS NULL OR isnan(precip_mm) THEN 0.0 ELSE precip_mm END AS precip_mm,
           temp_max, temp_min, CASE WHEN l.m IS NULL THEN NULL WHEN a >= 0.5 THEN 'El Nino' WHEN a <= -0.5 THEN 'La Nina'
                                    ELSE 'Neutral' END AS phase, a AS anomaly
    FROM (SELECT * FROM daily_readings WHERE ingested_at {before}
          QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1) d
    LEFT JOIN (
        SELECT make_date(season_year, seasons.m, 1) AS m, arg_max_null(anomaly, line_no) AS a
        FROM parsed JOIN seasons USING (season)
        WHERE status = 'ok' AND source_file = (SELECT source_file FROM index_lines WHERE downloaded_at {before}
                                               ORDER BY downloaded_at DESC, source_file DESC LIMIT 1)
        GROUP BY ALL
    ) l ON l.m = date_trunc('month', obs_date)
    WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)"""


# Days that differ between the panels of the two default instants.
EXPORT_PANEL_CHANGES_SQL = parsed_lines_sql() + "," + _CLEAN_DAYS + f""",
old AS ({_as_of_sql(CHANGES_SINCE)}),
new AS ({_as_of_sql(CHANGES_UNTIL)})
SELECT location_id, obs_date,
       CASE WHEN old.temp_max IS NULL THEN 'added' WHEN new.temp_max IS NULL THEN 'removed' ELSE 'changed' END AS change,
       new.precip_mm, new.temp_max, new.temp_min, new.phase, new.anomaly
FROM old FULL JOIN new USING (location_id, obs_date)
WHERE (old.precip_mm, old.temp_max, old.temp_min, old.phase, old.anomaly)
      IS DISTINCT FROM (new.precip_mm, new.temp_max, new.temp_min, new.phase, new.anomaly)
"""
