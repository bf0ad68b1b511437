"""Refresh everything from raw landings: answers and index text in, labelled panel out.

Every stage reads what the one before it wrote.  A run writes all its outputs into a new folder,
which replaces that of the last run in one step at the end, so readers never see a panel beside
an index or staged table of another run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import climate_index, weather
from rainpanel.operators.enrich import enrich_current
from rainpanel.plans.index import BUILD_CLIMATE_INDEX_SQL
from rainpanel.plans.ingest import INGEST_END, INGEST_START, RUN_INGEST_SQL, answers_of, write_quarantine
from rainpanel.session import job_dir
from rainpanel.sources import layouts
from rainpanel.sources.index_text import PARSED_COLUMNS, parse_index_lines
from rainpanel.sources.published import new_folder, publish, published
from rainpanel.sources.staged_csv import read_staged_csv, write_staged_csv
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_parquet

OUTPUTS = ("quarantine", "staged_daily", "malformed_lines", "climate_index", "panel")


def refresh(spark: SparkSession, responses: DataFrame, lines: DataFrame, out_dir: str,
            start: str = INGEST_START, end: str = INGEST_END) -> None:
    """Rebuild all ``OUTPUTS`` below ``out_dir`` for the days of ``[start, end]``."""
    folder = new_folder()
    at = {name: f"{out_dir}/{folder}/{name}" for name in OUTPUTS}
    write_quarantine(responses, at["quarantine"])
    write_staged_csv(weather.daily_weather(responses, start, end), at["staged_daily"])

    parsed = parse_index_lines(climate_index.newest_download(lines)).select(*PARSED_COLUMNS)
    write_parquet(parsed.where(F.col("status") != "ok"), at["malformed_lines"])
    write_parquet(climate_index.labelled_index(lines), at["climate_index"])

    panel = enrich_current(read_staged_csv(spark, at["staged_daily"]), spark.read.parquet(at["climate_index"]))
    layouts.write_by_location(panel, at["panel"])
    publish(spark, out_dir, {"folder": folder, "start": start, "end": end})


def output_path(spark: SparkSession, out_dir: str, name: str = "panel") -> str:
    """Where the last finished refresh of ``out_dir`` left one of its ``OUTPUTS``."""
    return f"{out_dir}/{published(spark, out_dir)['folder']}/{name}"


def refresh_panel(spark: SparkSession, tables_dir: str, start: str = INGEST_START, end: str = INGEST_END,
                  out_dir: str | None = None, fresh: DataFrame | None = None) -> DataFrame:
    """The labelled daily panel from all landed answers and the newest index download.

    ``fresh`` adds answers that ``fetch_weather`` has just returned; for each day the newest
    answer counts, wherever it comes from.
    """
    out_dir = out_dir or job_dir(spark, "refresh")
    refresh(spark, answers_of(spark, tables_dir, fresh), read_table(spark, tables_dir, "index_lines"), out_dir, start, end)
    return layouts.read_by_location(spark, output_path(spark, out_dir))


# Staged days of the default period, each with the matching rows of the newest index.
REFRESH_PANEL_SQL = f"""
SELECT d.obs_date, d.precip_mm, d.temp_max, d.temp_min, d.city, d.latitude, d.longitude,
       CAST(month(d.obs_date) AS INTEGER) AS obs_month, CAST(year(d.obs_date) AS INTEGER) AS season_year,
       ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'][month(d.obs_date)] AS season,
       i.phase, i.anomaly, d.location_id
FROM ({RUN_INGEST_SQL}) d LEFT JOIN ({BUILD_CLIMATE_INDEX_SQL}) i
  ON i.season_year = year(d.obs_date)
 AND i.season = ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'][month(d.obs_date)]
"""
