"""Jobs over the raw index downloads: parse, build the labelled index, find revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import climate_index
from rainpanel.session import job_dir
from rainpanel.sources import index_text
from rainpanel.sources.index_text import DECIMAL_TOKEN, INTEGER_TOKEN, PARSED_COLUMNS
from rainpanel.sources.tables import read_table
from rainpanel.sources.writers import write_index_text, write_parquet


def parse_index_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed season rows of every download; malformed lines flagged, headers and
    blank lines skipped."""
    lines = read_table(spark, tables_dir, "index_lines")
    return index_text.parse_index_lines(lines).select(*PARSED_COLUMNS)


def build_climate_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw text of the newest download and write its labelled index,
    replacing earlier outputs; returns the index as written."""
    out_dir = out_dir or job_dir(spark, "climate_index")
    lines = read_table(spark, tables_dir, "index_lines")
    write_index_text(climate_index.newest_download(lines), f"{out_dir}/raw")
    write_parquet(climate_index.labelled_index(lines), f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


def index_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index values changed by a later download."""
    return climate_index.index_revisions(read_table(spark, tables_dir, "index_lines"))


def parsed_lines_sql(where: str = "") -> str:
    """Index lines parsed in SQL, as the relation ``parsed``."""
    return f"""
WITH t AS (
    SELECT source_file, downloaded_at, line_no, regexp_extract_all(value, '\\S+') AS tk
    FROM index_lines {where}
),
d AS (
    SELECT *, len(tk) AS n FROM t
    WHERE len(tk) > 0 AND len(list_filter(tk, lambda x: regexp_full_match(x, '{DECIMAL_TOKEN}'))) > 0
),
p AS (
    SELECT source_file, downloaded_at, line_no, n, tk[1] AS t1, tk[2] AS t2, tk[3] AS t3, tk[4] AS t4,
           TRY_CAST(tk[2] AS INTEGER) AS y, TRY_CAST(tk[3] AS DOUBLE) AS m, TRY_CAST(tk[4] AS DOUBLE) AS a
    FROM d
),
s AS (
    SELECT *, coalesce(n BETWEEN 3 AND 4
                       AND regexp_full_match(t2, '{INTEGER_TOKEN}') AND y IS NOT NULL
                       AND regexp_full_match(t3, '{DECIMAL_TOKEN}') AND m IS NOT NULL
                       AND (n = 3 OR (regexp_full_match(t4, '{DECIMAL_TOKEN}') AND a IS NOT NULL)),
                       false) AS ok
    FROM p
),
parsed AS (
    SELECT source_file, downloaded_at, line_no,
           CASE WHEN ok THEN t1 END AS season, CASE WHEN ok THEN y END AS season_year,
           CASE WHEN ok THEN m END AS mean_temp, CASE WHEN ok AND n = 4 THEN a END AS anomaly,
           CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status
    FROM s
)
"""


# Parsed lines of every download.
PARSE_INDEX_TEXT_SQL = parsed_lines_sql() + """
SELECT source_file, line_no, season, season_year, mean_temp, anomaly, status FROM parsed
"""

# Labelled seasons of the newest download.
BUILD_CLIMATE_INDEX_SQL = parsed_lines_sql(
    "WHERE downloaded_at = (SELECT max(downloaded_at) FROM index_lines)"
) + """
SELECT season, season_year, mean_temp, anomaly,
       CASE WHEN anomaly IS NULL OR isnan(anomaly) THEN 'Neutral'
            WHEN anomaly >= 0.5 THEN 'El Nino' WHEN anomaly <= -0.5 THEN 'La Nina'
            ELSE 'Neutral' END AS phase
FROM parsed WHERE status = 'ok'
"""

# Values that differ from the previous download holding the same season.
INDEX_REVISIONS_SQL = parsed_lines_sql() + """,
ordered AS (
    SELECT season, season_year, source_file, anomaly,
           lag(source_file) OVER w AS prev_file, lag(anomaly) OVER w AS prev_anomaly
    FROM parsed WHERE status = 'ok'
    WINDOW w AS (PARTITION BY season, season_year ORDER BY downloaded_at, source_file)
)
SELECT season, season_year, source_file, prev_anomaly, anomaly FROM ordered
WHERE prev_file IS NOT NULL AND anomaly IS DISTINCT FROM prev_anomaly
"""
