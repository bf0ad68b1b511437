"""Build the labelled seasonal index from raw downloads and track revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.operators.enrich import classify_index
from rainpanel.sources.index_text import parse_index_lines


def newest_download(lines: DataFrame) -> DataFrame:
    """Lines of the download with the latest ``downloaded_at``."""
    newest = lines.agg(F.max("downloaded_at")).scalar()
    return lines.where(F.col("downloaded_at") == newest)


def labelled_index(lines: DataFrame) -> DataFrame:
    """Season rows of the newest download, each labelled by its own anomaly;
    malformed lines are left out, not an error."""
    parsed = parse_index_lines(newest_download(lines)).where(F.col("status") == "ok")
    return classify_index(parsed.select("season", "season_year", "mean_temp", "anomaly"))


def index_revisions(lines: DataFrame) -> DataFrame:
    """Index values that a later download changed.

    For every (season, year) the downloads holding it are ordered by download
    time; each is compared with the one before.  A null against a number is a
    change, two nulls are not.  The window partitions are one season-year, a
    handful of rows each.
    """
    parsed = parse_index_lines(lines).where(F.col("status") == "ok")
    w = Window.partitionBy("season", "season_year").orderBy("downloaded_at", "source_file")
    with_prev = parsed.select(
        "season", "season_year", "source_file", "anomaly",
        F.lag("source_file").over(w).alias("_prev_file"),
        F.lag("anomaly").over(w).alias("prev_anomaly"),
    )
    changed = with_prev.where(
        F.col("_prev_file").isNotNull() & ~F.col("anomaly").eqNullSafe(F.col("prev_anomaly"))
    )
    return changed.select("season", "season_year", "source_file", "prev_anomaly", "anomaly")
