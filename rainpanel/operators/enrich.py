"""Clean current days, derive season keys and join the seasonal index.

Output is the enriched panel: one row per kept (location, day) and matching
index row.  The index is tiny next to the panel, so it is broadcast, but only
after its row count is checked; a larger index takes a shuffled join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.functions import fill_missing, is_missing, phase_of, season_of_month
from rainpanel.operators.versions import latest_versions
from rainpanel.schemas import ENRICHED_COLUMNS

# Largest index, in rows, that is shipped whole to every task.
INDEX_BROADCAST_MAX_ROWS = 200_000


def clean_days(days: DataFrame) -> DataFrame:
    """Drop a day whose maximum or minimum temperature is null or NaN, then set
    null or NaN rain to 0.  Nulls in other columns and duplicates stay."""
    kept = days.where(~is_missing("temp_max") & ~is_missing("temp_min"))
    return kept.withColumn("precip_mm", fill_missing("precip_mm", 0.0))


def add_season_keys(days: DataFrame) -> DataFrame:
    """Add ``obs_month``, ``season_year`` (calendar year, no shift) and ``season``."""
    return days.withColumns({
        "obs_month": F.month("obs_date"),
        "season_year": F.year("obs_date"),
        "season": season_of_month(F.month("obs_date")),
    })


def classify_index(index: DataFrame) -> DataFrame:
    """Label every index row El Nino, La Nina or Neutral from its anomaly alone."""
    return index.withColumn("phase", phase_of("anomaly"))


def join_index(
    days: DataFrame,
    index: DataFrame,
    broadcast_max_rows: int = INDEX_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join days to every index row with equal (season, season_year).

    A repeated index key repeats the day; a day without a match keeps one row
    with null ``phase`` and ``anomaly``.
    """
    lookup = classify_index(index).select("season", "season_year", "phase", "anomaly")
    if lookup.count() <= broadcast_max_rows:
        lookup = F.broadcast(lookup)
    return days.join(lookup, ["season", "season_year"], "left")


def enrich(readings: DataFrame, index: DataFrame) -> DataFrame:
    """Enriched panel from the raw daily log and the parsed index.

    Current version per (location, day) -> drop incomplete temperatures (an
    older version is never used instead) -> zero-fill rain -> season keys ->
    index join.  Column order is ``ENRICHED_COLUMNS``.
    """
    return enrich_current(latest_versions(readings), index)


def enrich_current(days: DataFrame, index: DataFrame) -> DataFrame:
    """Enriched rows from days that are already one current version per key."""
    return join_index(add_season_keys(clean_days(days)), index).select(*ENRICHED_COLUMNS)
