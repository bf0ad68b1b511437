"""Where locations lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.functions import is_missing


def positions(days: DataFrame) -> DataFrame:
    """location_id, latitude and longitude of each location's latest day; locations whose latest
    day lacks a coordinate have no row."""
    latest = days.groupBy("location_id").agg(F.max_by(F.struct("latitude", "longitude"), "obs_date").alias("_at"))
    return latest.select("location_id", "_at.*").where(~is_missing("latitude") & ~is_missing("longitude"))
