"""Ordered reports: top rows, report positions and per-year ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import exact_mean, round2
from rainpanel.operators.ordering import top_rows, with_position


def wettest_days(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wettest rows of the panel with their phase.  Ties go to the
    earlier date, then the smaller location, then the smaller anomaly (nulls first)."""
    order = [F.desc("precip_mm"), F.asc("obs_date"), F.asc("location_id"),
             F.asc_nulls_first("anomaly")]
    top = top_rows(enriched.select("obs_date", "location_id", "precip_mm", "phase", "anomaly"),
                   order, k)
    return top.select("pos", "obs_date", "location_id", "precip_mm", "phase").orderBy("pos")


def preview_rows(enriched: DataFrame, k: int = 10) -> DataFrame:
    """A repeatable preview: the first ``k`` rows by location, date and anomaly."""
    order = [F.asc("location_id"), F.asc("obs_date"), F.asc_nulls_first("anomaly")]
    top = top_rows(
        enriched.select("obs_date", "location_id", "precip_mm", "temp_max", "phase", "anomaly"),
        order, k,
    )
    return top.select("pos", "obs_date", "location_id", "precip_mm", "temp_max", "phase",
                      "anomaly").orderBy("pos")


def ranked_location_report(enriched: DataFrame) -> DataFrame:
    """Per-location mean and maximum rain (rounded) and day count, numbered by
    rounded mean descending, then maximum descending, then location."""
    stats = enriched.groupBy("location_id").agg(
        round2(exact_mean("precip_mm")).alias("avg_precip"),
        round2(F.max("precip_mm")).alias("max_precip"),
        F.count(F.lit(1)).alias("n_days"),
    )
    order = [F.desc("avg_precip"), F.desc("max_precip"), F.asc("location_id")]
    ranked = with_position(stats, order)
    return ranked.select("pos", "location_id", "avg_precip", "max_precip", "n_days").orderBy("pos")


def top_days_per_year(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Rows ranked within ``k`` (rank with gaps) by rain in each location and year.

    Window partitions are one location-year, at most a year of days; the
    rank filter plans as a per-group limit before the window.
    """
    w = Window.partitionBy("location_id", "obs_year").orderBy(F.desc("precip_mm"))
    ranked = enriched.select(
        "obs_date", "location_id", "precip_mm", F.year("obs_date").alias("obs_year")
    ).withColumn("precip_rank", F.rank().over(w))
    return ranked.where(F.col("precip_rank") <= k).orderBy(
        "location_id", "obs_year", "precip_rank", "obs_date"
    )
