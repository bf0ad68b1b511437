"""Time-ordered window operators over each location's series.

After the current-version step a location has at most one panel row per day
(times the rare repeated index key), so a window partition is bounded by the
length of the observed period, not by the size of the raw log: the hot
location's many versions are already collapsed.  Year-scoped windows use
(location, year) partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import exact, exact_mean, round2



def _series() -> Window:
    """A location's rows by date, then anomaly with nulls first."""
    return Window.partitionBy("location_id").orderBy(F.asc("obs_date"), F.asc_nulls_first("anomaly"))


def moving_average(enriched: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing mean of rain over this row and the ``rows - 1`` before it
    (rows, not days: it spans gaps; the first rows average fewer)."""
    frame = _series().rowsBetween(-(rows - 1), Window.currentRow)
    return enriched.select(
        "obs_date", "location_id", "precip_mm",
        round2(exact_mean("precip_mm").over(frame)).alias("moving_avg"),
    )


def year_to_date_precip(enriched: DataFrame) -> DataFrame:
    """Running rain total per location, restarting each calendar year.

    The frame is a range on the date, so rows sharing a date share one total.
    """
    w = (
        Window.partitionBy("location_id", F.year("obs_date"))
        .orderBy("obs_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return enriched.select(
        "obs_date", "location_id", "precip_mm",
        round2(F.sum(exact("precip_mm")).over(w)).alias("ytd_precip"),
    )


def phase_transitions(enriched: DataFrame) -> DataFrame:
    """Rows whose phase differs from the previous known phase of the location.

    Unknown phases are removed first, so a change across a gap counts; the
    first row of a location has no previous phase and is never reported.
    """
    known = enriched.where(F.col("phase").isNotNull())
    with_prev = known.select(
        "obs_date", "location_id", F.lag("phase").over(_series()).alias("prev_phase"),
        F.col("phase").alias("new_phase"),
    )
    return with_prev.where(F.col("new_phase") != F.col("prev_phase"))


def phase_episodes(enriched: DataFrame) -> DataFrame:
    """Start and age of the current run of one phase, for every known-phase row.

    A run starts where the phase differs from the row before; the run's first
    date is the latest start date seen so far, found in the same window pass.
    """
    known = enriched.where(F.col("phase").isNotNull()).select(
        "obs_date", "location_id", "phase", "anomaly"
    )
    prev = F.lag("phase").over(_series())
    starts = known.withColumn("_starts", prev.isNull() | (prev != F.col("phase")))
    so_far = _series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = F.last(F.when(F.col("_starts"), F.col("obs_date")), ignorenulls=True).over(so_far)
    return starts.select(
        "obs_date", "location_id", "phase", begun.alias("episode_start"),
    ).withColumn("days_in_phase", F.datediff("obs_date", "episode_start"))


def phase_episode_summary(enriched: DataFrame) -> DataFrame:
    """Per location and phase: number of episodes (maximal runs of one known
    phase), and their mean and longest length in days (first to last day, +1)."""
    days = phase_episodes(enriched)
    runs = days.groupBy("location_id", "phase", "episode_start").agg(
        (F.max("days_in_phase") + 1).alias("_length"))
    return runs.groupBy("location_id", "phase").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        round2(F.avg("_length")).alias("avg_days"),
        F.max("_length").cast("int").alias("max_days"),
    )


def dry_spells(enriched: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """Longest run of consecutive calendar days with rain below ``wet_mm`` per
    location and year, with its first day.  A missing day breaks a run, and a
    run is counted in the year it starts.

    Gaps and islands: consecutive dry days share ``obs_date - row number``.
    Repeated rows of one day (a repeated index key) count once.
    """
    dry = enriched.where(F.col("precip_mm") < wet_mm).select("location_id", "obs_date").distinct()
    w = Window.partitionBy("location_id").orderBy("obs_date")
    islands = dry.withColumn("_island", F.date_sub("obs_date", F.row_number().over(w)))
    runs = islands.groupBy("location_id", "_island").agg(
        F.min("obs_date").alias("spell_start"), F.count(F.lit(1)).alias("spell_days"))
    per_year = runs.withColumn("obs_year", F.year("spell_start"))
    best = Window.partitionBy("location_id", "obs_year").orderBy(
        F.desc("spell_days"), F.asc("spell_start"))
    top = per_year.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return top.select("location_id", "obs_year", "spell_start", F.col("spell_days").cast("int"))
