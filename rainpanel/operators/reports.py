"""Rainfall reports over the enriched panel.

Every report is a grouped aggregate with a map-side partial step, so the
shuffle carries one partial row per group and map task, not the panel rows.
Means shown to readers are rounded to 2 decimals; comparisons use the
unrounded values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import PHASE_EL_NINO, PHASE_LA_NINA, PHASE_NEUTRAL, exact, exact_mean, exact_sum, round2
from rainpanel.session import cut_lineage

DateLike = dt.date | str

# Scale of a mean of decimal rain values, as Spark's decimal average gives it.
MEAN_DECIMAL = "decimal(38,13)"


def _date(d: DateLike) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def in_period(start: DateLike, end: DateLike, col: str = "obs_date"):
    """``start <= col <= end`` with date literals, so Parquet can skip row groups."""
    return F.col(col).between(F.lit(_date(start)), F.lit(_date(end)))


def coverage(enriched: DataFrame) -> DataFrame:
    """Row count and first and last date; one row even for an empty panel."""
    return enriched.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def location_precip_stats(enriched: DataFrame) -> DataFrame:
    """Mean and maximum rain and row count per location, wettest mean first."""
    stats = enriched.groupBy("location_id").agg(
        round2(exact_mean("precip_mm")).alias("avg_precip"),
        round2(F.max("precip_mm")).alias("max_precip"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return stats.orderBy(F.desc("avg_precip"), "location_id")


def location_phase_stats(enriched: DataFrame) -> DataFrame:
    """Days and mean rain per location and known phase."""
    stats = enriched.where(F.col("phase").isNotNull()).groupBy("location_id", "phase").agg(
        F.count(F.lit(1)).alias("n_days"),
        round2(exact_mean("precip_mm")).alias("avg_precip"),
    )
    return stats.orderBy("location_id", "phase")


def location_period_mean(enriched: DataFrame, start: DateLike = "2017-01-01",
                         end: DateLike = "2017-04-30") -> DataFrame:
    """Mean rain per location inside a period (both ends included), wettest first."""
    stats = enriched.where(in_period(start, end)).groupBy("location_id").agg(
        round2(exact_mean("precip_mm")).alias("avg_precip")
    )
    return stats.orderBy(F.desc("avg_precip"), "location_id")


def annual_totals(enriched: DataFrame) -> DataFrame:
    """Unrounded rain total per location and calendar year, partial years included."""
    return enriched.groupBy("location_id", F.year("obs_date").alias("obs_year")).agg(
        exact_sum("precip_mm").alias("total_precip")
    )


def wettest_year(enriched: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Each location's year(s) of greatest total rain; totals within ``rel_tol``
    (relative) of the greatest tie.  The window runs over one row per year of a
    location, so its partitions stay small whatever the panel size."""
    totals = annual_totals(enriched)
    best = F.max("total_precip").over(Window.partitionBy("location_id"))
    tied = totals.withColumn("_best", best).where(
        F.col("total_precip") >= F.col("_best") - F.abs(F.col("_best")) * rel_tol
    )
    return tied.select("location_id", "obs_year", "total_precip").orderBy("location_id", "obs_year")


def nino_above_global_mean(enriched: DataFrame) -> DataFrame:
    """Locations whose mean rain on El Nino days exceeds the mean of all rows
    (null phases included); compared unrounded, reported rounded, wettest first.

    One pass builds per-location sums and counts for El Nino days and for all
    days; that small table (one row per location) is checkpointed, and the
    panel-wide mean is folded from it instead of scanning the panel again.
    """
    nino = F.col("phase") == PHASE_EL_NINO
    per = enriched.groupBy("location_id").agg(
        F.sum(F.when(nino, exact("precip_mm"))).alias("_nino_sum"),
        F.count_if(nino).alias("_nino_n"),
        F.sum(exact("precip_mm")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    per = cut_lineage(per)
    overall = per.agg((F.sum("_sum").cast(MEAN_DECIMAL) / F.sum("_n")).alias("_g")).scalar()
    mean = F.col("_nino_sum").cast(MEAN_DECIMAL) / F.col("_nino_n")
    above = per.where(F.col("_nino_n") > 0).withColumn("_mean", mean).where(F.col("_mean") > overall)
    return above.select("location_id", round2("_mean").alias("avg_precip")).orderBy(
        F.desc("avg_precip"), "location_id"
    )


def days_above_location_mean(enriched: DataFrame) -> DataFrame:
    """Rows per location with rain strictly above that location's own mean.

    The mean is a window aggregate over the location, so the panel is shuffled
    once by location and the count reuses that partitioning.  Mean and
    comparison use decimals, so a location with constant rain has no day above
    its mean (a float mean can land just under the constant).  A location with
    no such row is absent.
    """
    mean = exact_mean("precip_mm").over(Window.partitionBy("location_id"))
    above = enriched.select("location_id", "precip_mm").withColumn("_mean", mean).where(
        exact("precip_mm") > F.col("_mean")
    )
    counts = above.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_days"))
    return counts.orderBy(F.desc("n_days"), "location_id")


def nino_vs_rest(enriched: DataFrame) -> DataFrame:
    """Mean rain and days on El Nino against other known-phase days, per location."""
    group = F.when(F.col("phase") == PHASE_EL_NINO, "Nino").otherwise("No Nino")
    stats = (
        enriched.where(F.col("phase").isNotNull())
        .groupBy("location_id", group.alias("phase_group"))
        .agg(round2(exact_mean("precip_mm")).alias("avg_precip"), F.count(F.lit(1)).alias("n_days"))
    )
    return stats.orderBy("location_id", "phase_group")


def phase_counts(enriched: DataFrame) -> DataFrame:
    """Rows per phase; rows without an index match form their own null group."""
    return enriched.groupBy("phase").agg(F.count(F.lit(1)).alias("n_days"))


def location_mean(enriched: DataFrame, location_id: int = 1000000000000) -> DataFrame:
    """Mean rain of one location; no row when it has no rows."""
    one = enriched.where(F.col("location_id") == F.lit(location_id).cast("long"))
    return one.groupBy("location_id").agg(round2(exact_mean("precip_mm")).alias("avg_precip"))


def period_mean(enriched: DataFrame, start: DateLike = "2023-01-01",
                end: DateLike = "2023-03-31") -> DataFrame:
    """Unrounded mean rain over all rows in a period; one null row if none."""
    mean = exact_mean("precip_mm").cast("double")
    return enriched.where(in_period(start, end)).agg(mean.alias("avg_precip"))


def monthly_phase_climatology(enriched: DataFrame) -> DataFrame:
    """Days and mean rain per location, calendar month and known phase."""
    return (
        enriched.where(F.col("phase").isNotNull())
        .groupBy("location_id", "obs_month", "phase")
        .agg(F.count(F.lit(1)).alias("n_days"), round2(exact_mean("precip_mm")).alias("avg_precip"))
    )


def period_vs_normal(enriched: DataFrame, start: DateLike = "2017-01-01",
                     end: DateLike = "2017-04-30") -> DataFrame:
    """Mean rain in a period against the location's overall mean, in one pass."""
    inside = in_period(start, end)
    stats = enriched.groupBy("location_id").agg(
        exact_mean(F.when(inside, F.col("precip_mm"))).alias("_period"),
        exact_mean("precip_mm").alias("_overall"),
        F.count_if(inside).alias("_n_period"),
    )
    kept = stats.where(F.col("_n_period") > 0)
    ratio = F.when(
        F.col("_overall") != 0, F.col("_period").cast("double") / F.col("_overall").cast("double")
    )
    return kept.select(
        "location_id",
        round2("_period").alias("period_avg"),
        round2("_overall").alias("overall_avg"),
        ratio.alias("ratio"),
    )


def phase_rain_share(enriched: DataFrame) -> DataFrame:
    """Each phase's share of a location's total rain (null phase included).

    The location total is a window over the per-(location, phase) totals, at
    most four rows per location.
    """
    totals = enriched.groupBy("location_id", "phase").agg(F.sum(exact("precip_mm")).alias("_total"))
    whole = F.sum("_total").over(Window.partitionBy("location_id"))
    with_whole = totals.withColumn("_whole", whole)
    share = F.when(F.col("_whole") != 0,
                   F.col("_total").cast("double") / F.col("_whole").cast("double"))
    return with_whole.select(
        "location_id", "phase", F.col("_total").cast("double").alias("total_precip"),
        share.alias("share"),
    )


def approx_precip_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rain per location.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    cost does not grow with a location's size; rank error is at most
    ``n / accuracy`` and values are always taken from the data.
    """
    q = F.percentile_approx("precip_mm", [0.5, 0.9, 0.99], accuracy)
    stats = enriched.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_days"), q.alias("_q")
    )
    return stats.select(
        "location_id", "n_days",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def phase_rain_anomaly(enriched: DataFrame) -> DataFrame:
    """Per location, calendar month and known phase: mean rain under that phase
    minus the location's mean rain in that month over all known-phase days, so
    the seasonal cycle does not masquerade as a phase signal."""
    known = enriched.where(F.col("phase").isNotNull())
    cells = known.groupBy("location_id", "obs_month", "phase").agg(
        F.sum(exact("precip_mm")).alias("_sum"), F.count(F.lit(1)).alias("n_days"))
    month = Window.partitionBy("location_id", "obs_month")
    with_month = cells.withColumn("_msum", F.sum("_sum").over(month)).withColumn(
        "_mn", F.sum("n_days").over(month))
    phase_mean = F.col("_sum") / F.col("n_days")
    month_mean = F.col("_msum") / F.col("_mn")
    return with_month.select(
        "location_id", "obs_month", "phase", "n_days",
        round2(phase_mean).alias("avg_precip"),
        round2(phase_mean - month_mean).alias("anomaly_vs_month"),
    )


def location_summary(panel: DataFrame, start: DateLike = "2017-01-01", end: DateLike = "2017-04-30") -> DataFrame:
    """One row per location that answers the standard questions: days and their span, mean and
    maximum rain, days and mean rain under each phase, and mean rain in the event of
    ``[start, end]``.  All of it is one aggregate with a partial step before the shuffle."""
    mean = lambda which: round2(exact_mean(F.when(which, F.col("precip_mm"))))
    phases = {"nino": PHASE_EL_NINO, "nina": PHASE_LA_NINA, "neutral": PHASE_NEUTRAL}
    under = []
    for name, phase in phases.items():
        under += [F.count_if(F.col("phase") == phase).alias(f"{name}_days"), mean(F.col("phase") == phase).alias(f"{name}_avg")]
    return panel.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        round2(exact_mean("precip_mm")).alias("avg_precip"), round2(F.max("precip_mm")).alias("max_precip"),
        *under, mean(in_period(start, end)).alias("event_avg"))
