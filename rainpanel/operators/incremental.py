"""Keep the current daily table, the enriched panel and report partials up to
date batch by batch.

All maintained tables are partitioned by ``month_start``.  A batch of landed
readings is merged into the current table; only the months it touched are
re-enriched and their report partials recomputed, each replacing its month
partitions.  Applying a batch is idempotent, so a batch interrupted before it
was recorded can be applied again after a restart.

Report partials hold one row per month and group with exact (decimal) sums,
so folding the partials gives exactly the result of the batch report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import exact, month_start, round2
from rainpanel.operators.enrich import enrich_current
from rainpanel.operators.merge import upsert_latest
from rainpanel.schemas import ENRICHED_COLUMNS
from rainpanel.sources.published import PARTITION, deal_by_month, read_months, replace_months

MonthlyPartial = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PanelTables:
    """Folders of the maintained tables under one root."""

    root: str

    @property
    def current(self) -> str:
        return f"{self.root}/current_readings"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    def partial(self, name: str) -> str:
        return f"{self.root}/partials/{name}"


def apply_readings(batch: DataFrame, tables: PanelTables, index: DataFrame | None = None,
                   partials: dict[str, MonthlyPartial] | None = None) -> list:
    """Merge a batch of raw readings; with an ``index``, re-enrich the touched
    months and refresh each partial for them.  Returns the touched months."""
    spark = batch.sparkSession
    months = upsert_latest(batch, tables.current)
    if not months or index is None:
        return months
    days = read_months(spark, tables.current, months)
    # A few megabytes of stored days can be millions of rows, so files are no measure for tasks that sort.
    days = deal_by_month(days, days.count()).drop(PARTITION)
    enriched = enrich_current(days, index).withColumn(PARTITION, month_start("obs_date"))
    replace_months(spark, enriched, tables.enriched, months, in_place=True)
    if partials:
        fresh = read_months(spark, tables.enriched, months)
        for name, build in partials.items():
            replace_months(spark, build(fresh), tables.partial(name), months, small=True)
    return months


def read_enriched(spark, tables: PanelTables) -> DataFrame:
    """The maintained enriched panel in its usual column order."""
    return read_months(spark, tables.enriched).select(*ENRICHED_COLUMNS)


# ---- partials per month, and how they fold into the final report

def phase_count_partial(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(PARTITION, "phase").agg(F.count(F.lit(1)).alias("n"))


def fold_phase_counts(partial: DataFrame) -> DataFrame:
    return partial.groupBy("phase").agg(F.sum("n").cast("long").alias("n_days"))


def rain_value_partial(enriched: DataFrame) -> DataFrame:
    """Days per rain value: enough to count those above any mean, however it moves."""
    return enriched.groupBy(PARTITION, "location_id", "precip_mm").agg(F.count(F.lit(1)).alias("n"))


def fold_days_above_mean(partial: DataFrame) -> DataFrame:
    """Per location, the days with more rain than its own mean; none of them leaves no row.

    The window runs over the distinct rain values of a location, not over its days.
    """
    values = partial.groupBy("location_id", "precip_mm").agg(F.sum("n").alias("_n"))
    location = Window.partitionBy("location_id")
    total = F.sum(exact("precip_mm") * F.col("_n")).over(location)
    mean = total.cast("decimal(38,13)") / F.sum("_n").over(location)
    above = values.withColumn("_mean", mean).where(exact("precip_mm") > F.col("_mean"))
    return above.groupBy("location_id").agg(F.sum("_n").cast("long").alias("n_days")).orderBy(
        F.desc("n_days"), "location_id")


def annual_total_partial(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(PARTITION, "location_id", F.year("obs_date").alias("obs_year")).agg(
        F.sum(exact("precip_mm")).alias("total"))


def fold_annual_totals(partial: DataFrame) -> DataFrame:
    return partial.groupBy("location_id", "obs_year").agg(
        F.sum("total").cast("double").alias("total_precip"))


def precip_stats_partial(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(PARTITION, "location_id").agg(
        F.sum(exact("precip_mm")).alias("total"), F.count(F.lit(1)).alias("n"),
        F.max("precip_mm").alias("top"))


def fold_precip_stats(partial: DataFrame) -> DataFrame:
    stats = partial.groupBy("location_id").agg(
        F.sum("total").alias("_total"), F.sum("n").cast("long").alias("n_days"),
        F.max("top").alias("_top"))
    mean = F.col("_total").cast("decimal(38,13)") / F.col("n_days")
    return stats.select(
        "location_id", round2(mean).alias("avg_precip"), round2("_top").alias("max_precip"), "n_days",
    ).orderBy(F.desc("avg_precip"), "location_id")
