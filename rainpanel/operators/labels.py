"""Keep phase labels of stored days in step with the index downloads.

A label belongs to a whole month, and the panel is stored by month.  So a download is compared
with the labels in force, one per month, and only months whose label it changes are rewritten:
usually the last few, whose values were revised or had not been published before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.functions import SEASON_LABELS, month_start, phase_of
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.versions import latest_versions
from rainpanel.sources.index_text import parse_index_lines
from rainpanel.sources.published import PARTITION, months_in, published, read_months, replace_months

LABELS = ["phase", "anomaly", "changed_by"]


def month_of_season(season: str = "season", year: str = "season_year") -> Column:
    """First day of the month on which a season is centred; null for an unknown season or year."""
    month = F.array_position(F.array(*[F.lit(s) for s in SEASON_LABELS]), F.col(season)).cast("int")
    return F.when((month > 0) & F.col(year).between(1, 9999), F.make_date(F.col(year), month, F.lit(1)))


def month_labels(lines: DataFrame) -> DataFrame:
    """month_start, phase and anomaly by the lines of one download; of repeated seasons the last
    line counts."""
    ok = parse_index_lines(lines).where(F.col("status") == "ok").withColumn(PARTITION, month_of_season())
    last = ok.where(F.col(PARTITION).isNotNull()).groupBy(PARTITION).agg(F.max_by("anomaly", "line_no").alias("anomaly"))
    return last.select(PARTITION, phase_of("anomaly").alias("phase"), "anomaly")


def store_days(readings: DataFrame, path: str) -> None:
    """Store the current clean days at ``path``, not labelled yet, replacing what was there."""
    unknown = {"phase": F.lit(None).cast("string"), "anomaly": F.lit(None).cast("double"),
               "changed_by": F.lit(None).cast("string")}
    days = clean_days(latest_versions(readings)).withColumn(PARTITION, month_start("obs_date")).withColumns(unknown)
    spark = readings.sparkSession
    replace_months(spark, days, path, list(months_in(spark, path)), facts={"labels": {}})


def apply_download(spark: SparkSession, path: str, source_file: str, lines: DataFrame) -> list[dt.date]:
    """Give the days stored at ``path`` the labels of one download; returns the months changed.

    A month that the download lacks loses its label.  Applying a download again changes nothing.
    """
    stored = sorted(months_in(spark, path))
    if not stored:
        return []
    span = month_labels(lines).where(F.col(PARTITION).between(stored[0], stored[-1]))
    fresh = {row[PARTITION].isoformat(): [row["phase"], row["anomaly"]] for row in span.collect()}  # one per month
    known = published(spark, path)["facts"]["labels"]
    changed = [month for month in stored if fresh.get(month.isoformat()) != known.get(month.isoformat())]
    if not changed:
        return []
    labels = spark.createDataFrame(
        [(month, *fresh.get(month.isoformat(), (None, None)), source_file) for month in changed],
        f"{PARTITION} date, phase string, anomaly double, changed_by string")
    days = read_months(spark, path, changed)
    relabelled = days.drop(*LABELS).join(F.broadcast(labels), PARTITION).select(*days.columns)
    replace_months(spark, relabelled, path, facts={"labels": fresh})
    return changed


def downloads_in_order(lines: DataFrame) -> list[str]:
    """Names of the downloads by the time they were made: a few each year."""
    made = lines.groupBy("source_file").agg(F.max("downloaded_at").alias("at"))
    return [row["source_file"] for row in made.orderBy("at", "source_file").collect()]


def coverage_gaps(readings: DataFrame, lines: DataFrame, index: DataFrame) -> DataFrame:
    """source, season, season_year and n_days of every month of the weather span that a source of
    labels lacks.  Sources are the downloads in ``lines`` and ``index``, the table climate_index."""
    days = clean_days(latest_versions(readings))
    per_month = days.groupBy(month_start("obs_date").alias(PARTITION)).agg(F.count(F.lit(1)).alias("n_days"))
    per_month = per_month.where(F.col(PARTITION).isNotNull())
    span = per_month.agg(F.sequence(F.min(PARTITION), F.max(PARTITION), F.expr("interval 1 month")).alias("m"))
    months = span.select(F.explode("m").alias(PARTITION)).join(per_month, PARTITION, "left")
    calendar = months.agg(F.collect_list(F.struct(PARTITION, F.coalesce("n_days", F.lit(0)).alias("n_days")))).scalar()

    parsed = parse_index_lines(lines).where(F.col("status") == "ok")
    table = F.lit("climate_index").alias("source")
    held = parsed.select(F.col("source_file").alias("source"), month_of_season().alias(PARTITION)).union(
        index.select(table, month_of_season().alias(PARTITION))).distinct()
    sources = lines.select(F.col("source_file").alias("source")).union(
        lines.sparkSession.range(1).select(table)).distinct()
    lacking = sources.select("source", F.inline(calendar)).join(held, ["source", PARTITION], "left_anti")
    return lacking.select(
        "source", F.element_at(F.array(*[F.lit(s) for s in SEASON_LABELS]), F.month(PARTITION)).alias("season"),
        F.year(PARTITION).alias("season_year"), "n_days")
