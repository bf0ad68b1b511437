"""Data-quality reports over the raw append log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainpanel.functions import file_name_for_city, month_start, season_of_month
from rainpanel.operators.versions import latest_versions
from rainpanel.session import tasks_for


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, null and non-null count per column and the total row count.

    One aggregate pass counts every column at once; a NaN counts as null in
    floating-point columns.  An empty table gives zeros.
    """
    counters = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counters.append(F.count_if(missing).alias(f"_null{i}"))
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), *counters)
    entries = F.array(*[
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_null{i}").alias("n_null"),
        )
        for i, field in enumerate(df.schema.fields)
    ])
    rows = stats.select("n_rows", F.inline(entries))
    return rows.select(
        "column_name", "data_type", "n_null",
        (F.col("n_rows") - F.col("n_null")).alias("n_non_null"), "n_rows",
    )


def revision_counts(log: DataFrame) -> DataFrame:
    """Per location: distinct days, distinct versions, revised days, exact repeats.

    Rows are dealt by location and day, to more tasks the more there are: a location landed
    millions of times is spread over many of them, and no task groups more as the log grows.
    Versions, then days, are counted where they are; only counts per location move again.
    """
    narrow = log.select("location_id", "obs_date", "ingested_at")
    dealt = narrow.repartition(tasks_for(log.count()), "location_id", "obs_date")
    versions = dealt.groupBy("location_id", "obs_date", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    days = versions.groupBy("location_id", "obs_date").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_rows").alias("_rows")
    )
    return days.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_versions").alias("n_versions"),
        F.count_if(F.col("_versions") >= 2).alias("n_revised_days"),
        (F.sum("_rows") - F.sum("_versions")).alias("n_repeat_rows"),
    )


def approx_days_per_location(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct days (HyperLogLog++ sketch, mergeable across tasks)
    and the exact row count per location."""
    return log.groupBy("location_id").agg(
        F.approx_count_distinct("obs_date", rsd).alias("approx_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def season_keys(log: DataFrame) -> DataFrame:
    """Calendar keys and text forms of every current (uncleaned) day."""
    days = latest_versions(log)
    return days.select(
        "location_id", "obs_date",
        F.year("obs_date").alias("obs_year"),
        F.month("obs_date").alias("obs_month"),
        month_start("obs_date").alias("month_start"),
        season_of_month(F.month("obs_date")).alias("season"),
        F.date_format("obs_date", "yyyy-MM-dd").alias("date_text"),
        file_name_for_city("city").alias("file_name"),
        F.abs(F.col("temp_max") - F.col("temp_min")).alias("abs_temp_gap"),
    )


MEASURES = ("precip_mm", "temp_max", "temp_min")


def compare_days(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """All days of either side: location_id, obs_date, both sides' measures (``staged_...`` and
    ``raw_...``), and whether each side has the day.  Both have one row per location and day."""
    side = lambda days, name: days.select(
        "location_id", "obs_date", *[F.col(m).alias(f"{name}_{m}") for m in MEASURES], F.lit(True).alias(f"in_{name}"))
    joined = side(staged, "staged").join(side(raw, "raw"), ["location_id", "obs_date"], "full")
    return joined.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("in_staged", "in_raw")})


def differs(measure: str) -> Column:
    """Whether the two sides of a matched day disagree on ``measure``."""
    return F.col("in_staged") & F.col("in_raw") & (F.col(f"staged_{measure}") != F.col(f"raw_{measure}"))


def reconciliation(compared: DataFrame) -> DataFrame:
    """Matched, differing and unmatched days per location."""
    return compared.groupBy("location_id").agg(
        F.count_if(F.col("in_staged") & F.col("in_raw")).alias("n_matched"),
        *[F.count_if(differs(m)).alias(f"n_{m.removesuffix('_mm')}_differs") for m in MEASURES],
        F.count_if(~F.col("in_raw")).alias("n_staged_only"), F.count_if(~F.col("in_staged")).alias("n_raw_only"))
