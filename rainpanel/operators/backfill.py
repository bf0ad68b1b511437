"""Find the days that no reading covers, as periods to request again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import is_missing


def requestable() -> Column:
    """Whether a location has both coordinates, as a request needs them."""
    return ~is_missing("lat") & ~is_missing("lon")


def missing_periods(locations: DataFrame, readings: DataFrame, start: str, end: str) -> DataFrame:
    """The columns of ``locations`` with start_date, end_date and n_days of every longest run of
    days of ``[start, end]`` without a reading; locations without coordinates have none.

    A day just before and one just after the period count as covered, so a location without any
    reading has one run.  The readings are reduced to distinct days before they are compared, and
    a location has at most one for each day of the period.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    day = dt.timedelta(days=1)
    asked = locations.where(requestable())
    edges = asked.select("location_id", F.explode(F.array(F.lit(first - day), F.lit(last + day))).alias("obs_date"))
    covered = readings.where(F.col("obs_date").between(F.lit(first), F.lit(last))).select("location_id", "obs_date").distinct()
    before = F.lag("obs_date").over(Window.partitionBy("location_id").orderBy("obs_date"))
    runs = covered.union(edges).withColumn("_before", before).select(
        "location_id", F.date_add("_before", 1).alias("start_date"), F.date_sub("obs_date", 1).alias("end_date"),
        (F.date_diff("obs_date", "_before") - 1).alias("n_days")).where("n_days > 0")
    return asked.join(runs, "location_id")
