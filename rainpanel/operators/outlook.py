"""Outlook from past years in which the ocean index ran as it does now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.operators.monthly import SAME, monthly_index, monthly_rain

#: Months of the index that are compared, and months ahead that the outlook covers.
COMPARED, AHEAD = 12, 6
#: Past years that make the outlook.
ANALOGS = 3


def past_years(index: DataFrame) -> DataFrame:
    """``latest`` (the last month with an index), ``years_back`` and ``place``: 1 for the past year
    whose index was closest to that of the last twelve months, and so on.

    Distances that differ by rounding alone are ties, which the later year wins.  There is one row
    for each year of the calendar at most, so one task can order them.
    """
    known = monthly_index(index)
    dated = known.crossJoin(F.broadcast(known.agg(F.max("month_start").alias("latest"))))
    recent = dated.where(F.col("month_start") > F.add_months("latest", -COMPARED))
    past = known.select(F.col("month_start").alias("_month"), F.col("index").alias("_index"))
    apart = F.months_between("month_start", "_month").cast("int")
    pairs = recent.join(past, (F.month("month_start") == F.month("_month")) & (F.col("_month") < F.col("month_start")))
    distances = pairs.groupBy("latest", (apart / 12).cast("int").alias("years_back")).agg(
        F.sqrt(F.avg(F.pow(F.col("index") - F.col("_index"), 2))).alias("distance"))
    by_distance = Window.partitionBy("latest").orderBy("distance", "years_back")
    further = F.coalesce(F.col("distance") - F.lag("distance").over(by_distance) > SAME, F.lit(False)).cast("int")
    steps = distances.withColumn("_further", further).withColumn("_step", F.sum("_further").over(by_distance))
    place = F.row_number().over(Window.partitionBy("latest").orderBy("_step", "years_back"))
    return steps.select("latest", "years_back", place.alias("place"))


def rain_outlook(readings: DataFrame, index: DataFrame) -> DataFrame:
    """For each location and month ahead: the mean rain after the three past years most like the
    present one (``analog_years``, closest first) and after all past years.

    Only rain of months up to the last one with an index counts.
    """
    ahead = past_years(index).withColumn("lead_months", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))))
    months = ahead.select(
        "place", "lead_months", F.add_months("latest", F.col("lead_months")).alias("_ahead"),
        F.add_months("latest", F.col("lead_months") - 12 * F.col("years_back")).alias("month_start"))
    after = monthly_rain(readings).join(F.broadcast(months), "month_start")
    years = F.sort_array(F.collect_list(F.struct("place", F.year("month_start").alias("year"), "rain")))
    found = after.groupBy("location_id", "lead_months", F.col("_ahead").alias("month_start")).agg(
        F.slice(years, 1, ANALOGS).alias("_closest"), F.avg("rain").alias("normal_precip"))
    total = F.aggregate("_closest.rain", F.lit(0.0), lambda a, b: a + b)
    return found.select("location_id", "lead_months", "month_start", F.col("_closest.year").alias("analog_years"),
                        (total / F.size("_closest")).alias("expected_precip"), "normal_precip")
