"""Monthly rain per location, and how it follows the ocean index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import EL_NINO_AT_OR_ABOVE, exact, exact_mean, is_missing, month_start
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.labels import month_of_season
from rainpanel.operators.versions import latest_versions

#: Below this variance a series counts as constant.
LEAST_VARIANCE = 1e-12
#: Smaller differences count as none.
SAME = 1e-9


def monthly_rain(readings: DataFrame) -> DataFrame:
    """location_id, month_start and ``rain``, the mean of the month's current clean days."""
    return monthly_rain_of(clean_days(latest_versions(readings)))


def monthly_rain_of(days: DataFrame) -> DataFrame:
    """The same from days that are already current and clean."""
    return days.groupBy("location_id", month_start("obs_date").alias("month_start")).agg(
        exact_mean("precip_mm").cast("double").alias("rain"))


def monthly_index(index: DataFrame) -> DataFrame:
    """month_start and ``index``, the mean anomaly of the season centred on that month.  At most
    one row for each month of the calendar; months without a real anomaly have none."""
    real = index.where(~is_missing("anomaly")).withColumn("month_start", month_of_season())
    return real.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(F.avg("anomaly").alias("index"))


def with_departure(monthly: DataFrame) -> DataFrame:
    """Add ``departure``: rain minus the location's mean for that calendar month; null when only
    one year has it.  A window holds one location's rows of one calendar month."""
    same_month = Window.partitionBy("location_id", F.month("month_start"))
    return monthly.withColumn("departure", F.when(
        F.count(F.lit(1)).over(same_month) > 1, F.col("rain") - F.avg("rain").over(same_month)))


def lag_correlation(readings: DataFrame, index: DataFrame, most_lag: int = 6) -> DataFrame:
    """Per location and lag of 0 to ``most_lag`` months: months with both a departure from normal
    rain and an index that much earlier, and the correlation of the two (null below three months
    or for constant series)."""
    lags = with_departure(monthly_rain(readings)).withColumn(
        "lag_months", F.explode(F.sequence(F.lit(0), F.lit(most_lag))))
    known = monthly_index(index).withColumnRenamed("month_start", "index_month")
    earlier = F.add_months("month_start", -F.col("lag_months"))
    both = lags.join(F.broadcast(known), earlier == F.col("index_month"), "left")
    rain, ocean = F.when(F.col("index").isNotNull(), F.col("departure")), F.when(F.col("departure").isNotNull(), F.col("index"))
    found = both.groupBy("location_id", "lag_months").agg(
        F.count(rain).alias("n_months"), F.var_pop(rain).alias("_rain"), F.var_pop(ocean).alias("_ocean"),
        F.covar_pop(rain, ocean).alias("_both"))
    steady = F.least("_rain", "_ocean") < LEAST_VARIANCE
    return found.select("location_id", "lag_months", "n_months",
                        F.when((F.col("n_months") >= 3) & ~steady,
                               F.col("_both") / F.sqrt(F.col("_rain") * F.col("_ocean"))).alias("correlation"))


def nino_effect(readings: DataFrame, index: DataFrame, most_shift: int = 60) -> DataFrame:
    """How much more it rains under El Nino at each location, and how often the index of other
    years would show as much.

    ``effect`` is the mean rain of days whose month has an index of 0.5 or more, minus that of the
    others.  It is taken again with the index of 1 to ``most_shift`` years earlier: ``n_shifts`` of
    these exist and ``n_as_large`` are no smaller, which gives ``p_value``.  All of it follows from
    one sum per location and month.
    """
    days = clean_days(latest_versions(readings))
    months = days.groupBy("location_id", month_start("obs_date").alias("month_start")).agg(
        F.sum(exact("precip_mm")).alias("rain"), F.count(F.lit(1)).alias("n"))
    warm = monthly_index(index).select(
        F.explode(F.sequence(F.lit(0), F.lit(most_shift))).alias("shift"), F.col("month_start").alias("_month"),
        (F.col("index") >= EL_NINO_AT_OR_ABOVE - SAME).alias("warm"))
    warm = warm.select("shift", "warm", F.add_months("_month", 12 * F.col("shift")).alias("month_start"))
    mean = lambda which: F.sum(F.when(which, F.col("rain"))).cast("double") / F.sum(F.when(which, F.col("n")))
    effects = months.join(F.broadcast(warm), "month_start").groupBy("location_id", "shift").agg(
        (mean(F.col("warm")) - mean(~F.col("warm"))).alias("effect")).where(F.col("effect").isNotNull())
    real = F.max(F.when(F.col("shift") == 0, F.col("effect"))).over(Window.partitionBy("location_id"))
    tested = effects.withColumn("_real", real).where(F.col("_real").isNotNull()).groupBy(
        "location_id", F.col("_real").alias("effect")).agg(
        F.count_if(F.col("shift") > 0).cast("int").alias("n_shifts"),
        F.count_if((F.col("shift") > 0) & (F.col("effect") >= F.col("_real") - SAME)).cast("int").alias("n_as_large"))
    return tested.withColumn("p_value", (1 + F.col("n_as_large")) / (1 + F.col("n_shifts")))
