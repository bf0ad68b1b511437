"""Test the rainfall regression on years that it has not seen.

Least squares need only sums of products.  These are taken once, per location and year; a year is
then left out by subtracting its sums from the location's totals, and not by another pass over
the rows.  As in the model itself, every location has its own level, so the sums are taken
relative to the location's means over the years that stay.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.operators.model import LABEL, NUMERIC_FEATURES
from rainpanel.session import cut_lineage


def _weights(years: DataFrame, names: list[str]) -> dict[int, list[float]]:
    """The weights of each left-out year, from one row of summed products a year."""
    found = {}
    for row in years.collect():  # a row for each calendar year
        products = np.zeros((len(names), len(names)))
        for i, j in combinations_with_replacement(range(len(names)), 2):
            products[i, j] = products[j, i] = row[f"p_{i}_{j}"] or 0.0
        scale = np.sqrt(np.diag(products)) + (np.diag(products) <= 0)
        products /= np.outer(scale, scale)
        solved = np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-12)[0]
        found[row["obs_year"]] = (solved * scale[0] / scale[1:]).tolist()
    return found


def by_year(rows: DataFrame) -> DataFrame:
    """Errors on each calendar year of a model trained on all other years.

    ``rows`` are the training set.  Per year: rows scored and not scored (their location or phase
    is in no other year), mean absolute and root mean squared error, and the mean absolute error
    of predicting each location's mean rain instead.
    """
    year = F.year("obs_date")
    phase_years = rows.groupBy("phase", year.alias("obs_year")).count().select("phase", "obs_year").collect()
    phases = sorted({row["phase"] for row in phase_years})
    years = sorted({row["obs_year"] for row in phase_years})
    schema = "obs_year int, n_scored long, n_unscored long, mae double, rmse double, baseline_mae double"
    if not years:
        return rows.sparkSession.createDataFrame([], schema)
    values = {name: F.col(name).cast("double") for name in (LABEL, *NUMERIC_FEATURES)}
    values |= {f"is_{i}": (F.col("phase") == phase).cast("double") for i, phase in enumerate(phases[:-1])}
    # Sums of squares lose fewer digits around a value near the mean.
    near = rows.agg(*[F.avg(value).alias(name) for name, value in values.items()]).first()
    names = list(values)
    narrow = rows.select("location_id", year.alias("obs_year"), "phase",
                         *[(value - F.lit(near[name])).alias(f"x_{i}") for i, (name, value) in enumerate(values.items())])

    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = {"n": F.count(F.lit(1)).cast("double")} | {f"s_{i}": F.sum(f"x_{i}") for i in range(len(names))}
    sums |= {f"p_{i}_{j}": F.sum(F.col(f"x_{i}") * F.col(f"x_{j}")) for i, j in pairs}
    own = cut_lineage(narrow.groupBy("location_id", "obs_year").agg(*[total.alias(k) for k, total in sums.items()]))
    totals = own.groupBy("location_id").agg(*[F.sum(k).alias(f"all_{k}") for k in sums])
    rest = (
        totals.withColumn("obs_year", F.explode(F.array(*map(F.lit, years))))
        .join(own, ["location_id", "obs_year"], "left")
        .select("location_id", "obs_year", *[(F.col(f"all_{k}") - F.coalesce(k, F.lit(0.0))).alias(k) for k in sums])
        .where("n > 0")
    )
    centred = rest.groupBy("obs_year").agg(*[
        F.sum(F.col(f"p_{i}_{j}") - F.col(f"s_{i}") * F.col(f"s_{j}") / F.col("n")).alias(f"p_{i}_{j}") for i, j in pairs])
    weights = _weights(centred, names)

    trained = [(y, [p for p in phases if any(r["phase"] == p and r["obs_year"] != y for r in phase_years)],
                weights.get(y, [0.0] * (len(names) - 1))) for y in years]
    spark = rows.sparkSession
    models = F.broadcast(spark.createDataFrame(trained, "obs_year int, phases array<string>, weights array<double>"))
    means = rest.select("location_id", "obs_year", *[(F.col(f"s_{i}") / F.col("n")).alias(f"mean_{i}") for i in range(len(names))])
    told = F.col("mean_0")
    for i in range(1, len(names)):
        told = told + F.col("weights")[i - 1] * (F.col(f"x_{i}") - F.col(f"mean_{i}"))
    scored = F.col("mean_0").isNotNull() & F.array_contains("phases", F.col("phase"))
    errors = narrow.join(means, ["location_id", "obs_year"], "left").join(models, "obs_year").select(
        "obs_year", scored.alias("scored"), F.when(scored, told - F.col("x_0")).alias("error"),
        F.when(scored, F.col("mean_0") - F.col("x_0")).alias("baseline"))
    return errors.groupBy("obs_year").agg(
        F.count_if("scored").alias("n_scored"), F.count_if(~F.col("scored")).alias("n_unscored"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("baseline")).alias("baseline_mae"))
