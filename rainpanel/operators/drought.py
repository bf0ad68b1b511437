"""Standardized precipitation index: how unusual the rain of the last months is for the place.

The rain of three months is compared with that of the same months in other years through a gamma
distribution, which has no built-in function in Spark.  So the last step, over one narrow row per
location and month, runs in numpy.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.operators.monthly import monthly_rain

#: Rains that differ less than this (as the logarithm of their mean less the mean logarithm) count as equal.
LEAST_SPREAD = 1e-9
#: From this shape on the distribution is near enough to a normal one for an expansion around it.
LARGE_SHAPE = 1000.0


def _by_series(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The incomplete gamma function as a sum of positive terms."""
    scale = np.exp(shape * np.log(x) - x - np.array([math.lgamma(a + 1) for a in shape]))
    term, total, n = np.ones_like(x), np.ones_like(x), 0
    while (term > 1e-17 * total).any():
        n += 1
        term = term * x / (shape + n)
        total = total + term
    return scale * total


def _near_normal(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The same for large shapes: a normal distribution function and its first correction."""
    off = x / shape - 1
    eta = np.sign(off) * np.sqrt(np.maximum(2 * (off - np.log1p(off)), 0))
    close = np.abs(eta) < 1e-3
    away = np.where(close, 1.0, eta)
    first = np.where(close, -1 / 3 + eta / 12, 1 / np.where(close, 1.0, off) - 1 / away)
    below = np.array([NormalDist().cdf(v) for v in eta * np.sqrt(shape)])
    return below - first * np.exp(-shape * eta ** 2 / 2) / np.sqrt(2 * np.pi * shape)


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 below each ``x``; 0 for values up to 0."""
    found = np.zeros(len(x))
    for some, of in (((x > 0) & (shape < LARGE_SHAPE), _by_series), ((x > 0) & (shape >= LARGE_SHAPE), _near_normal)):
        if some.any():
            found[some] = of(shape[some], x[some])
    return np.clip(found, 0, 1)


def _index(rain: pd.Series, dry: pd.Series, mean: pd.Series, spread: pd.Series) -> pd.Series:
    """The normal quantile of each rain's place among those of other years."""
    found = np.full(len(rain), np.nan)
    usable = (spread >= LEAST_SPREAD).to_numpy()
    rain, dry, mean, spread = (column.to_numpy(float)[usable] for column in (rain, dry, mean, spread))
    shape = (1 + np.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    below = dry + (1 - dry) * gamma_cdf(shape, rain * shape / mean)
    quantile = NormalDist().inv_cdf
    found[usable] = [quantile(p) for p in np.clip(below, 1e-300, 1 - 2 ** -53)]
    return pd.Series(found).astype(object).where(~np.isnan(found), None)


def standardized_index(readings: DataFrame) -> DataFrame:
    """location_id, month_start, ``precip_3m`` (mean rain of the month and the two before),
    ``n_years`` with that calendar month, and ``spi``: 0 in a usual year, about -2 in a drought.

    Months without rain data in one of the three have no row.  ``spi`` is null where all years are
    dry or alike.  A window holds one location's months, at most one row for each of the calendar.
    """
    by_month = Window.partitionBy("location_id").orderBy("month_start")
    before = [F.lag("rain", n).over(by_month) for n in (1, 2)]
    recent = monthly_rain(readings).select(
        "location_id", "month_start", ((F.col("rain") + before[0] + before[1]) / 3).alias("precip_3m"),
        F.lag("month_start", 2).over(by_month).alias("_first"))
    recent = recent.where(F.col("_first") == F.add_months("month_start", -2)).drop("_first")
    same_month = Window.partitionBy("location_id", F.month("month_start"))
    wet = F.when(F.col("precip_3m") > 0, F.col("precip_3m"))
    compared = recent.withColumns({
        "n_years": F.count(F.lit(1)).over(same_month).cast("int"),
        "_dry": F.avg((F.col("precip_3m") <= 0).cast("double")).over(same_month),
        "_mean": F.avg(wet).over(same_month), "_log": F.avg(F.ln(wet)).over(same_month)})
    index = F.pandas_udf(_index, "double")
    return compared.select("location_id", "month_start", "precip_3m", "n_years",
                           index("precip_3m", "_dry", "_mean", F.ln("_mean") - F.col("_log")).alias("spi"))
