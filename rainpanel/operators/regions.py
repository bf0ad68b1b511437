"""Group locations into regions whose rain runs alike through the year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainpanel.functions import exact_mean
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.versions import latest_versions
from rainpanel.session import cut_lineage

REGIONS = 6
#: Locations, at most, among which the first centres are searched; the centres are then moved by all.
SAMPLE = 5_000
STARTS = 40
MOST_PASSES = 100
#: Centres that move less than this have settled.
SETTLED = 1e-9
MONTHS = [f"m{n}" for n in range(1, 13)]


def profiles(readings: DataFrame) -> DataFrame:
    """location_id and the mean rain of its days in each calendar month, m1 to m12."""
    days = clean_days(latest_versions(readings))
    month = F.month("obs_date")
    means = [exact_mean(F.when(month == n, F.col("precip_mm"))).cast("double").alias(name) for n, name in enumerate(MONTHS, 1)]
    return days.groupBy("location_id").agg(*means)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)


def first_centres(points: np.ndarray, n: int, starts: int = STARTS) -> np.ndarray:
    """The best of several k-means runs; each starts from points drawn far apart."""
    draw, best, least = np.random.default_rng(0), points[:n], np.inf
    for _ in range(starts):
        centres = points[[draw.integers(len(points))]]
        while len(centres) < n:
            far = _squares(points, centres).min(axis=1)
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        for _ in range(MOST_PASSES):
            nearest = _squares(points, centres).argmin(axis=1)
            moved = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(n)])
            done = np.abs(moved - centres).max() < SETTLED
            centres = moved
            if done:
                break
        total = _squares(points, centres).min(axis=1).sum()
        if total < least * (1 - 1e-12):
            best, least = centres, total
    return best


def _nearest(centres: np.ndarray) -> Column:
    """The closest centre by root mean square difference over the months a location has, as a
    struct of ``distance`` and ``region`` (from 1)."""
    known = sum(F.col(m).isNotNull().cast("int") for m in MONTHS)
    difference = lambda centre: F.sqrt(sum(
        F.coalesce(F.pow(F.col(m) - F.lit(float(v)), 2), F.lit(0.0)) for m, v in zip(MONTHS, centre)) / known)
    return F.least(*[F.struct(difference(centre).alias("distance"), F.lit(i).alias("region"))
                     for i, centre in enumerate(centres, 1)])


def rain_regions(readings: DataFrame, n: int = REGIONS) -> DataFrame:
    """location_id, ``region`` (1 has the most rain) and ``distance`` from the region's centre.

    A centre is the mean profile of its locations with all twelve months; other locations join the
    centre nearest in the months they have.  Centres are searched among a bounded sample of locations
    and moved by passes over all of them until they settle.  With fewer than ``n`` different
    profiles each is a region; without any, region and distance are null.
    """
    measured = cut_lineage(profiles(readings))
    complete = measured.dropna(subset=MONTHS)
    sample = complete.orderBy(F.xxhash64("location_id"), "location_id").limit(SAMPLE).select(*MONTHS)
    points = np.array([tuple(row) for row in sample.collect()], float).reshape(-1, len(MONTHS))
    different = np.unique(points, axis=0)
    if not len(points):
        return measured.select("location_id", F.lit(None).cast("int").alias("region"), F.lit(None).cast("double").alias("distance"))
    centres = different if len(different) <= n else first_centres(points, n)
    for _ in range(MOST_PASSES):
        means = complete.groupBy(_nearest(centres)["region"].alias("region")).agg(*[F.avg(m).alias(m) for m in MONTHS])
        moved = centres.copy()
        for row in means.collect():
            moved[row["region"] - 1] = row[1:]
        done = np.abs(moved - centres).max() < SETTLED
        centres = moved
        if done:
            break
    order = sorted(range(len(centres)), key=lambda i: (-centres[i].mean(), *centres[i]))
    return measured.withColumn("_nearest", _nearest(centres[order])).select("location_id", "_nearest.region", "_nearest.distance")
