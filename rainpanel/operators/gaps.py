"""Estimate missing days from the nearest location that has them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.functions import exact_mean
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.places import positions
from rainpanel.operators.versions import latest_versions
from rainpanel.session import cut_lineage

EARTH_KM = 6371.0
#: Distances that differ by a metre or less are ties.
TIE_KM = 0.001
VALUES = ("precip_mm", "temp_max", "temp_min")
DONATED = ("location_id long, obs_date date, donor_id long, distance_km double, "
           "donor_precip_mm double, donor_temp_max double, donor_temp_min double")


def distance_km(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances from one point to others, all in degrees."""
    lat, lon, lats, lons = (np.radians(v) for v in (lat, lon, lats, lons))
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def _nearest(lat: float, lon: float, ids: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> tuple[int, float]:
    """Place of the nearest of some locations in order of latitude, and its distance.

    The neighbours in that order bound the distance, so only a belt of latitudes has to be searched.
    """
    at = np.searchsorted(lats, lat)
    near = slice(max(0, at - 8), at + 8)
    reach = np.degrees((distance_km(lat, lon, lats[near], lons[near]).min() + 2 * TIE_KM) / EARTH_KM)
    first, end = np.searchsorted(lats, lat - reach), np.searchsorted(lats, lat + reach, "right")
    found = distance_km(lat, lon, lats[first:end], lons[first:end])
    tied = np.flatnonzero(found <= found.min() + TIE_KM)
    best = tied[ids[first:end][tied].argmin()]
    return int(first + best), float(found[best])


def _donors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nearest present location for each missing one.

    Rows come by date, with the present locations of a date first and in order of latitude.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        dates, missing = rows["obs_date"].to_numpy(), rows["missing"].to_numpy(bool)
        ids, lats, lons = (rows[c].to_numpy() for c in ("location_id", "latitude", "longitude"))
        starts = np.flatnonzero(np.concatenate([[True], dates[1:] != dates[:-1], [True]]))
        asked, donors, distances = [], [], []
        for start, end in zip(starts[:-1], starts[1:]):
            first = start + int((~missing[start:end]).sum())
            for i in range(first, end) if first > start else ():
                place, distance = _nearest(lats[i], lons[i], *(c[start:first] for c in (ids, lats, lons)))
                asked.append(i)
                donors.append(start + place)
                distances.append(distance)
        found = rows.iloc[donors].reset_index(drop=True)
        return pd.DataFrame({"location_id": ids[asked], "obs_date": found["obs_date"], "donor_id": found["location_id"],
                             "distance_km": distances, **{f"donor_{name}": found[name] for name in VALUES}})

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        dates = batch["obs_date"].to_numpy()
        last = int((dates != dates[-1]).sum())  # where the last date begins, which may go on
        if held and (last or held[-1]["obs_date"].iloc[-1] != dates[-1]):
            yield search(pd.concat([*held, batch[:last]], ignore_index=True))
            held = []
        elif last:
            yield search(batch[:last].reset_index(drop=True))
        held.append(batch[last:])
    if held:
        yield search(pd.concat(held, ignore_index=True))


def fill_missing_days(readings: DataFrame) -> DataFrame:
    """Every day missing inside a location's record, with the nearest other location that has it
    (``donor_id``, ``distance_km``) and estimates of its values.

    Temperatures keep the donor's departure from its normal for that calendar month, rain keeps its
    ratio to it.  Days without a donor have nulls, and so have the estimates of locations without
    a normal for the month.  Estimates are made from readings alone, never from other estimates.

    A search holds the narrow rows of one date, at most one for each location.
    """
    days = cut_lineage(clean_days(latest_versions(readings)).select(
        "location_id", "obs_date", *VALUES, "latitude", "longitude"))
    before = F.lag("obs_date").over(Window.partitionBy("location_id").orderBy("obs_date"))
    missing = cut_lineage(
        days.select("location_id", "obs_date", before.alias("_before"))
        .where(F.date_diff("obs_date", "_before") > 1)
        .select("location_id", F.explode(F.sequence(F.date_add("_before", 1), F.date_sub("obs_date", 1))).alias("obs_date")))
    nothing = [F.lit(None).cast("double").alias(name) for name in VALUES]
    wanted = missing.select("obs_date").distinct()
    rows = (
        days.join(wanted, "obs_date", "left_semi").select("location_id", "obs_date", *VALUES, F.lit(False).alias("missing"))
        .union(missing.select("location_id", "obs_date", *nothing, F.lit(True)))
        .join(positions(days), "location_id")
    )
    by_date = rows.repartition("obs_date").sortWithinPartitions("obs_date", "missing", "latitude", "location_id")
    donated = by_date.mapInPandas(_donors, DONATED)

    month = F.month("obs_date").alias("_month")
    normals = cut_lineage(days.groupBy("location_id", month).agg(
        *[exact_mean(name).cast("double").alias(name) for name in VALUES]))
    of = lambda whose, key: normals.select(
        F.col("location_id").alias(key), "_month", *[F.col(name).alias(f"{whose}_{name}") for name in VALUES])
    filled = (
        missing.join(donated, ["location_id", "obs_date"], "left").withColumn("_month", month)
        .join(of("own", "location_id"), ["location_id", "_month"], "left")
        .join(of("usual", "donor_id"), ["donor_id", "_month"], "left")
    )
    ratio = F.when(F.col("usual_precip_mm") == 0, F.col("own_precip_mm") * 0).otherwise(
        F.col("donor_precip_mm") * F.col("own_precip_mm") / F.nullif("usual_precip_mm", F.lit(0.0)))
    moved = [(F.col(f"donor_{t}") + F.col(f"own_{t}") - F.col(f"usual_{t}")).alias(t) for t in ("temp_max", "temp_min")]
    return filled.select("location_id", "obs_date", "donor_id", "distance_km", ratio.alias("precip_mm"), *moved)
