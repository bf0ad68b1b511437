"""Find wet events: neighbouring areas far wetter than normal, followed through the months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainpanel.operators.components import components
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.monthly import SAME, monthly_rain_of
from rainpanel.operators.places import positions
from rainpanel.operators.versions import latest_versions
from rainpanel.session import cut_lineage

#: A cell is wet when it has more than this many times its normal rain.
WET = 2
#: Steps in months, latitude and longitude to half of the neighbours; the others have these as theirs.
NEIGHBOURS = ((1, 0, 0), (0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1))


def _node(month: Column, latitude: Column, longitude: Column) -> Column:
    """A number for a cell in a month.  The hash of one long is different for each."""
    return F.xxhash64((month.cast("long") * 1000 + latitude + 500) * 1000 + longitude + 500)


def wet_events(readings: DataFrame) -> DataFrame:
    """One row per event: its first month and that month's southernmost, then westernmost cell,
    last month, number of cells and locations, and rain as a multiple of normal rain.

    Cells are one degree wide and named by their southern and western edges.  A cell is wet in a
    month when the monthly rain of its locations adds up to over twice their normal.  Wet cells
    belong together when they touch in a month, corners included, or follow each other in
    consecutive months; the 180th meridian separates cells.  Locations without coordinates are in
    no cell.
    """
    days = cut_lineage(clean_days(latest_versions(readings)).select(
        "location_id", "obs_date", "precip_mm", "latitude", "longitude"))
    cells = positions(days).select("location_id", F.floor("latitude").cast("int").alias("latitude"),
                                   F.floor("longitude").cast("int").alias("longitude"))
    normal = F.avg("rain").over(Window.partitionBy("location_id", F.month("month_start")))
    number = (F.year("month_start") * 12 + F.month("month_start")).alias("month")
    rains = cut_lineage(monthly_rain_of(days).withColumn("normal", normal).join(cells, "location_id").select(
        "location_id", "month_start", number, "latitude", "longitude", "rain", "normal"))
    cell = ["month", "month_start", "latitude", "longitude"]
    wet = cut_lineage(
        rains.groupBy(*cell).agg(F.sum("rain").alias("rain"), F.sum("normal").alias("normal"))
        .where(F.col("rain") - WET * F.col("normal") > SAME)
        .withColumn("node", _node(*map(F.col, ("month", "latitude", "longitude")))))
    beside = F.explode(F.array(*[
        _node(F.col("month") + months, F.col("latitude") + north, F.col("longitude") + east)
        for months, north, east in NEIGHBOURS]))
    links = wet.select(F.col("node").alias("a"), beside.alias("b")).join(
        wet.select(F.col("node").alias("b")), "b", "left_semi")
    grouped = cut_lineage(wet.join(components(links), "node", "left").withColumn("event", F.coalesce("root", "node")))
    extent = grouped.groupBy("event").agg(
        F.min(F.struct("month_start", "latitude", "longitude")).alias("first"), F.max("month_start").alias("last_month"),
        F.count_distinct("latitude", "longitude").alias("n_cells"),
        (F.sum("rain") / F.sum("normal")).alias("rain_ratio"))
    places = rains.join(grouped.select("event", *cell), cell).groupBy("event").agg(
        F.count_distinct("location_id").alias("n_locations"))
    return extent.join(places, "event").select(
        F.col("first.month_start").alias("first_month"), "first.latitude", "first.longitude", "last_month",
        "n_cells", "n_locations", "rain_ratio")
