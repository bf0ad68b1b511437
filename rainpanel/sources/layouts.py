"""Parquet layouts of the enriched panel and of dated snapshots.

* by location: ``root/location_id=<id>/`` so one location's days are read alone;
* optimized table: a catalog table partitioned by ``month_start`` and sorted
  inside each month by location and phase, so date ranges prune whole months
  and location filters skip row groups by their min/max statistics;
* snapshots: ``root/<zone>/ingest_date=<d>/``, where publishing a date again
  replaces that date only.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainpanel.functions import month_start
from rainpanel.session import make_file, qualified
from rainpanel.sources.documents import file_system

ENRICHED_SCHEMA = T.StructType([
    T.StructField("obs_date", T.DateType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("obs_month", T.IntegerType()),
    T.StructField("season_year", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("anomaly", T.DoubleType()),
    T.StructField("location_id", T.LongType()),
])

# File that holds the days of a location, inside the folder of that location.
DAYS_NAME = "days.parquet"

OPTIMIZED_COLUMNS = [
    "obs_date", "location_id", "city", "precip_mm", "temp_max", "temp_min",
    "latitude", "longitude", "phase", "anomaly", "month_start",
]


def write_by_location(enriched: DataFrame, root: str) -> None:
    """Write the panel partitioned by location, replacing the whole dataset.

    Every location folder gets one file, which the task that holds the location's days writes
    itself: with a folder per location, what a DataFrame writer does for each new file costs far
    more than its rows.  ``_SUCCESS`` appears once all locations are written.
    """
    spark = enriched.sparkSession
    # Without rows this only removes the previous dataset.
    (enriched.limit(0).write.mode("overwrite").partitionBy("location_id")
     .option("partitionOverwriteMode", "static")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(root))
    written = enriched.groupBy("location_id").applyInArrow(_location_writer(qualified(spark, root)), "n_days long")
    written.write.format("noop").mode("overwrite").save()
    make_file(spark, f"{root}/_SUCCESS")


def _location_writer(uri: str):
    def write(key: tuple[pa.Scalar, ...], days: pa.Table) -> pa.Table:
        filesystem, base = file_system(uri)
        location = key[0].as_py()
        folder = f"{base}/location_id={'__HIVE_DEFAULT_PARTITION__' if location is None else location}"
        filesystem.create_dir(folder, recursive=True)
        pq.write_table(days.drop_columns("location_id"), f"{folder}/{DAYS_NAME}", filesystem=filesystem)
        return pa.table({"n_days": [days.num_rows]})
    return write


def read_by_location(spark: SparkSession, root: str, location_id: int | None = None) -> DataFrame:
    """Read the location-partitioned panel from its root folder.

    ``location_id`` is recovered from folder names with its declared type; a
    filter on it prunes to that one folder.  An unknown location reads nothing.
    """
    df = spark.read.schema(ENRICHED_SCHEMA).parquet(root)
    if location_id is not None:
        df = df.where(F.col("location_id") == F.lit(location_id).cast("long"))
    return df


def write_optimized_table(enriched: DataFrame, table: str, path: str) -> None:
    """Create or replace ``table`` (stored at ``path``) partitioned by month and
    ordered by location and phase inside each month.

    Rows are range-partitioned on (month, location), so a month larger than
    one task's share is split across several sorted files instead of landing
    in a single task.
    """
    spark = enriched.sparkSession
    rows = enriched.select(*OPTIMIZED_COLUMNS[:-1]).withColumn("month_start", month_start("obs_date"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartitionByRange(n, "month_start", "location_id").sortWithinPartitions(
        "month_start", "location_id", "phase"
    )
    (laid_out.write.mode("overwrite").format("parquet").partitionBy("month_start")
     .option("path", path).saveAsTable(table))


def read_optimized(spark: SparkSession, table: str, start: dt.date | str | None = None,
                   end: dt.date | str | None = None) -> DataFrame:
    """Rows of the optimized table, optionally for ``[start, end]``.

    The date bounds are repeated on ``month_start`` so the scan lists only the
    partitions of the months concerned.
    """
    df = spark.table(table).select(*OPTIMIZED_COLUMNS)
    if start is not None:
        start = dt.date.fromisoformat(start) if isinstance(start, str) else start
        df = df.where((F.col("month_start") >= F.lit(start.replace(day=1)))
                      & (F.col("obs_date") >= F.lit(start)))
    if end is not None:
        end = dt.date.fromisoformat(end) if isinstance(end, str) else end
        df = df.where((F.col("month_start") <= F.lit(end.replace(day=1)))
                      & (F.col("obs_date") <= F.lit(end)))
    return df


def write_snapshot(df: DataFrame, root: str, zone: str, ingest_date: dt.date | str | None = None) -> str:
    """Publish ``df`` under ``root/<zone>/ingest_date=<d>``, replacing only that date.

    ``ingest_date`` defaults to today's date in UTC.

    Returns the zone folder.  The rows are written into the date's own
    partition folder, a static overwrite of that one partition: every other
    published date stays as it was, and publishing no rows empties the date.
    """
    if ingest_date is None:
        ingest_date = dt.datetime.now(dt.timezone.utc).date()
    day = dt.date.fromisoformat(ingest_date) if isinstance(ingest_date, str) else ingest_date
    folder = f"{root.rstrip('/')}/{zone}"
    df.write.mode("overwrite").parquet(f"{folder}/ingest_date={day.isoformat()}")
    return folder
