"""Replace stored data in one step, so that readers never meet a half-written state.

New data always goes into a new folder.  Only then is a small *note* published, which says what
the data now consists of.  Notes are numbered; each is written under another name and renamed
into place, and the greatest number counts.  A job that stops before that leaves the earlier
state whole, and a job that stops after it has replaced everything.  One writer at a time is
assumed; readers need no agreement with it.

Folders that no note names any more are left where they are, as a running query may still read
them.  ``replaced`` lists them for whoever tidies up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainpanel.session import tasks_for

PARTITION = "month_start"
_NOTES = "_published"


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes paths below it."""
    new = spark._jvm.org.apache.hadoop.fs.Path
    root = new(path)
    return root.getFileSystem(spark._jsc.hadoopConfiguration()), lambda below: new(root, below)


def _names(files, folder) -> list[str]:
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def _numbers(files, folder) -> list[str]:
    return [name for name in _names(files, folder) if name.isdigit()]


def publish(spark: SparkSession, path: str, note: dict) -> None:
    """Make ``note`` the current state of ``path``."""
    files, below = _files(spark, path)
    earlier = _numbers(files, below(_NOTES))
    number = f"{int(earlier[-1]) + 1 if earlier else 0:012d}"
    draft = below(f"{_NOTES}/.{number}-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(note).encode("utf-8")))
    out.close()
    if not files.rename(draft, below(f"{_NOTES}/{number}")):
        raise OSError(f"could not publish version {number} of {path}")


def published(spark: SparkSession, path: str) -> dict | None:
    """The current note of ``path``, or None before the first."""
    files, below = _files(spark, path)
    numbers = _numbers(files, below(_NOTES))
    if not numbers:
        return None
    stream = files.open(below(f"{_NOTES}/{numbers[-1]}"))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_folder() -> str:
    """Name of a folder that no earlier run used; it reads as a partition of its parent."""
    return f"written={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def _order(rows: DataFrame) -> list[str]:
    return [PARTITION] + [c for c in ("location_id", "obs_date") if c in rows.columns]


def deal_by_month(rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """``rows`` range-partitioned as a table of months stores them; with their number given, into
    more parts the more they are."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(max(usual, tasks_for(n_rows)), *_order(rows))


def replace_months(spark: SparkSession, rows: DataFrame, path: str, months: list | None = None,
                   small: bool = False, in_place: bool = False, facts: dict | None = None) -> None:
    """Put ``rows`` (with ``month_start``) in place of the months that they cover.

    Months listed in ``months`` without any row are emptied; all others stay as they are.  Rows
    are range-partitioned on (month, location, day), so that a large month is split over several
    sorted files; ``small`` tables take one file a month.  Rows that ``deal_by_month`` has dealt
    already can be written ``in_place``, without a shuffle.
    ``facts`` are kept with the table.
    """
    if small:
        laid_out = rows.repartition(PARTITION)
    else:
        order = _order(rows)
        laid_out = (rows if in_place else deal_by_month(rows)).sortWithinPartitions(*order)
    folder = new_folder()
    laid_out.write.partitionBy(PARTITION).parquet(f"{path}/{folder}")

    files, below = _files(spark, path)
    written = [name.split("=", 1)[1] for name in _names(files, below(folder)) if name.startswith(f"{PARTITION}=")]
    before = published(spark, path) or {"months": {}, "facts": {}}
    gone = {month.isoformat() for month in months or ()}
    live = {month: at for month, at in before["months"].items() if month not in gone}
    publish(spark, path, {
        "schema": json.loads(laid_out.schema.json()), "months": live | dict.fromkeys(written, folder),
        "facts": before["facts"] | (facts or {})})


def months_in(spark: SparkSession, path: str) -> set[dt.date]:
    """The months that the table at ``path`` holds; no Spark job."""
    return {dt.date.fromisoformat(month) for month in (published(spark, path) or {"months": {}})["months"]}


def read_months(spark: SparkSession, path: str, months: list | None = None) -> DataFrame | None:
    """The table at ``path``, only ``months`` of it when given; None before the first write."""
    note = published(spark, path)
    if note is None:
        return None
    schema = T.StructType.fromJson(note["schema"])
    wanted = note["months"] if months is None else {
        m: note["months"][m] for m in (month.isoformat() for month in months) if m in note["months"]}
    if not wanted:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{folder}/{PARTITION}={month}" for month, folder in sorted(wanted.items())]
    stored = T.StructType([*schema.fields, T.StructField("written", T.StringType())])
    return spark.read.schema(stored).option("basePath", path).parquet(*folders).select(*[F.col(f"`{c}`") for c in schema.names])


def replaced(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that the current state no longer uses."""
    files, below = _files(spark, path)
    note = published(spark, path) or {}
    live = {*note.get("months", {}).values(), note.get("folder")}
    return [f"{path}/{name}" for name in _names(files, below(".")) if name.startswith("written=") and name not in live]
