"""Stream raw weather-service answers into the quarantine and the staged daily table.

Quarantine: each micro-batch writes its rejected fetches into its own
``batch_id=<n>`` folder, replacing that folder on a replay.  A fetch that landed
twice is reduced to one when the quarantine is read, so a batch costs the same
however much was set aside before it.

Staged days: every day of a valid fetch is merged into a candidates table
keyed by (location, day) with version (fetched_at, response_id, position);
the newest version is kept even when its temperature is missing, so a newer
incomplete day removes an older complete one from the staged view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainpanel.operators import weather
from rainpanel.operators.merge import upsert_latest
from rainpanel.schemas import WEATHER_RESPONSES
from rainpanel.sources.published import read_months


class ResponseTables:
    """Folders of the tables a response stream maintains under one root."""

    def __init__(self, root: str):
        self.root = root
        self.quarantine = f"{root}/quarantine"
        self.candidates = f"{root}/day_candidates"


def responses_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(WEATHER_RESPONSES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def quarantine_batch(batch: DataFrame, batch_id: int, tables: ResponseTables) -> None:
    weather.rejected_fetches(batch).write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}")


def stage_days_batch(batch: DataFrame, tables: ResponseTables) -> None:
    days = weather.fetch_days(batch).withColumn(
        "_version", F.struct("fetched_at", "response_id", "pos"))
    upsert_latest(days.drop("fetched_at", "pos"), tables.candidates, version_col="_version")


def start_responses_stream(spark: SparkSession, source_dir: str, tables: ResponseTables, checkpoint: str,
                           stage_days: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        quarantine_batch(batch, batch_id, tables)
        if stage_days:
            stage_days_batch(batch, tables)

    return (responses_stream(spark, source_dir, files_per_batch).writeStream
            .foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def quarantined(spark: SparkSession, tables: ResponseTables) -> DataFrame:
    """Every fetch set aside so far, once, with its reason."""
    found = spark.read.parquet(tables.quarantine).select("response_id", "location_id", "status", "reason")
    return found.dropDuplicates(["response_id"])


def staged_daily(spark: SparkSession, tables: ResponseTables) -> DataFrame:
    """The staged daily table as the stream has built it so far."""
    current = read_months(spark, tables.candidates).select(
        "location_id", "obs_date", "response_id", "precip_mm", "temp_max", "temp_min",
        "file_name", "latitude", "longitude")
    return weather.clean_newest(current)
