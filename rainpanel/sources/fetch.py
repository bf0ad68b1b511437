"""Fetch daily weather for every configured location from the weather service.

Requests are built from the locations table with JVM-side expressions; the
calls run in ``mapInPandas`` tasks, so the partition count bounds how many
requests are in flight.  Answers are landed once, with their whole bodies as the service sent
them, and everything else is read from there: a task that Spark re-runs would otherwise fetch
again and change ``fetched_at``.

The transport is a parameter: a function of one request (a dict of the
request row) and a timeout that returns ``(status, body)``.  ``http_get``
calls the service; tests pass a replay of recorded answers.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.functions import file_name_for_city
from rainpanel.sources.documents import DOCUMENT_SCHEMA

# Daily variables and time zone parameter sent with every request.
DAILY_VARIABLES = "precipitation_sum,temperature_2m_max,temperature_2m_min"

#: Answers that a task holds before it hands them on.
HELD_ANSWERS = 100

Transport = Callable[[dict, float], tuple[int, str]]

ANSWER_SCHEMA = ("location_id long, file_name string, requested_lat double, requested_lon double, "
                 "timezone string, start_date string, end_date string, request_url string, "
                 "fetched_at timestamp, status int, body string")


def http_get(request: dict, timeout: float) -> tuple[int, str]:
    """Call the service over HTTP; an HTTP error is an answer, not an exception."""
    try:
        with urllib.request.urlopen(request["request_url"], timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def weather_requests(locations: DataFrame, start: str | Column, end: str | Column, base_url: str) -> DataFrame:
    """One request per row of ``locations`` for ``[start, end]`` with the daily variables.

    The period is the same for all (ISO dates) or each row's own (columns).
    """
    start, end = (F.lit(day) if isinstance(day, str) else day.cast("string") for day in (start, end))
    url = F.format_string(
        "%s?latitude=%.4f&longitude=%.4f&start_date=%s&end_date=%s&daily=%s&timezone=%s",
        F.lit(base_url), F.col("lat"), F.col("lon"), start, end,
        F.lit(DAILY_VARIABLES), F.url_encode(F.col("timezone")),
    )
    return locations.select(
        "location_id", file_name_for_city("city").alias("file_name"),
        F.col("lat").alias("requested_lat"), F.col("lon").alias("requested_lon"), "timezone",
        start.alias("start_date"), end.alias("end_date"), url.alias("request_url"),
    )


def _caller(transport: Transport, timeout: float):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (batch[i:i + HELD_ANSWERS] for batch in batches for i in range(0, len(batch), HELD_ANSWERS)):
            stamps, statuses, bodies = [], [], []
            for request in pdf.to_dict("records"):
                stamps.append(dt.datetime.now(dt.timezone.utc))
                if pd.isna(request["requested_lat"]) or pd.isna(request["requested_lon"]):
                    statuses.append(None)
                    bodies.append("location has no coordinates")
                    continue
                try:
                    status, body = transport(request, timeout)
                except Exception as err:  # the answer records why the call failed
                    status, body = None, f"{type(err).__name__}: {err}"
                statuses.append(status)
                bodies.append(body)
            yield pdf.assign(fetched_at=stamps, status=pd.array(statuses, dtype="Int32"), body=bodies)
    return call


def fetch_answers(requests: DataFrame, path: str, transport: Transport = http_get,
                  partitions: int = 8, timeout: float = 30.0) -> DataFrame:
    """Call the service for every request, land the raw answers at ``path`` (replacing what was
    there) and return them read back, as ``recorded_answers`` does."""
    answers = requests.repartition(partitions).mapInPandas(_caller(transport, timeout), ANSWER_SCHEMA)
    answers.write.mode("overwrite").parquet(path)
    return recorded_answers(requests.sparkSession, path)


def recorded_answers(spark: SparkSession, path: str) -> DataFrame:
    """The answers landed at ``path``, parsed into the columns of the recorded-answers table, and
    ``body``, the text of each as it came.  A successful answer that is not a document of the
    service has null coordinates and days."""
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(path)
    ok = F.col("status") == 200
    doc = F.from_json(F.when(ok, F.col("body")), DOCUMENT_SCHEMA)
    return answers.withColumn("_doc", doc).select(
        F.xxhash64("location_id", "request_url", "fetched_at").alias("response_id"),
        "location_id", "file_name", "requested_lat", "requested_lon",
        F.col("_doc.latitude").alias("latitude"), F.col("_doc.longitude").alias("longitude"),
        "timezone", "start_date", "end_date", "fetched_at", "status", "request_url",
        F.when(~ok | F.col("status").isNull(), F.col("body")).alias("error_body"),
        F.col("_doc.daily").alias("daily"), "body",
    )
