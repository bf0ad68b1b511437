"""Explicit schemas of the input tables and of the datasets the jobs produce.

Reading with a fixed schema avoids inference passes and makes a type drift in
the data an error instead of a silent change of meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

DAILY_READINGS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DAILY_ARRAYS = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("requested_lat", T.DoubleType()),
    T.StructField("requested_lon", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("error_body", T.StringType()),
    T.StructField("daily", DAILY_ARRAYS),
])

CLIMATE_INDEX = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("season_year", T.IntegerType()),
    T.StructField("mean_temp", T.DoubleType()),
    T.StructField("anomaly", T.DoubleType()),
])

INDEX_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("downloaded_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("obs_month", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("anomaly", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
])

INPUT_TABLES = {
    "locations": LOCATIONS,
    "daily_readings": DAILY_READINGS,
    "weather_responses": WEATHER_RESPONSES,
    "climate_index": CLIMATE_INDEX,
    "index_lines": INDEX_LINES,
    "scenarios": SCENARIOS,
}

# The cleaned staged daily table built from weather-service answers.
STAGED_DAILY = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("response_id", T.LongType()),
])

# Column order of the enriched panel; location_id comes last, as it does when
# it is recovered from partition folders.
ENRICHED_COLUMNS = [
    "obs_date", "precip_mm", "temp_max", "temp_min", "city", "latitude", "longitude",
    "obs_month", "season_year", "season", "phase", "anomaly", "location_id",
]

DAILY_READINGS_COLUMNS = [f.name for f in DAILY_READINGS.fields]
