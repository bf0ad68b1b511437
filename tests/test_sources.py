"""Readers and writers: documents, staged CSV, index text and unions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from rainpanel.operators.combine import union_all
from rainpanel.sources.documents import (
    DOCUMENT_SCHEMA, land_documents, read_documents, weather_document_summary, write_named_documents)
from rainpanel.sources.index_text import parse_index_lines
from rainpanel.sources.tables import read_table, read_table_from


def _doc(root, folder, name, body):
    os.makedirs(f"{root}/{folder}", exist_ok=True)
    with open(f"{root}/{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(body)


def test_multiline_documents_read_with_city_from_file_name(spark, scratch):
    # made-up weather documents for the test
    body = {"latitude": -5.25, "longitude": -80.5, "elevation": 30,
            "daily": {"time": ["2017-01-30", "2017-01-31"], "precipitation_sum": [None, 3.0],
                      "temperature_2m_max": [31.0, None], "temperature_2m_min": [22.0, 21.5]}}
    _doc(scratch, "response_id=1", "wx_ villa ñu+1.json", json.dumps(body, indent=2))
    _doc(scratch, "response_id=2", "wx_PUERTO_LIRI.json", json.dumps({"latitude": 1.0, "daily": None}, indent=2))
    docs = read_documents(spark, scratch).orderBy("response_id").collect()
    assert [d["_file_name"] for d in docs] == ["wx_ villa ñu+1.json", "wx_PUERTO_LIRI.json"]
    assert docs[0]["daily"]["precipitation_sum"] == [None, 3.0]
    assert docs[1]["daily"] is None and docs[1]["longitude"] is None


def test_truncated_document_fails_the_read(spark, scratch):
    # a deliberately truncated document, made up for the test
    _doc(scratch, "response_id=1", "wx_a.json", '{\n  "latitude": 1.0,\n  "daily": {"time": ["2017')
    with pytest.raises(Exception):
        read_documents(spark, scratch).collect()


def test_listed_documents_are_read_by_their_manifest(spark, scratch):
    # made-up weather documents for the test
    days = "struct<time:array<string>,precipitation_sum:array<double>,temperature_2m_max:array<double>,temperature_2m_min:array<double>>"
    docs = spark.createDataFrame(
        [(1, "wx_ villa ñu+1.json", 1.5, -80.0, (["2017-01-30"], [None], [31.0], None)), (2, "wx_B.json", None, 2.0, ([], [], [], []))],
        f"response_id long, file_name string, latitude double, longitude double, daily {days}")
    manifest = write_named_documents(docs, scratch, "response_id", "file_name", ["latitude", "longitude", "daily"])
    _doc(scratch, "response_id=3", "wx_unlisted.json", "{}")
    found = weather_document_summary(spark, scratch, "response_id", manifest)
    assert sorted(map(tuple, found.collect())) == [
        (1, " villa ñu+1", 1.5, -80.0, 1, 1, 1, None), (2, "B", None, 2.0, 0, 0, 0, 0)]
    whole = open(f"{scratch}/response_id=2/wx_B.json", encoding="utf-8").read()
    for broken in (whole[:-3], "", "no JSON"):  # deliberately damaged
        _doc(scratch, "response_id=2", "wx_B.json", broken)
        with pytest.raises(Exception, match="Malformed records|no document in"):
            weather_document_summary(spark, scratch, "response_id", manifest).collect()


def test_a_location_has_one_landed_file_under_a_fixed_name(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "location_id long, tag string")
    land_documents(rows, scratch)
    land_documents(rows, scratch)
    folders = {f: os.listdir(f"{scratch}/{f}") for f in os.listdir(scratch)}
    assert folders == {f"location_id={v}": ["document.json"] for v in ("1", "__HIVE_DEFAULT_PARTITION__")}
    land_documents(rows.limit(0), f"{scratch}/none")
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_land_documents_replaces_only_landed_locations(spark, scratch):
    first = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "location_id long, tag string, x double")
    land_documents(first, scratch)
    land_documents(spark.createDataFrame([(2, "c", 3.0)], "location_id long, tag string, x double"), scratch)
    back = (spark.read.schema("tag string, x double, location_id long").option("multiLine", True)
            .json(scratch).orderBy("location_id"))
    assert [(r.location_id, r.tag) for r in back.collect()] == [(1, "a"), (2, "c")]
    assert all(len(os.listdir(f"{scratch}/location_id={i}")) <= 3 for i in (1, 2))


def test_index_text_tokens_headers_and_malformed(spark):
    # made-up index lines covering the layouts seen in downloads
    lines = [" SEAS  YR   TOTAL   ANOM", "  DJF 2017  26.00  -0.50", "\tJFM\t2017\t26.75\t0.25\r",
             "", "   ", "  FMA 2017  27.50", "  MAM 2017  27.5  0.1  *", "  AMJ 20x7  27.5  0.1",
             "  MJJ 2017", "1.5"]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)],
                               "source_file string, line_no int, value string")
    got = {r.line_no: r for r in parse_index_lines(df).collect()}
    assert set(got) == {2, 3, 6, 7, 8, 9, 10}
    assert (got[2].season, got[2].season_year, got[2].mean_temp, got[2].anomaly, got[2].status) == \
        ("DJF", 2017, 26.0, -0.5, "ok")
    assert (got[3].season, got[3].anomaly) == ("JFM", 0.25)
    assert (got[6].status, got[6].anomaly, got[6].mean_temp) == ("ok", None, 27.5)
    for n in (7, 8, 9, 10):
        assert got[n].status == "malformed" and got[n].season is None


def test_union_keeps_duplicates(spark, sf001):
    one = read_table(spark, sf001, "locations")
    assert union_all([one, one]).count() == 2 * one.count()
    assert read_table_from(spark, [sf001, sf001], "locations").count() == 2 * one.count()
    with pytest.raises(PySparkException):
        union_all([one, one.drop("city")]).collect()
