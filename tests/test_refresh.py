"""From configured locations and a made-up weather service to the labelled panel."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rainpanel.plans import fetch, ingest, refresh
from rainpanel.schemas import INDEX_LINES, LOCATIONS, WEATHER_RESPONSES
from tests.conftest import assert_same_rows, rows_of

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_matches_sql_and_repeats(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    first = refresh.refresh_panel(spark, tables_dir, out_dir=scratch)
    assert_same_rows(first, refresh.REFRESH_PANEL_SQL, tables_dir)
    rows = rows_of(first)
    assert rows_of(refresh.refresh_panel(spark, tables_dir, out_dir=scratch)) == rows


def test_fetched_answers_reach_the_panel(spark, scratch):
    tables = f"{scratch}/tables"
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{name}.parquet")
    write([(1, " Villa_Uno", -5.19, -80.63, "UTC", T0), (2, "dos", -3.57, -80.45, "UTC", T0)], LOCATIONS, "locations")
    write([("a", T0, i, v) for i, v in enumerate(["SEAS YR", "DJF 2017 27.0 0.6", "JFM 2017 x 1 2", "FMA 2017 26.0 -0.7"])],
          INDEX_LINES, "index_lines")
    old = (["2017-01-31", "2017-03-01"], [9.0, None], [30.0, 31.0], [20.0, 21.0])
    write([(7, 1, "wx_villa_uno.json", -5.19, -80.63, -5.2, -80.6, "UTC", "", "", T0, 200, "url", None, old)],
          WEATHER_RESPONSES, "weather_responses")

    def service(request, timeout):
        if request["location_id"] == 2:
            return 503, "busy"
        return 200, json.dumps({"latitude": -5.25, "longitude": -80.5, "daily": {
            "time": ["2017-01-31", "2017-02-01"], "precipitation_sum": [1.5, None],
            "temperature_2m_max": [30.5, 29.0], "temperature_2m_min": [20.5, 19.0]}})

    fresh = fetch.fetch_weather(spark, tables, "https://weather.invalid/archive", end="2017-02-28",
                                transport=service, out_dir=f"{scratch}/fetched")
    out = f"{scratch}/panel"
    panel = refresh.refresh_panel(spark, tables, "2017-01-01", "2017-12-31", out, fresh)
    assert rows_of(panel) == [
        (dt.date(2017, 1, 31), 1.5, 30.5, 20.5, "villa_uno", -5.25, -80.5, 1, 2017, "DJF", "El Nino", 0.6, 1),
        (dt.date(2017, 2, 1), 0.0, 29.0, 19.0, "villa_uno", -5.25, -80.5, 2, 2017, "JFM", None, None, 1),
        (dt.date(2017, 3, 1), 0.0, 31.0, 21.0, "villa_uno", -5.2, -80.6, 3, 2017, "FMA", "La Nina", -0.7, 1)]
    stored = lambda name: spark.read.parquet(refresh.output_path(spark, out, name))
    assert [tuple(r)[1:] for r in stored("quarantine").collect()] == [(2, 503, "status")]
    assert [r["line_no"] for r in stored("malformed_lines").collect()] == [2]

    staged = ingest.run_ingest(spark, tables, out_dir=f"{scratch}/ingest", fresh=fresh)
    assert staged.count() == 3
    landed = ingest.land_weather_documents(spark, tables, f"{scratch}/landed")
    assert dict(landed.dtypes)["location_id"] == "bigint" and landed.first()["location_id"] == 1
