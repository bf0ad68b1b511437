"""The fetch job with an injected transport: requests, answers and failures."""

from __future__ import annotations

import json

from rainpanel.sources.fetch import fetch_answers, recorded_answers, weather_requests


def test_requests_answers_and_failures(spark, scratch):
    # made-up locations and answers for the test
    locations = spark.createDataFrame(
        [(1, " Villa_Uno", -5.19, -80.63, "America/Lima"),
         (2, "DOS", -3.57, -80.45, "America/Lima"),
         (3, "tres", None, -79.0, "America/Lima"),
         (4, "cuatro", -8.11, -79.02, "America/Bogota")],
        "location_id long, city string, lat double, lon double, timezone string")
    requests = weather_requests(locations, "2017-01-01", "2017-01-03", "https://weather.invalid/archive")

    def transport(request, timeout):
        if request["location_id"] == 2:
            return 503, "busy"
        if request["location_id"] == 4:
            raise TimeoutError("no answer")
        return 200, json.dumps({"latitude": -5.25, "longitude": -80.5, "elevation": 30,
                                "daily": {"time": ["2017-01-01"], "precipitation_sum": [1.5],
                                          "temperature_2m_max": [30.0], "temperature_2m_min": [20.0]}})

    got = {r["location_id"]: r for r in fetch_answers(requests, f"{scratch}/answers", transport, 2).collect()}
    assert got[1]["status"] == 200 and got[1]["daily"]["precipitation_sum"] == [1.5]
    assert got[1]["file_name"] == "wx_villa_uno.json"
    assert "latitude=-5.1900&longitude=-80.6300" in got[1]["request_url"]
    assert "timezone=America%2FLima" in got[1]["request_url"]
    assert got[2]["status"] == 503 and got[2]["error_body"] == "busy" and got[2]["daily"] is None
    assert got[3]["status"] is None and "coordinates" in got[3]["error_body"]
    assert got[4]["status"] is None and "TimeoutError" in got[4]["error_body"]
    assert len({r["response_id"] for r in got.values()}) == 4
    # every body is kept as it came, fields that are not parsed included
    assert json.loads(got[1]["body"])["elevation"] == 30 and got[2]["body"] == "busy"
    again = recorded_answers(spark, f"{scratch}/answers")
    assert {r["location_id"]: r["body"] for r in again.collect()} == {i: r["body"] for i, r in got.items()}
