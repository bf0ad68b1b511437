"""Hand-built edge cases for the panel semantics.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from rainpanel.operators import rankings, reports, windows
from rainpanel.operators.enrich import enrich
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS, ENRICHED_COLUMNS
from rainpanel.sources.layouts import ENRICHED_SCHEMA

D = dt.date
T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """rows: (location, date, precip, tmax, tmin, landed minutes after T0)."""
    full = [(loc, d, p, tx, tn, f"c{loc}", -5.0, -80.0, T0 + dt.timedelta(minutes=m))
            for loc, d, p, tx, tn, m in rows]
    return spark.createDataFrame(full, DAILY_READINGS)


def _index(spark, rows):
    return spark.createDataFrame([(s, y, 27.0, a) for s, y, a in rows], CLIMATE_INDEX)


def _panel(spark, rows):
    """Enriched rows from (location, date, precip, phase, anomaly)."""
    full = [(d, p, 30.0, 20.0, f"c{loc}", -5.0, -80.0, d.month, d.year, "DJF", ph, a, loc)
            for loc, d, p, ph, a in rows]
    return spark.createDataFrame(full, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def test_thresholds_year_boundary_and_repeated_keys(spark):
    readings = _readings(spark, [
        (1, D(2016, 12, 31), 1.0, 30.0, 20.0, 0),
        (1, D(2017, 1, 1), None, 30.0, 20.0, 0),
        (1, D(2017, 2, 1), float("nan"), 30.0, 20.0, 0),
        (1, D(2017, 3, 1), 2.0, 30.0, 20.0, 0),
        (1, D(2017, 4, 1), 2.0, 30.0, 20.0, 0),
        (1, D(2017, 5, 1), 2.0, 30.0, 20.0, 0),
        (1, D(2017, 6, 1), 2.0, 30.0, 20.0, 0),
        (1, D(2017, 7, 1), 2.0, None, 20.0, 0),
        (1, D(2017, 8, 1), 2.0, 30.0, 20.0, 0),
    ])
    index = _index(spark, [("NDJ", 2016, 0.5), ("DJF", 2017, 0.49), ("JFM", 2017, -0.49),
                           ("FMA", 2017, -0.5), ("MAM", 2017, None), ("AMJ", 2017, float("nan")),
                           ("MJJ", 2017, 1.0), ("MJJ", 2017, 1.0)])
    got = sorted((r.obs_date, r.season, r.season_year, r.phase, r.precip_mm)
                 for r in enrich(readings, index).collect())
    assert got == [
        (D(2016, 12, 31), "NDJ", 2016, "El Nino", 1.0),
        (D(2017, 1, 1), "DJF", 2017, "Neutral", 0.0),
        (D(2017, 2, 1), "JFM", 2017, "Neutral", 0.0),
        (D(2017, 3, 1), "FMA", 2017, "La Nina", 2.0),
        (D(2017, 4, 1), "MAM", 2017, "Neutral", 2.0),
        (D(2017, 5, 1), "AMJ", 2017, "Neutral", 2.0),
        (D(2017, 6, 1), "MJJ", 2017, "El Nino", 2.0),
        (D(2017, 6, 1), "MJJ", 2017, "El Nino", 2.0),
        (D(2017, 8, 1), "JAS", 2017, None, 2.0),
    ]


def test_newest_version_decides_even_when_incomplete(spark):
    readings = _readings(spark, [
        (1, D(2017, 1, 1), 5.0, 30.0, 20.0, 10),   # older, complete
        (1, D(2017, 1, 1), 9.0, None, 20.0, 20),   # newer, missing temperature: day dropped
        (1, D(2017, 1, 2), 1.0, 30.0, 20.0, 30),   # newer
        (1, D(2017, 1, 2), 7.0, 30.0, 20.0, 5),    # older, lands later in the file
        (1, D(2017, 1, 2), 1.0, 30.0, 20.0, 30),   # exact repeat
    ])
    got = [(r.obs_date, r.precip_mm) for r in enrich(readings, _index(spark, [])).collect()]
    assert got == [(D(2017, 1, 2), 1.0)]


def test_wettest_year_keeps_ties(spark):
    panel = _panel(spark, [(1, D(2017, 1, 1), 5.0, None, None), (1, D(2018, 1, 1), 5.0, None, None),
                           (1, D(2019, 1, 1), 4.0, None, None)])
    assert [(r.obs_year, r.total_precip) for r in reports.wettest_year(panel).collect()] == \
        [(2017, 5.0), (2018, 5.0)]


def test_rank_with_gaps_keeps_every_tie(spark):
    rain = [9.0, 8.0, 7.0, 0.0, 0.0, 0.0, 0.0]
    panel = _panel(spark, [(1, D(2017, 1, i + 1), p, None, None) for i, p in enumerate(rain)])
    got = [r.precip_rank for r in rankings.top_days_per_year(panel).collect()]
    assert sorted(got) == [1, 2, 3, 4, 4, 4, 4]


def test_el_nino_mean_compared_unrounded(spark):
    rows = [(1, D(2017, 1, 1), 1.004, "El Nino", 1.0)] + \
           [(2, D(2017, 1, i + 1), 1.0, "La Nina", -1.0) for i in range(3)]
    got = reports.nino_above_global_mean(_panel(spark, rows)).collect()
    assert [(r.location_id, r.avg_precip) for r in got] == [(1, 1.0)]


def test_constant_rain_has_no_day_above_its_mean(spark):
    rows = [(1, D(2017, 1, i + 1), 0.1, None, None) for i in range(10)] + \
           [(2, D(2017, 1, 1), 0.0, None, None), (2, D(2017, 1, 2), 3.0, None, None)]
    got = reports.days_above_location_mean(_panel(spark, rows)).collect()
    assert [(r.location_id, r.n_days) for r in got] == [(2, 1)]


def test_latest_status_of_each_location_lags_the_newest_day(spark):
    rows = [(1, D(2017, 1, 1), 1.0, "Neutral", 0.0), (1, D(2017, 1, 2), 1.0, None, None),
            (2, D(2017, 1, 1), 1.0, "Neutral", 0.0)]
    from rainpanel.plans.panel import latest_per_location
    lag = {r.location_id: (r.last_date, r.days_behind) for r in latest_per_location(_panel(spark, rows)).collect()}
    assert lag == {1: (D(2017, 1, 2), 0), 2: (D(2017, 1, 1), 1)}


def test_frames_span_gaps_and_totals_reset_each_year(spark):
    days = [D(2016, 12, 28), D(2016, 12, 29), D(2016, 12, 31), D(2017, 1, 1), D(2017, 1, 5),
            D(2017, 1, 6), D(2017, 1, 7), D(2017, 1, 9)]
    panel = _panel(spark, [(1, d, float(i + 1), None, None) for i, d in enumerate(days)])
    ma = {r.obs_date: r.moving_avg for r in windows.moving_average(panel).collect()}
    assert ma[D(2016, 12, 28)] == 1.0
    assert ma[D(2017, 1, 9)] == pytest.approx(sum(range(2, 9)) / 7, abs=0.005)
    ytd = {r.obs_date: r.ytd_precip for r in windows.year_to_date_precip(panel).collect()}
    assert ytd[D(2016, 12, 31)] == 6.0 and ytd[D(2017, 1, 1)] == 4.0 and ytd[D(2017, 1, 9)] == 30.0


def test_transitions_skip_unknown_phases(spark):
    rows = [(1, D(2017, 1, 1), 0.0, "Neutral", 0.0), (1, D(2017, 1, 2), 0.0, None, None),
            (1, D(2017, 1, 3), 0.0, "El Nino", 0.7), (1, D(2017, 1, 4), 0.0, "El Nino", 0.7)]
    got = windows.phase_transitions(_panel(spark, rows)).collect()
    assert [(r.obs_date, r.prev_phase, r.new_phase) for r in got] == [(D(2017, 1, 3), "Neutral", "El Nino")]
    ep = sorted((r.obs_date, r.episode_start, r.days_in_phase)
                for r in windows.phase_episodes(_panel(spark, rows)).collect())
    assert ep == [(D(2017, 1, 1), D(2017, 1, 1), 0), (D(2017, 1, 3), D(2017, 1, 3), 0),
                  (D(2017, 1, 4), D(2017, 1, 3), 1)]


def test_empty_panel(spark):
    empty = _panel(spark, []).limit(0)
    cov = reports.coverage(empty).collect()
    assert [(r.n_rows, r.first_date, r.last_date) for r in cov] == [(0, None, None)]
    assert [r.avg_precip for r in reports.period_mean(empty).collect()] == [None]
    assert rankings.wettest_days(empty).count() == 0


def test_nan_anomaly_is_neutral_not_el_nino(spark):
    from rainpanel.functions import phase_of
    df = spark.createDataFrame([(0.5,), (0.49,), (-0.49,), (-0.5,), (None,), (math.nan,)], "a double")
    assert [r.p for r in df.select(phase_of("a").alias("p")).collect()] == \
        ["El Nino", "Neutral", "Neutral", "La Nina", "Neutral", "Neutral"]


def test_profile_of_empty_table_is_zeros(spark):
    from rainpanel.operators.quality import profile_columns

    empty = spark.createDataFrame([], DAILY_READINGS)
    got = profile_columns(empty).collect()
    assert len(got) == len(DAILY_READINGS.fields)
    assert all((r.n_null, r.n_non_null, r.n_rows) == (0, 0, 0) for r in got)
    types = {r.column_name: r.data_type for r in got}
    assert types["obs_date"] == "date" and types["ingested_at"] == "timestamp"


def test_index_revisions_compare_with_previous_holder(spark):
    from rainpanel.operators.climate_index import index_revisions

    def download(name, day, lines):
        at = dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
        return [(name, at, i + 1, v) for i, v in enumerate(["SEAS YR TOTAL ANOM"] + lines)]

    rows = (download("a", 1, ["DJF 2024 26.0 0.5", "JFM 2024 26.0", "FMA 2024 26.0"])
            + download("b", 2, ["DJF 2024 26.0 0.6", "JFM 2024 26.0 0.1"])
            + download("c", 3, ["DJF 2024 26.0 0.6", "JFM 2024 26.0", "FMA 2024 26.0", "MAM 2024 26.0 1.0"]))
    lines = spark.createDataFrame(rows, "source_file string, downloaded_at timestamp, line_no int, value string")
    got = sorted((r.season, r.source_file, r.prev_anomaly, r.anomaly)
                 for r in index_revisions(lines).collect())
    # FMA: null in a and in c (b lacks it) is no change; MAM appears once only
    assert got == [("DJF", "b", 0.5, 0.6), ("JFM", "b", None, 0.1), ("JFM", "c", 0.1, None)]
