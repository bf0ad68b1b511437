"""Backfill, reconciliation, stored reports, lagged correlation and cross-validation.

The small tables here are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from rainpanel import session
from rainpanel.functions import SEASON_LABELS
from rainpanel.operators import backfill, cross_validation, monthly, quality
from rainpanel.plans import climate, fetch, model, storage
from rainpanel.plans import quality as quality_jobs
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS, LOCATIONS
from tests.conftest import assert_same_rows, rows_of

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
JOBS = [
    (fetch.plan_backfill_requests, fetch.PLAN_BACKFILL_REQUESTS_SQL),
    (quality_jobs.reconcile_staged_days, quality_jobs.RECONCILE_STAGED_DAYS_SQL),
    (storage.stored_panel_report, storage.STORED_PANEL_REPORT_SQL),
    (climate.rain_index_lag_correlation, climate.RAIN_INDEX_LAG_CORRELATION_SQL),
    (climate.nino_effect_test, climate.NINO_EFFECT_TEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _readings(spark, rows):
    return spark.createDataFrame([(i, day, rain, 30.0, 20.0, "c", -5.0, -80.0, T0) for i, day, rain in rows], DAILY_READINGS)


def test_periods_without_readings(spark):
    at = lambda i, lat: (i, f"c{i}", lat, -80.0, "UTC", T0)
    places = spark.createDataFrame([at(1, -5.0), at(2, -6.0), at(3, None), at(4, math.nan), at(5, -7.0)], LOCATIONS)
    day = lambda n: dt.date(2020, 2, 27) + dt.timedelta(days=n)  # day(0) to day(4) make the period
    readings = _readings(spark, [(1, day(1), None), (1, day(1), 2.0), (1, day(3), 0.0), (1, day(9), 0.0), (9, day(0), 0.0)]
                         + [(5, day(n), 1.0) for n in range(-1, 6)])
    found = backfill.missing_periods(places, readings, "2020-02-27", "2020-03-02")
    assert rows_of(found.select("location_id", "start_date", "end_date", "n_days")) == [
        (1, day(0), day(0), 1), (1, day(2), day(2), 1), (1, day(4), day(4), 1), (2, day(0), day(4), 5)]


def test_only_missing_days_are_fetched(spark, sf001, scratch):
    asked = fetch.plan_backfill_requests(spark, sf001, "2024-01-01", "2024-12-31", scratch)
    answers = fetch.fetch_missing_days(spark, sf001, "https://weather.invalid/archive", "2024-01-01", "2024-12-31",
                                       lambda request, timeout: (429, "later"), out_dir=scratch)
    periods = asked.selectExpr("location_id", "string(start_date)", "string(end_date)")
    assert rows_of(answers.select("location_id", "start_date", "end_date")) == rows_of(periods)


def test_days_are_compared_by_value(spark):
    day = dt.date(2020, 1, 1)
    of = lambda *rows: spark.createDataFrame([(1, day + dt.timedelta(days=n), *v) for n, v in rows],
                                             "location_id long, obs_date date, precip_mm double, temp_max double, temp_min double")
    staged = of((0, (1.0, 30.0, 20.0)), (1, (1.0, 30.0, 20.0)), (2, (0.0, 30.0, 20.0)))
    raw = of((0, (1.5, 30.0, 20.5)), (2, (-0.0, 30.0, 20.0)), (3, (1.0, 30.0, 20.0)), (4, (1.0, 30.0, 20.0)))
    assert rows_of(quality.reconciliation(quality.compare_days(staged, raw))) == [(1, 2, 1, 0, 1, 1, 2)]


def test_stored_report_waits_for_the_next_store(spark, sf001, sf01, scratch):
    first = rows_of(storage.stored_panel_report(spark, sf001, table="report_test", out_dir=scratch))
    assert rows_of(storage.stored_panel_report(spark, sf01, table="report_test", rebuild=False)) == first
    other = storage.stored_panel_report(spark, sf001, "2020-01-01", "2020-12-31", "report_test", rebuild=False)
    assert [r[:-1] for r in rows_of(other)] == [r[:-1] for r in first] and rows_of(other) != first


def test_rain_that_follows_the_index_two_months_later(spark):
    draw = random.Random(3)
    anomalies = [round(draw.uniform(-2, 2), 2) for _ in range(48)]
    month = lambda n: dt.date(2015 + n // 12, n % 12 + 1, 1)
    index = spark.createDataFrame([(SEASON_LABELS[n % 12], 2015 + n // 12, 27.0, a) for n, a in enumerate(anomalies)], CLIMATE_INDEX)
    rain = [(1, month(n), 10 + anomalies[n - 2]) for n in range(12, 48)] + [(2, month(n), 3.0) for n in range(20)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in monthly.lag_correlation(_readings(spark, rain), index).collect()}
    earlier = np.array(anomalies[10:46]).reshape(3, 12)
    expected = np.corrcoef((earlier - earlier.mean(axis=0)).ravel(), earlier.ravel())[0, 1]
    assert len(found) == 14 and found[1, 2][0] == 36 and found[1, 2][1] == pytest.approx(expected)
    assert all(abs(found[1, lag][1]) < 0.5 for lag in range(7) if lag != 2)
    assert found[2, 0] == (16, None)


def fitted_by_year(rows):
    """A least-squares fit with numpy for every left-out year."""
    found = []
    for year in sorted({r["obs_date"].year for r in rows}):
        train, test = ([r for r in rows if (r["obs_date"].year == year) == out] for out in (False, True))
        places, phases = (sorted({r[c] for r in train}) for c in ("location_id", "phase"))
        design = lambda some: np.array([[r["obs_month"], r["anomaly"], r["temp_max"], r["temp_min"],
                                         *[r["location_id"] == p for p in places], *[r["phase"] == p for p in phases[:-1]]]
                                        for r in some], float)
        scored = [r for r in test if r["location_id"] in places and r["phase"] in phases]
        if not scored:
            found.append((year, 0, len(test), None, None, None))
            continue
        weights = np.linalg.lstsq(design(train), np.array([r["precip_mm"] for r in train]), rcond=None)[0]
        error = design(scored) @ weights - [r["precip_mm"] for r in scored]
        means = {p: np.mean([r["precip_mm"] for r in train if r["location_id"] == p]) for p in places}
        plain = np.mean([abs(means[r["location_id"]] - r["precip_mm"]) for r in scored])
        found.append((year, len(scored), len(test) - len(scored), np.abs(error).mean(), np.sqrt((error ** 2).mean()), plain))
    return found


def test_cross_validation_matches_a_fit_for_each_year(spark, sf001):
    draw = random.Random(8)
    rows = [(draw.choice([1, 2, 3]), dt.date(2010 + n % 5, 1 + n % 12, 1 + n % 28), 1 + n % 12,
             draw.choice(["El Nino", "La Nina", "Neutral"]), draw.uniform(-2, 2), draw.uniform(25, 35), draw.uniform(10, 20),
             draw.expovariate(0.2)) for n in range(600)]
    rows += [(7, dt.date(2012, 5, 1), 5, "Neutral", 0.1, 30.0, 20.0, 1.0), rows[0]]  # a place seen in one year only
    made_up = spark.createDataFrame(rows, "location_id long, obs_date date, obs_month int, phase string, anomaly double, "
                                          "temp_max double, temp_min double, precip_mm double")
    for training in (made_up, model.training_set(spark, sf001), made_up.where("year(obs_date) = 2012"), made_up.limit(0)):
        found = sorted(tuple(r) for r in cross_validation.by_year(training).collect())
        expected = fitted_by_year(training.collect())
        assert [r[:3] for r in found] == [r[:3] for r in expected]
        for got, wanted in zip(found, expected):
            assert got[3:] == (pytest.approx(wanted[3:], rel=1e-6) if wanted[1] else wanted[3:])


def test_a_longer_log_is_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i % 200), T0 + dt.timedelta(hours=i // 400)) for i in range(600)]
    counts = quality.revision_counts(spark.createDataFrame(rows, "location_id long, obs_date date, ingested_at timestamp"))
    assert ", 60), REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [(1, 200, 400, 200, 200)]
