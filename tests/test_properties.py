"""Properties over generated daily logs (values are made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rainpanel.operators import reports, windows
from rainpanel.operators.enrich import clean_days, enrich
from rainpanel.operators.versions import latest_versions
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS
from tests.conftest import rows_of

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
rain = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 400).map(lambda x: x / 4))
temp = st.one_of(st.none(), st.integers(40, 140).map(lambda x: x / 4))
row = st.tuples(st.integers(1, 3), st.integers(0, 800), rain, temp, temp, st.integers(0, 50))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _log(spark, rows):
    full = [(loc, dt.date(2016, 6, 1) + dt.timedelta(days=day), p, tx, tn, "c", -5.0, -80.0,
             T0 + dt.timedelta(minutes=m)) for loc, day, p, tx, tn, m in rows]
    # rows equal in key and landing time must be copies: keep the first of each
    seen, kept = set(), []
    for r in full:
        if (r[0], r[1], r[8]) not in seen:
            seen.add((r[0], r[1], r[8]))
            kept.append(r)
    return spark.createDataFrame(kept, DAILY_READINGS)


def _index(spark):
    labels = ["DJF", "JFM", "FMA", "MAM", "AMJ", "MJJ", "JJA", "JAS", "ASO", "SON", "OND", "NDJ"]
    rows = [(s, y, 27.0, ((i * 7 + y) % 9 - 4) / 4) for y in (2016, 2017, 2018) for i, s in enumerate(labels)]
    return spark.createDataFrame(rows, CLIMATE_INDEX)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_newest_version_and_cleaning_are_idempotent(spark, rows):
    log = _log(spark, rows)
    once = latest_versions(log)
    assert rows_of(latest_versions(once)) == rows_of(once)
    cleaned = clean_days(once)
    assert rows_of(clean_days(cleaned)) == rows_of(cleaned)
    keys = {(r[0], r[1]) for r in log.select("location_id", "obs_date").collect()}
    assert once.count() == len(keys)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_index_join_keeps_rows_on_unique_keys(spark, rows):
    log = _log(spark, rows)
    assert enrich(log, _index(spark)).count() == clean_days(latest_versions(log)).count()


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_last_running_total_equals_annual_total(spark, rows):
    panel = enrich(_log(spark, rows), _index(spark))
    last = {}
    for r in windows.year_to_date_precip(panel).collect():
        k = (r.location_id, r.obs_date.year)
        if k not in last or r.obs_date >= last[k][0]:
            last[k] = (r.obs_date, r.ytd_precip)
    totals = {(r.location_id, r.obs_year): round(r.total_precip, 2)
              for r in reports.annual_totals(panel).collect()}
    assert {k: v[1] for k, v in last.items()} == totals
