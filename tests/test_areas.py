"""Drought index, outlook, filled days, regions and wet events.  The small tables here are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from rainpanel.functions import SEASON_LABELS
from rainpanel.operators import drought, gaps, outlook, regions, wet_events
from rainpanel.plans import areas, climate
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS
from tests.conftest import assert_same_rows, duck_rows, rows_of

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """Rows of (location_id, day, rain, latitude, longitude)."""
    return spark.createDataFrame([(i, day, rain, 30.0, 20.0, "c", lat, lon, T0) for i, day, rain, lat, lon in rows], DAILY_READINGS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(climate.analog_rain_outlook, climate.ANALOG_RAIN_OUTLOOK_SQL),
                                      (areas.regional_wet_events, areas.REGIONAL_WET_EVENTS_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_filled_days_match_sql(spark, odd):
    found = areas.fill_missing_days(spark, odd)
    names, expected = duck_rows(areas.FILL_MISSING_DAYS_SQL, odd)
    assert found.columns == names
    for got, wanted in zip(rows_of(found), expected, strict=True):
        assert got[:3] == wanted[:3]
        assert [v is None for v in got] == [v is None for v in wanted]
        assert [v or 0 for v in got[3:]] == pytest.approx([v or 0 for v in wanted[3:]], abs=2e-6)


def test_nearest_location_fills_a_day(spark):
    day = lambda n: dt.date(2020, 1, 1 + n)
    rows = [(1, day(n), 2.0, 0.0, 0.0) for n in (0, 2, 4)]
    rows += [(i, day(n), 4.0 + 4 * (n == 1), lat, lon) for i, lat, lon in ((9, 0.0, 179.0), (7, 1.0, 0.0), (8, -1.0, 0.0))
             for n in range(3)]
    rows += [(3, day(n), 5.0, math.nan, 0.0) for n in range(5)]
    found = gaps.fill_missing_days(_readings(spark, rows)).orderBy("obs_date").collect()
    # Both neighbours are equally far: the smaller id gives.  Its normal is 16 / 3.
    assert tuple(found[0])[:3] == (1, day(1), 7) and found[0]["distance_km"] == pytest.approx(math.radians(1) * 6371)
    assert found[0]["precip_mm"] == pytest.approx(8 * 2 / (16 / 3)) and found[0]["temp_max"] == pytest.approx(30)
    assert [tuple(r) for r in found[1:]] == [(1, day(3), None, None, None, None, None)]


def test_search_agrees_with_all_distances():
    draw = np.random.default_rng(4)
    lats, lons = np.sort(draw.uniform(-90, 90, 500)), draw.uniform(-180, 180, 500)
    for lat, lon in [(90.0, 0.0), (-90.0, 10.0), *zip(draw.uniform(-90, 90, 200), draw.uniform(-180, 180, 200))]:
        place, km = gaps._nearest(lat, lon, np.arange(500), lats, lons)
        assert km <= gaps.distance_km(lat, lon, lats, lons).min() + gaps.TIE_KM and place < 500


def test_gamma_distribution_against_integration():
    for shape in (0.05, 0.7, 1.0, 5.0, 80.0, 999.0, 1001.0, 50_000.0):
        for x in shape + np.array([-2.5, -1, -1e-5, 0, 0.3, 1, 3]) * math.sqrt(shape):
            if x <= 0:
                continue
            # Simpson's rule over the logarithm, on which the density is smooth.
            log, step = np.linspace(math.log(x) - 40 / shape - 12 / math.sqrt(shape), math.log(x), 200_001, retstep=True)
            density = np.exp(shape * log - np.exp(log) - math.lgamma(shape))
            expected = step / 3 * (density[0] + density[-1] + 4 * density[1::2].sum() + 2 * density[2:-1:2].sum())
            assert drought.gamma_cdf(np.array([shape]), np.array([x]))[0] == pytest.approx(expected, abs=3e-7), (shape, x)
    assert drought.gamma_cdf(np.array([2.0]), np.array([0.0]))[0] == 0


def test_standardized_index(spark):
    draw = random.Random(5)
    rain = {(y, m): draw.expovariate(0.3) for y in range(2000, 2012) for m in range(1, 13)}
    rain |= {(y, m): 0.0 for y in (2003, 2007) for m in (5, 6, 7)}
    del rain[2009, 6]
    rows = [(i, dt.date(y, m, 3), factor * v, 0.0, 0.0) for (y, m), v in rain.items() for i, factor in ((1, 1.0), (2, 2.0))]
    rows += [(3, dt.date(2000 + n // 12, n % 12 + 1, 1), 4.0, 0.0, 0.0) for n in range(36)]
    rows += [(4, dt.date(2000 + n // 12, n % 12 + 1, 1), None, 0.0, 0.0) for n in range(36)]
    found = {tuple(r)[:2]: r for r in drought.standardized_index(_readings(spark, rows)).collect()}
    july = {y: sum(rain[y, m] for m in (5, 6, 7)) / 3 for y in range(2000, 2012) if y != 2009}
    wet = [v for v in july.values() if v > 0]
    spread = math.log(np.mean(wet)) - np.mean(np.log(wet))
    shape = (1 + math.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    for year, value in july.items():
        row, doubled = found[1, dt.date(year, 7, 1)], found[2, dt.date(year, 7, 1)]
        below = drought.gamma_cdf(np.array([shape]), np.array([value * shape / np.mean(wet)]))[0]
        expected = NormalDist().inv_cdf(2 / 11 + 9 / 11 * below)
        assert (row["n_years"], row["precip_3m"], row["spi"]) == (11, pytest.approx(value, abs=1e-8), pytest.approx(expected, abs=1e-6))
        assert doubled["spi"] == pytest.approx(row["spi"], abs=1e-6)
    assert not {(1, dt.date(2009, m, 1)) for m in (6, 7, 8)} & set(found) and (1, dt.date(2009, 9, 1)) in found
    assert all(r["spi"] is None for (i, _), r in found.items() if i > 2) and len([i for i, _ in found if i == 3]) == 34


def test_outlook_ignores_rain_after_the_last_index(spark, odd):
    days, index = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("daily_readings", "climate_index"))
    latest = outlook.past_years(index).first()["latest"]
    before = days.where(days["obs_date"] < latest.replace(day=28) + dt.timedelta(days=4))
    assert rows_of(outlook.rain_outlook(before, index)) == rows_of(outlook.rain_outlook(days, index))


def test_outlook_takes_the_later_of_equally_close_years(spark):
    anomaly = {2020: 1.0, 2019: 0.0, 2018: 2.0, 2017: 1.0, 2016: 5.0}
    index = spark.createDataFrame([(s, y, 27.0, a) for y, a in anomaly.items() for s in SEASON_LABELS], CLIMATE_INDEX)
    rows = [(1, dt.date(y, 2, 5), float(y - 2000), 0.0, 0.0) for y in range(2016, 2021)]
    found = outlook.rain_outlook(_readings(spark, rows), index).collect()
    # The year to December 2020 ran as in 2017, whose next February is that of 2018.
    assert [tuple(r) for r in found] == [(1, 2, dt.date(2021, 2, 1), [2018, 2020, 2019], 19.0, 18.5)]
    assert outlook.rain_outlook(_readings(spark, rows), index.limit(0)).count() == 0


def test_regions(spark):
    draw = np.random.default_rng(2)
    centres = draw.uniform(0, 20, (6, 12))
    rows = [(i, dt.date(2020, m + 1, 1), float(centres[i % 6, m] + draw.normal(0, 0.3)), 0.0, 0.0)
            for i in range(90) for m in range(12 if i < 84 else 5)]
    found = {r[0]: r for r in regions.rain_regions(_readings(spark, rows)).collect()}
    order = sorted(range(6), key=lambda i: -centres[i].mean())
    assert {i: r["region"] for i, r in found.items()} == {i: order.index(i % 6) + 1 for i in range(90)}
    profile = {i: np.array([v for j, _, v, *_ in rows if j == i]) for i in range(90)}
    centre = np.mean([profile[i] for i in range(0, 84, 6)], axis=0)
    for i in (0, 84):
        n = len(profile[i])
        assert found[i]["distance"] == pytest.approx(math.sqrt(((profile[i] - centre[:n]) ** 2).mean()), abs=1e-6)


def test_few_profiles_are_regions_of_their_own(spark):
    rows = [(i, dt.date(2020, m, 1), float(i % 2), 0.0, 0.0) for i in range(4) for m in range(1, 13)]
    assert rows_of(regions.rain_regions(_readings(spark, rows))) == [(0, 2, 0.0), (1, 1, 0.0), (2, 2, 0.0), (3, 1, 0.0)]
    assert rows_of(regions.rain_regions(_readings(spark, rows[:5]))) == [(0, None, None)]
    assert regions.rain_regions(_readings(spark, [])).count() == 0


def test_wet_events_spread_over_corners_and_months(spark):
    month = lambda y, m: dt.date(y, m, 9)
    at = {1: (-5.5, -80.5), 2: (-4.5, -79.5), 3: (-1.5, -80.5), 4: (-5.2, -80.1), 5: (math.nan, -80.5)}
    wet = {(1, 2), (4, 2), (2, 2), (2, 3), (3, 3), (5, 2)}
    rows = [(i, month(y, m), 30.0 if y == 2017 and (i, m) in wet else 1.0, *at[i]) for i in at for y in range(2010, 2020) for m in (2, 3)]
    found = rows_of(wet_events.wet_events(_readings(spark, rows)))
    normal = (9 + 30) / 10
    assert found == [(dt.date(2017, 2, 1), -6, -81, dt.date(2017, 3, 1), 2, 3, round(30 / normal, 6)),
                     (dt.date(2017, 3, 1), -2, -81, dt.date(2017, 3, 1), 1, 1, round(30 / normal, 6))]
    assert wet_events.wet_events(_readings(spark, [])).count() == 0
