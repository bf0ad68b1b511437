"""Approximate reports against exact brute-force answers and their error bounds."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from rainpanel.plans import panel, quality
from tests.conftest import duck_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_are_data_values_within_rank_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, rows = duck_rows(panel.ENRICHED_DAYS_SQL + "SELECT location_id, precip_mm FROM enriched", tables_dir)
    values = defaultdict(list)
    for loc, p in rows:
        values[loc].append(p)
    got = panel.approx_precip_quantiles(spark, tables_dir).collect()
    assert {r.location_id for r in got} == set(values)
    for r in got:
        v = sorted(values[r.location_id])
        n = len(v)
        assert r.n_days == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = bisect.bisect_left(v, x) + 1, bisect.bisect_right(v, x)
            assert first <= last, f"{x} is not a value of location {r.location_id}"
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            assert first - slack <= target <= last + slack


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_days_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, exact = duck_rows("SELECT location_id, count(DISTINCT obs_date), count(*) FROM daily_readings "
                         "GROUP BY location_id", tables_dir)
    exact = {loc: (d, n) for loc, d, n in exact}
    got = quality.approx_days_per_location(spark, tables_dir).collect()
    assert {r.location_id for r in got} == set(exact)
    for r in got:
        days, rows = exact[r.location_id]
        assert r.n_rows == rows
        assert abs(r.approx_days - days) <= max(1, 0.05 * days)
