"""Streams resume after a crash between a batch's writes and its commit.

The logs here are made up: versions of the same days arrive out of order
across files, some later versions lack a temperature.
"""

from __future__ import annotations

import datetime as dt
import os
from rainpanel.operators.enrich import enrich
from rainpanel.operators.incremental import PanelTables
from rainpanel.operators.versions import latest_versions
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS
from rainpanel.sources.published import read_months
from rainpanel.streaming import readings as readings_stream
from tests.conftest import rows_of

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _rows(spark, rows):
    return spark.createDataFrame(
        [(loc, d, p, tx, 20.0, f"c{loc}", -5.0, -80.0, T0 + dt.timedelta(minutes=m))
         for loc, d, p, tx, m in rows], DAILY_READINGS)


def test_replayed_batch_after_crash_changes_nothing(spark, scratch):
    d1, d2, d3 = dt.date(2017, 1, 30), dt.date(2017, 2, 1), dt.date(2018, 3, 5)
    files = [
        [(1, d1, 1.0, 30.0, 10), (1, d2, 2.0, 30.0, 10), (2, d1, 5.0, 31.0, 10)],
        [(1, d1, 9.0, 30.0, 30), (1, d2, 7.0, 30.0, 5), (2, d3, 0.5, 30.0, 40)],
        [(1, d2, 3.0, None, 50), (2, d1, 6.0, 31.0, 20), (2, d3, 0.5, 30.0, 40)],
    ]
    index = spark.createDataFrame([("DJF", 2017, 27.0, 0.6), ("JFM", 2017, 27.0, -0.7),
                                   ("MAM", 2018, 27.0, 0.0)], CLIMATE_INDEX)
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    tables = PanelTables(f"{scratch}/tables")
    partials = dict(readings_stream.PHASE_COUNTS)

    for rows in files[:2]:
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    readings_stream.run_until_caught_up(spark, landing, tables, checkpoint, index=index, partials=partials)
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    # the last batch is replayed on restart, as after a crash before its commit
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    if os.path.exists(f"{checkpoint}/commits/.{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/.{commits[-1]}.crc")

    _rows(spark, files[2]).coalesce(1).write.mode("append").parquet(landing)
    readings_stream.run_until_caught_up(spark, landing, tables, checkpoint, index=index, partials=partials)

    everything = _rows(spark, [r for rows in files for r in rows])
    assert rows_of(readings_stream.current_readings(spark, tables)) == rows_of(latest_versions(everything))
    expected = enrich(everything, index)
    assert rows_of(read_months(spark, tables.enriched).select(*expected.columns)) == rows_of(expected)
    counts = {r.phase: r.n_days for r in readings_stream.phase_counts(spark, tables).collect()}
    assert counts == {r.phase: r["count"] for r in expected.groupBy("phase").count().collect()}
    # (1, d2) ends with a version lacking a temperature, so the day left the panel
    assert not [r for r in expected.collect() if r.location_id == 1 and r.obs_date == d2]


def test_incremental_stop_and_resume_equals_one_run(spark, scratch):
    from rainpanel.plans.incremental import run_incremental_enrich
    from rainpanel.operators.incremental import read_enriched

    rows = [(loc, dt.date(2017, 1, 1) + dt.timedelta(days=k % 40), float(k % 7), 30.0 if k % 11 else None,
             k * 600) for k in range(120) for loc in (1, 2)]
    log = _rows(spark, rows)
    index = spark.createDataFrame([("DJF", 2017, 27.0, 0.6), ("JFM", 2017, 27.0, -0.7)], CLIMATE_INDEX)
    assert run_incremental_enrich(spark, log, index, f"{scratch}/a", days_per_commit=5, max_commits=2) == 2
    assert run_incremental_enrich(spark, log, index, f"{scratch}/a", days_per_commit=5) > 0
    assert run_incremental_enrich(spark, log, index, f"{scratch}/a", days_per_commit=5) == 0
    got = read_enriched(spark, PanelTables(f"{scratch}/a"))
    assert rows_of(got) == rows_of(enrich(log, index))


def test_batch_that_empties_a_month_clears_it(spark, scratch):
    from rainpanel.operators.incremental import apply_readings, read_enriched

    index = spark.createDataFrame([("DJF", 2017, 27.0, 0.6)], CLIMATE_INDEX)
    tables = PanelTables(f"{scratch}/t")
    d = dt.date(2017, 1, 10)
    apply_readings(_rows(spark, [(1, d, 1.0, 30.0, 0)]), tables, index)
    assert read_enriched(spark, tables).count() == 1
    # a newer version without a temperature removes the only day of January
    apply_readings(_rows(spark, [(1, d, 1.0, None, 5)]), tables, index)
    assert read_enriched(spark, tables).count() == 0
    apply_readings(_rows(spark, [(1, d, 2.0, 30.0, 9)]), tables, index)
    assert [r.precip_mm for r in read_enriched(spark, tables).collect()] == [2.0]


def test_replay_after_crash_between_merge_and_enrichment(spark, scratch):
    from rainpanel.operators.incremental import apply_readings, read_enriched
    from rainpanel.operators.merge import upsert_latest

    index = spark.createDataFrame([("DJF", 2017, 27.0, 0.6), ("JFM", 2017, 27.0, -0.7)], CLIMATE_INDEX)
    tables = PanelTables(f"{scratch}/t")
    first = _rows(spark, [(1, dt.date(2017, 1, 5), 1.0, 30.0, 0), (2, dt.date(2017, 2, 5), 2.0, 30.0, 0)])
    apply_readings(first, tables, index)
    second = _rows(spark, [(1, dt.date(2017, 1, 5), 4.0, 30.0, 9), (1, dt.date(2017, 2, 6), 3.0, 30.0, 9)])
    upsert_latest(second, tables.current)      # the process dies here, before re-enriching
    apply_readings(second, tables, index)      # the batch is replayed after the restart
    expected = enrich(first.unionByName(second), index)
    assert rows_of(read_enriched(spark, tables)) == rows_of(expected)


def test_rerun_rewrites_nothing(spark, scratch):
    from rainpanel.operators.merge import upsert_latest

    path = f"{scratch}/current"
    log = _rows(spark, [(1, dt.date(2017, 1, 5), 1.0, 30.0, 0), (1, dt.date(2017, 3, 5), 2.0, 30.0, 3)])
    upsert_latest(log, path)

    def listing():
        return sorted((root, f, os.path.getmtime(os.path.join(root, f)))
                      for root, _, files in os.walk(path) for f in files)

    before = listing()
    upsert_latest(log, path)
    upsert_latest(log.limit(1), path)
    assert listing() == before


def test_rows_landing_later_on_an_applied_day_are_taken(spark, scratch):
    from rainpanel.operators.incremental import read_enriched
    from rainpanel.plans.incremental import run_incremental_enrich

    index = spark.createDataFrame([("DJF", 2017, 27.0, 0.6)], CLIMATE_INDEX)
    noon = [(1, dt.date(2017, 1, 5), 1.0, 30.0, 720)]
    same_instant = [(2, dt.date(2017, 1, 6), 2.0, 30.0, 720)]
    afternoon = [(1, dt.date(2017, 1, 7), 3.0, 30.0, 900), (1, dt.date(2017, 1, 5), 4.0, 30.0, 901)]
    rows = []
    for landed in (noon, same_instant, afternoon):
        rows += landed
        assert run_incremental_enrich(spark, _rows(spark, rows), index, f"{scratch}/a") == 1
        assert run_incremental_enrich(spark, _rows(spark, rows), index, f"{scratch}/a") == 0
        got = read_enriched(spark, PanelTables(f"{scratch}/a"))
        assert rows_of(got) == rows_of(enrich(_rows(spark, rows), index))


def test_a_stop_around_publishing_loses_no_row(spark, scratch, monkeypatch):
    import pytest

    from rainpanel.operators.merge import upsert_latest
    from rainpanel.sources import published

    path = f"{scratch}/current"
    first = _rows(spark, [(1, dt.date(2017, 1, 5), 1.0, 30.0, 0), (1, dt.date(2017, 3, 5), 2.0, 30.0, 3)])
    second = _rows(spark, [(1, dt.date(2017, 1, 6), 5.0, 30.0, 9), (1, dt.date(2017, 3, 5), 6.0, 30.0, 9)])
    upsert_latest(first, path)

    def stop(*_):
        raise KeyboardInterrupt

    publish = published.publish
    monkeypatch.setattr(published, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert_latest(second, path)  # the new months are written, but not yet live
    assert rows_of(read_months(spark, path).select(*first.columns)) == rows_of(first)

    def publish_and_stop(*args):
        publish(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(published, "publish", publish_and_stop)
    with pytest.raises(KeyboardInterrupt):
        upsert_latest(second, path)
    expected = rows_of(latest_versions(first.unionByName(second)))
    assert rows_of(read_months(spark, path).select(*first.columns)) == expected
    monkeypatch.undo()
    upsert_latest(second, path)
    assert rows_of(read_months(spark, path).select(*first.columns)) == expected
    assert len(published.replaced(spark, path)) == 2  # what the first stop left, and the months before it
