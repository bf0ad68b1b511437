"""Phase labels follow the index downloads.  All readings and index lines here are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from rainpanel.operators import changes, labels
from rainpanel.plans import labels as jobs
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS, INDEX_LINES
from rainpanel.sources.published import read_months
from tests.conftest import assert_same_rows, rows_of

T0 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.relabel_after_index_update, jobs.RELABEL_AFTER_INDEX_UPDATE_SQL),
    (jobs.index_coverage_gaps, jobs.INDEX_COVERAGE_GAPS_SQL),
    (jobs.export_panel_changes, jobs.EXPORT_PANEL_CHANGES_SQL)], ids=["relabel", "gaps", "changes"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _days(spark, *days):
    return spark.createDataFrame(
        [(1, day, 1.0, top, 20.0, "c", -5.0, -80.0, T0) for day, top in days], DAILY_READINGS)


def _lines(spark, name, *values):
    return spark.createDataFrame([(name, T0, i, value) for i, value in enumerate(values)], INDEX_LINES)


def test_days_get_the_label_of_each_download(spark, scratch):
    path = f"{scratch}/panel"
    dec, jan, feb = dt.date(2016, 12, 31), dt.date(2017, 1, 1), dt.date(2017, 2, 3)
    labels.store_days(_days(spark, (dec, 30.0), (jan, 30.0), (feb, 30.0), (dt.date(2017, 2, 4), None)), path)

    def apply(name, *values):
        changed = labels.apply_download(spark, path, name, _lines(spark, name, *values))
        rows = read_months(spark, path).select("obs_date", *labels.LABELS).collect()
        return [month.month for month in changed], {r["obs_date"]: tuple(r)[1:] for r in rows}

    unknown = (None, None, None)
    months, rows = apply("a", "SEAS YR TOTAL ANOM", "NDJ 2016 26.0 -0.5", "DJF 2016 27 2")
    assert months == [12] and rows == {dec: ("La Nina", -0.5, "a"), jan: unknown, feb: unknown}
    # a season published late, one revised to a missing value, and one given twice
    late = ("NDJ 2016 26.0", "DJF 2017 27.0 0.7", "JFM 2017 27.0 0.1", "JFM 2017 27.0 0.5")
    months, rows = apply("b", *late)
    assert months == [12, 1, 2] and rows == {
        dec: ("Neutral", None, "b"), jan: ("El Nino", 0.7, "b"), feb: ("El Nino", 0.5, "b")}
    assert apply("b", *late) == ([], rows)
    months, rows = apply("c", "NDJ 2016 26.0", "JFM 2017 27.0 0.5", "JFM 2017 broken")
    assert months == [1] and rows == {
        dec: ("Neutral", None, "b"), jan: (None, None, "c"), feb: ("El Nino", 0.5, "b")}


def test_gaps_count_the_days_left_without_a_phase(spark):
    days = _days(spark, (dt.date(2016, 12, 31), 30.0), (dt.date(2017, 2, 3), 30.0), (dt.date(2017, 2, 4), 30.0))
    lines = _lines(spark, "a", "DJF 2017 27.0").union(_lines(spark, "b", "no numbers"))
    index = spark.createDataFrame([("JFM", 2017, 27.0, None), ("DJF", 2018, 27.0, 1.0)], CLIMATE_INDEX)
    assert rows_of(labels.coverage_gaps(days, lines, index)) == sorted([
        ("a", "NDJ", 2016, 1), ("a", "JFM", 2017, 2), ("b", "NDJ", 2016, 1), ("b", "DJF", 2017, 0),
        ("b", "JFM", 2017, 2), ("climate_index", "NDJ", 2016, 1), ("climate_index", "DJF", 2017, 0)])
    assert labels.coverage_gaps(days.limit(0), lines, index).count() == 0


def test_changes_turn_the_old_panel_into_the_new(spark):
    day = lambda n: dt.date(2026, 10, n)
    at = lambda month, d=1: dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)
    row = lambda n, rain, top, landed: (1, day(n), rain, top, 20.0, "c", -5.0, -80.0, landed)
    readings = spark.createDataFrame([
        row(1, 1.0, 30.0, at(10)), row(2, 1.0, 30.0, at(10)), row(2, 2.0, 30.0, at(11, 5)), row(3, 1.0, 30.0, at(10)),
        row(3, 1.0, None, at(11, 6)), row(4, None, 30.0, at(11, 7)), row(4, 9.0, 30.0, at(12, 2))], DAILY_READINGS)
    line = lambda name, landed, value: (name, landed, 1, value)
    lines = spark.createDataFrame([line("a", at(10), "SON 2026 27.0 0.1"), line("b", at(12, 1), "SON 2026 27.0 0.9")], INDEX_LINES)
    panel = lambda when: changes.panel_as_of(readings, lines, when)
    found = changes.panel_changes(panel("2026-11-01"), panel("2026-12-01"))
    assert rows_of(found) == [(1, day(2), "changed", 2.0, 30.0, 20.0, "Neutral", 0.1),
                              (1, day(3), "removed", None, None, None, None, None),
                              (1, day(4), "added", 0.0, 30.0, 20.0, "Neutral", 0.1)]
    relabelled = changes.panel_changes(panel("2026-12-01"), panel("2026-12-02"))
    assert {(r["obs_date"], r["change"], r["phase"]) for r in relabelled.collect()} == {
        (day(n), "changed", "El Nino") for n in (1, 2, 4)}
    assert changes.panel_changes(panel("2026-09-01"), panel("2026-09-02")).count() == 0
