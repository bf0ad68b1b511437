"""Storage layouts: contents, replacement rules and pruning in the plan."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rainpanel import session
from rainpanel.functions import month_start
from rainpanel.operators.incremental import PanelTables, apply_readings
from rainpanel.operators.merge import upsert_latest
from rainpanel.operators.versions import DAY_KEY, latest_versions
from rainpanel.plans import quality, storage
from rainpanel.schemas import CLIMATE_INDEX, DAILY_READINGS
from rainpanel.sources import layouts
from rainpanel.sources.published import PARTITION, deal_by_month, read_months
from tests.conftest import assert_same_rows, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_build_enriched_round_trip(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    out = storage.build_enriched(spark, tables_dir, scratch)
    assert_same_rows(out, storage.BUILD_ENRICHED_SQL, tables_dir)


def test_read_by_location_prunes_to_one_folder(spark, sf001, scratch):
    storage.build_enriched(spark, sf001, scratch)
    one = layouts.read_by_location(spark, f"{scratch}/enriched", 1000000000000)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(location_id" in plan
    assert one.select("location_id").distinct().collect() == [(1000000000000,)]
    assert layouts.read_by_location(spark, f"{scratch}/enriched", 42).count() == 0


def test_panel_by_location_is_replaced_whole_with_one_file_a_location(spark, scratch):
    def panel(locations):
        rows = [(dt.date(2020, 1, day), 1.5, None, float("nan"), "a", 0.0, 0.0, 1, 2020, "DJF", None, None, location)
                for location in locations for day in range(1, 4)]
        return spark.createDataFrame(rows, layouts.ENRICHED_SCHEMA)

    root = f"{scratch}/panel"
    layouts.write_by_location(panel([1, 2]), root)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        layouts.write_by_location(panel([2, None]), root)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {p.name for p in Path(root).glob("location_id=*")} == {"location_id=2", "location_id=__HIVE_DEFAULT_PARTITION__"}
    assert [p.name for p in Path(root, "location_id=2").iterdir()] == [layouts.DAYS_NAME]
    assert Path(root, "_SUCCESS").exists()
    assert rows_of(layouts.read_by_location(spark, root)) == rows_of(panel([2, None]))


def test_optimized_table_contents_and_month_pruning(spark, sf001, scratch):
    out = storage.write_optimized_table(spark, sf001, "opt_test", scratch)
    assert_same_rows(out, storage.WRITE_OPTIMIZED_TABLE_SQL, sf001)
    again = storage.write_optimized_table(spark, sf001, "opt_test", scratch + "/again")
    assert rows_of(again) == rows_of(out)
    q1 = layouts.read_optimized(spark, "opt_test", "2023-01-01", "2023-03-31")
    plan = q1._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    months = {r[0] for r in q1.select("month_start").distinct().collect()}
    assert months <= {dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)}


def test_snapshots_replace_only_their_date(spark, sf001, scratch):
    out = storage.write_snapshot(spark, sf001, out_dir=scratch)
    assert_same_rows(out, storage.WRITE_SNAPSHOT_SQL, sf001)
    # publishing 2027-01-09 again with no rows empties that date and only that date
    empty = out.drop("ingest_date").limit(0)
    layouts.write_snapshot(empty, scratch, "current_daily", "2027-01-09")
    left = spark.read.parquet(f"{scratch}/current_daily")
    assert {r[0] for r in left.select("ingest_date").distinct().collect()} == {dt.date(2027, 1, 1)}


def test_upsert_keeps_newest_version_in_any_order(spark, sf001, scratch):
    readings = spark.read.parquet(f"{sf001}/daily_readings.parquet")
    path = f"{scratch}/current"
    # newest versions first, older ones after: the older ones must change nothing
    cut = readings.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    upsert_latest(readings.where(F.col("ingested_at") >= cut), path)
    upsert_latest(readings.where(F.col("ingested_at") < cut), path)
    upsert_latest(readings, path)
    table = read_months(spark, path).select(*readings.columns)
    assert_same_rows(table, quality.CURRENT_READINGS_SQL, sf001)


def test_upsert_current_readings_job(spark, odd, scratch):
    out = storage.upsert_current_readings(spark, odd, scratch)
    assert_same_rows(out, quality.CURRENT_READINGS_SQL, odd)


def test_period_mean_same_on_both_layouts(spark, sf001, scratch):
    from rainpanel.operators import reports
    from rainpanel.plans import panel

    storage.write_optimized_table(spark, sf001, "opt_period", scratch)
    optimized = layouts.read_optimized(spark, "opt_period", "2023-01-01", "2023-03-31")
    full = panel.enriched_days(spark, sf001)
    a = reports.period_mean(full, "2023-01-01", "2023-03-31").first()[0]
    b = reports.period_mean(optimized, "2023-01-01", "2023-03-31").first()[0]
    assert a == b


def test_a_merge_moves_stored_rows_once(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), 1), (1, dt.date(2020, 1, 2), 2), (2, dt.date(2020, 2, 1), 1)],
        "location_id long, obs_date date, ingested_at int").withColumn(PARTITION, month_start("obs_date"))
    merged = latest_versions(deal_by_month(rows), (PARTITION, *DAY_KEY))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.location_id, r.ingested_at) for r in merged.collect()) == [(1, 2), (2, 1)]


def test_a_larger_merge_is_shared_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    landed = dt.datetime(2020, 2, 1)
    rows = [(i, dt.date(2020, 1, 1 + i % 28), 1.0, 2.0, 1.0, "a", 0.0, 0.0, landed) for i in range(1000)]
    batch = spark.createDataFrame(rows, DAILY_READINGS)
    index = spark.createDataFrame([("DJF", 2020, 27.0, 0.6)], CLIMATE_INDEX)
    tables = PanelTables(scratch)
    apply_readings(batch, tables, index)
    for path in (tables.current, tables.enriched):
        stored = read_months(spark, path)
        assert stored.count() == 1000
        assert len(stored.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
