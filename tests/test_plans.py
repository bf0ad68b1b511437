"""Physical plans: the joins, pushdowns and absence of Python the jobs rely on."""

from __future__ import annotations

from rainpanel.operators.enrich import add_season_keys, clean_days, join_index
from rainpanel.operators.versions import latest_versions
from rainpanel.sources.tables import read_table
from rainpanel.plans import panel, quality


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_index_join_is_broadcast(spark, sf001):
    plan = _plan(panel.enriched_days(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_large_index_takes_a_shuffled_join(spark, sf001):
    readings = read_table(spark, sf001, "daily_readings")
    days = add_season_keys(clean_days(latest_versions(readings)))
    index = read_table(spark, sf001, "climate_index")
    joined = join_index(days, index, broadcast_max_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = _plan(panel.period_days(spark, sf001))
    assert "PushedFilters: [IsNotNull(obs_date), GreaterThanOrEqual(obs_date,2023-01-01)" in plan


def test_year_slice_is_a_date_range(spark, sf001):
    plan = _plan(panel.slice_days(spark, sf001))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line and "daily_readings" in line]
    assert pushed and "GreaterThanOrEqual(obs_date,2016-01-01)" in pushed[0]
    assert "LessThanOrEqual(obs_date,2016-12-31)" in pushed[0]
    assert "EqualTo(location_id,1000000000000)" in pushed[0]


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(quality.approx_days_per_location(spark, sf001))
    assert "ReadSchema: struct<location_id:bigint,obs_date:date>" in plan


def test_newest_version_limits_before_the_shuffle(spark, sf001):
    plan = _plan(panel.enriched_days(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_panel_jobs(spark, sf001):
    for job in (panel.location_phase_stats, panel.moving_average, panel.phase_episodes,
                panel.ranked_location_report, panel.latest_status_per_location):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
