"""Every panel report agrees with its SQL statement at two data sizes and on odd data."""

from __future__ import annotations

import pytest

from rainpanel.plans import panel
from tests.conftest import assert_same_rows

CASES = [
    ("known_phase_days", panel.known_phase_days, panel.KNOWN_PHASE_DAYS_SQL),
    ("slice_days", panel.slice_days, panel.SLICE_DAYS_SQL),
    ("period_days", panel.period_days, panel.PERIOD_DAYS_SQL),
    ("coverage", panel.coverage, panel.COVERAGE_SQL),
    ("location_precip_stats", panel.location_precip_stats, panel.LOCATION_PRECIP_STATS_SQL),
    ("location_phase_stats", panel.location_phase_stats, panel.LOCATION_PHASE_STATS_SQL),
    ("location_period_mean", panel.location_period_mean, panel.LOCATION_PERIOD_MEAN_SQL),
    ("annual_totals", panel.annual_totals, panel.ANNUAL_TOTALS_SQL),
    ("wettest_year", panel.wettest_year, panel.WETTEST_YEAR_SQL),
    ("nino_above_global_mean", panel.nino_above_global_mean, panel.NINO_ABOVE_GLOBAL_MEAN_SQL),
    ("days_above_location_mean", panel.days_above_location_mean, panel.DAYS_ABOVE_LOCATION_MEAN_SQL),
    ("nino_vs_rest", panel.nino_vs_rest, panel.NINO_VS_REST_SQL),
    ("phase_counts", panel.phase_counts, panel.PHASE_COUNTS_SQL),
    ("location_mean", panel.location_mean, panel.LOCATION_MEAN_SQL),
    ("period_mean", panel.period_mean, panel.PERIOD_MEAN_SQL),
    ("monthly_phase_climatology", panel.monthly_phase_climatology, panel.MONTHLY_PHASE_CLIMATOLOGY_SQL),
    ("period_vs_normal", panel.period_vs_normal, panel.PERIOD_VS_NORMAL_SQL),
    ("phase_rain_share", panel.phase_rain_share, panel.PHASE_RAIN_SHARE_SQL),
    ("wettest_days", panel.wettest_days, panel.WETTEST_DAYS_SQL),
    ("preview_rows", panel.preview_rows, panel.PREVIEW_ROWS_SQL),
    ("ranked_location_report", panel.ranked_location_report, panel.RANKED_LOCATION_REPORT_SQL),
    ("top_days_per_year", panel.top_days_per_year, panel.TOP_DAYS_PER_YEAR_SQL),
    ("moving_average", panel.moving_average, panel.MOVING_AVERAGE_SQL),
    ("year_to_date_precip", panel.year_to_date_precip, panel.YEAR_TO_DATE_PRECIP_SQL),
    ("phase_transitions", panel.phase_transitions, panel.PHASE_TRANSITIONS_SQL),
    ("phase_episodes", panel.phase_episodes, panel.PHASE_EPISODES_SQL),
    ("latest_status", panel.latest_status, panel.LATEST_STATUS_SQL),
    ("latest_status_per_location", panel.latest_status_per_location,
     panel.LATEST_STATUS_PER_LOCATION_SQL),
    ("phase_episode_summary", panel.phase_episode_summary, panel.PHASE_EPISODE_SUMMARY_SQL),
    ("dry_spells", panel.dry_spells, panel.DRY_SPELLS_SQL),
    ("phase_rain_anomaly", panel.phase_rain_anomaly, panel.PHASE_RAIN_ANOMALY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_panel_report_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
