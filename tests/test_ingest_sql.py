"""Ingest jobs agree with their SQL statements on clean and odd data."""

from __future__ import annotations

import pytest

from rainpanel.plans import ingest
from tests.conftest import assert_same_rows

CASES = [
    ("quarantine_bad_documents", ingest.quarantine_bad_documents, ingest.REJECTED_FETCHES_SQL),
    ("build_daily_weather", ingest.build_daily_weather, ingest.DAILY_WEATHER_SQL),
    ("land_weather_documents", ingest.land_weather_documents, ingest.LANDED_DOCUMENTS_SQL),
    ("run_ingest", ingest.run_ingest, ingest.RUN_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
