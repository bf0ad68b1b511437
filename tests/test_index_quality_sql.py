"""Index and data-quality jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from rainpanel.plans import index, quality
from tests.conftest import assert_same_rows

CASES = [
    ("parse_index_text", index.parse_index_text, index.PARSE_INDEX_TEXT_SQL),
    ("build_climate_index", index.build_climate_index, index.BUILD_CLIMATE_INDEX_SQL),
    ("index_revisions", index.index_revisions, index.INDEX_REVISIONS_SQL),
    ("profile_columns", quality.profile_columns, quality.PROFILE_COLUMNS_SQL),
    ("revision_counts", quality.revision_counts, quality.REVISION_COUNTS_SQL),
    ("season_keys", quality.season_keys, quality.SEASON_KEYS_SQL),
    ("current_readings", quality.upsert_current_readings_snapshot, quality.CURRENT_READINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
