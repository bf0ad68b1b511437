"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from rainpanel.__main__ import JOBS, main


def test_list_and_run(spark, sf001, scratch, capsys):
    assert main(["list"]) == 0
    assert "location_phase_stats" in capsys.readouterr().out.split()
    assert all(callable(f) for f in JOBS.values())
    assert main(["run", "coverage", sf001, "--out", f"{scratch}/coverage"]) == 0
    assert spark.read.parquet(f"{scratch}/coverage").first().n_rows > 0
