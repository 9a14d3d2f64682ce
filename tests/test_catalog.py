"""The job catalog and the command line."""

from __future__ import annotations

from hearthwatch.__main__ import main
from hearthwatch.catalog import all_jobs, describe


def test_catalog_lists_every_job_with_a_description():
    jobs = all_jobs()
    assert {"fact_telemetry_hourly", "refresh_warehouse", "stream_open_alerts"} <= set(jobs)
    assert all(describe(name) for name in jobs)


def test_command_line_runs_a_report(spark, sf_small, capsys):
    main(["run", "alert_summary", sf_small, "--show", "3"])
    out = capsys.readouterr().out
    assert "security_level" in out and "alert_count" in out
