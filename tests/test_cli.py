"""The command-line runner finds every job."""

from __future__ import annotations

from cardpulse.__main__ import available_jobs


def test_cli_lists_the_jobs():
    jobs = available_jobs()
    assert {"merchant_kpi_table", "ingest_transactions", "stream_late_lines", "dashboard_refresh"} <= set(jobs)
    assert len(jobs) >= 70
