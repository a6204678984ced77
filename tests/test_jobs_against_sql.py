"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck

from cardpulse.plans import jobs
from cardpulse.plans.duckdb_sql import STATEMENTS

SLOW = {"stream_ingest_transactions", "stream_monthly_merchant_revenue", "stream_daily_industry_revenue", "stream_late_lines"}
FAST = sorted(set(STATEMENTS) - SLOW)


def _check(spark, data_dir: str, name: str) -> None:
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    con = duck(data_dir)
    rel = con.sql(STATEMENTS[name])
    assert df.columns == rel.columns, f"{df.columns} vs {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)


@pytest.mark.parametrize("name", FAST)
def test_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", FAST)
def test_matches_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_streams_match_sql(spark, sf0001, name):
    _check(spark, sf0001, name)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_streams_match_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
