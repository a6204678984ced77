"""Physical plans: filters reach the scan and no Python runs per row."""

from __future__ import annotations

import re
import tempfile


from cardpulse.operators import ingest, sales, slices
from cardpulse.operators.current import current_transactions
from cardpulse.operators.periods import Period, period_slice
from cardpulse.plans import jobs
from cardpulse.sources.raw import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_prunes_month_folders(spark, sf0001):
    base = tempfile.mkdtemp(prefix="plan-")
    ingest.write_month_table(current_transactions(RawTables(spark, sf0001).feed()), base)
    stored = ingest.read_month_table(spark, base)
    plan = _plan(period_slice(stored, Period("2020-11", "last_3_months")))
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_merchant_filter_is_pushed_to_parquet(spark, sf0001):
    base = tempfile.mkdtemp(prefix="plan-")
    ingest.write_month_table(current_transactions(RawTables(spark, sf0001).feed()), base)
    stored = ingest.read_month_table(spark, base)
    plan = _plan(slices.merchant_transactions(stored, 61407))
    assert "PushedFilters: [" in plan and "merchant_id" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = sales.revenue_by_merchant(jobs._ctx(spark, sf0001).slice())
    schema = _plan(df).split("ReadSchema: ")[1].split("\n")[0]
    assert "use_chip" not in schema and "zip" not in schema and "errors" not in schema


def test_no_python_evaluation_in_jobs(spark, sf0001):
    for name in ("merchant_kpi_table", "industry_persona", "all_industry_wallet", "merchant_profile", "card_usage"):
        plan = _plan(getattr(jobs, f"{name}_job")(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_lookup_join_is_broadcast(spark, sf0001):
    plan = _plan(jobs.with_industry_name_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_jobs_on_an_ingested_table_match_jobs_on_the_feed(spark, sf0001):
    from cardpulse.operators import sales as sales_ops
    from cardpulse.plans.context import JobContext

    base = tempfile.mkdtemp(prefix="stored-")
    ingest.ingest_transactions(RawTables(spark, sf0001).feed(), f"{base}/t", f"{base}/q")
    stored = JobContext(spark, sf0001, month_table=f"{base}/t")
    from_feed = JobContext(spark, sf0001)
    plan = _plan(stored.slice())
    assert "PartitionFilters: [" in plan
    a = sorted(tuple(r) for r in sales_ops.merchant_kpi_table(stored.slice()).collect())
    b = sorted(tuple(r) for r in sales_ops.merchant_kpi_table(from_feed.slice()).collect())
    assert a == b


def test_jobs_read_the_month_table_of_the_session(spark, sf0001):
    names = ("sales_summary", "closest_competitors", "market_share_shift", "available_periods")
    base = tempfile.mkdtemp(prefix="stored-")
    ingest.ingest_transactions(RawTables(spark, sf0001).feed(), f"{base}/t", f"{base}/q")
    rows = lambda name, folder: sorted(map(str, getattr(jobs, f"{name}_job")(spark, folder).collect()))
    expected = {name: rows(name, sf0001) for name in names}
    spark.conf.set(jobs.MONTH_TABLE, f"{base}/t")
    try:
        # the folder without exports shows that no job reads the feed
        assert {name: rows(name, base) for name in names} == expected
    finally:
        spark.conf.unset(jobs.MONTH_TABLE)


def test_quality_report_holds_the_lines_of_a_task_once(spark, sf0001):
    plan = _plan(jobs.feed_quality_report_job(spark, sf0001))
    # one hash table by id before the exchange and one after it
    assert len(re.findall(r"HashAggregate\(keys=\[[^\]]*\bid#", plan)) == 2
