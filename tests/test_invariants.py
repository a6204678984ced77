"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.operators import persona, sales
from cardpulse.plans import jobs, reports
from cardpulse.plans.context import JobContext


def test_monthly_revenue_sums_to_summary(spark, sf001):
    monthly = jobs.monthly_revenue_job(spark, sf001).groupBy("mcc").agg(F.sum("revenue").alias("m"))
    summary = jobs.sales_summary_job(spark, sf001).select("mcc", "revenue")
    bad = monthly.join(summary, "mcc").where(F.col("m") != F.col("revenue")).count()
    assert bad == 0


def test_amount_bands_sum_to_non_null_amounts(spark, sf001):
    ctx = JobContext(spark, sf001)
    bands = sales.amount_bands(ctx.slice()).groupBy("merchant_id").agg(F.sum("txn_count").alias("b"))
    counts = ctx.slice().groupBy("merchant_id").agg(F.count("amt").alias("n"))
    assert bands.join(counts, "merchant_id").where(F.col("b") != F.col("n")).count() == 0


def test_income_distribution_sums_to_100(spark, sf001):
    dist = jobs.income_distribution_job(spark, sf001)
    totals = dist.groupBy("mcc").agg(F.sum("pct").alias("s")).where(F.col("s").isNotNull())
    assert totals.where(F.abs(F.col("s") - 100) > 1e-9).count() == 0


def test_every_merchant_has_three_bands(spark, sf001):
    bands = jobs.amount_bands_job(spark, sf001)
    assert bands.groupBy("merchant_id").count().where(F.col("count") != 3).count() == 0


def test_grouped_form_equals_filtered_form(spark, sf001):
    ctx = JobContext(spark, sf001)
    tx = ctx.slice()
    all_rows = reports.industry_kpis(tx, ctx.period).where(F.col("mcc") == 5411).drop("spend_share_pct").collect()
    alone = reports.industry_kpis(tx.where(F.col("mcc") == 5411), ctx.period).drop("spend_share_pct").collect()
    assert all_rows == alone


def test_history_anchor_equals_period_report(spark, sf001):
    ctx = JobContext(spark, sf001)
    history = reports.industry_kpis_history(ctx.current()).where(F.col("anchor") == "2020-11").drop("anchor")
    single = reports.industry_kpis(ctx.slice(), ctx.period).drop("period_start", "period_end")
    cols = single.columns
    left = sorted(tuple(r) for r in history.select(*cols).collect())
    right = sorted(tuple(r) for r in single.collect())
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y))
            else:
                assert x == y


def test_wallet_percentages_sum_to_100(spark, sf001):
    wallet = jobs.all_industry_wallet_job(spark, sf001)
    sums = wallet.groupBy("base_mcc").agg(F.sum("pct").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100) > 1e-6).count() == 0


def test_top_and_other_keeps_full_denominator(spark, sf001):
    top = jobs.wallet_top_and_other_job(spark, sf001).collect()
    positions = [r["position"] for r in top]
    assert positions[0] == 0 and positions == sorted(positions)
    assert abs(sum(r["pct"] for r in top) - 100) < 1e-6


def test_persona_matches_separate_jobs(spark, sf001):
    p = jobs.industry_persona_job(spark, sf001)
    ages = jobs.avg_age_job(spark, sf001).select("mcc", F.col("avg_age").alias("a"))
    joined = p.join(ages, "mcc")
    assert joined.where(~F.col("avg_age").eqNullSafe(F.col("a"))).count() == 0
    pos = jobs.income_position_job(spark, sf001).select("mcc", F.col("position_pct").alias("q"))
    assert p.join(pos, "mcc").where(F.abs(F.col("position_pct") - F.col("q")) > 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ctx = JobContext(spark, sf001)
    tx = ctx.slice()
    a = sorted(tuple(r) for r in sales.merchant_kpi_table(tx).collect())
    b = sorted(tuple(r) for r in sales.merchant_kpi_table(tx.repartition(3, "client_id")).collect())
    assert a == b
    c = sorted(tuple(r) for r in persona.avg_monthly_spend(tx.repartition(5)).collect())
    d = sorted(tuple(r) for r in persona.avg_monthly_spend(tx).collect())
    assert c == d
