"""Jobs that no SQL statement describes, checked against brute-force versions."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from cardpulse.operators.current import current_transactions
from cardpulse.plans import jobs
from cardpulse.sources.raw import RawTables


def test_approx_distinct_buyers_within_bound(spark, sf001):
    est = jobs.approx_distinct_buyers_job(spark, sf001)
    cur = current_transactions(RawTables(spark, sf001).feed())
    exact = cur.groupBy("merchant_id", F.date_format("ts", "yyyy-MM").alias("year_month")).agg(
        F.count_distinct("client_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    joined = est.join(exact, ["merchant_id", "year_month"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("buyers_est").isNull()).count() == 0
    bound = F.greatest(F.lit(2.0), F.col("exact") * 0.05)
    assert joined.where(F.abs(F.col("buyers_est") - F.col("exact")) > bound).count() == 0
    assert joined.where(F.col("txn_count") != F.col("n")).count() == 0


def test_approx_ticket_quantiles_within_rank_bound(spark, sf001):
    rows = {r["mcc"]: r for r in jobs.approx_ticket_quantiles_job(spark, sf001).collect()}
    cur = current_transactions(RawTables(spark, sf001).feed()).where(F.col("amt").isNotNull())
    amounts = defaultdict(list)
    for r in cur.select("mcc", "amt").collect():
        amounts[r["mcc"]].append(r["amt"])
    assert set(rows) == set(amounts)
    for mcc, values in amounts.items():
        values.sort()
        n = len(values)
        assert rows[mcc]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = rows[mcc][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (mcc, col, v)
            slack = max(1.0, 0.01 * n)
            assert any(abs(r - q * n) <= slack for r in ranks) or (min(ranks) <= q * n + slack and max(ranks) >= q * n - slack)


def _german(value, suffix=""):
    if value is None:
        return "n/a"
    d = Decimal(float(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    text = f"{abs(d):,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
    return ("-" if d < 0 else "") + text + suffix


def test_format_report_matches_python_formatting(spark, sf001):
    exported = sorted(jobs.format_report_job(spark, sf001).collect(), key=lambda r: r["rank"])
    table = jobs.merchant_kpi_table_job(spark, sf001).where(F.col("mcc") == 5411)
    expected = sorted(table.collect(), key=lambda r: r["rank"])
    assert len(exported) == len(expected)
    for e, t in zip(exported, expected):
        assert e["merchant_id"] == t["merchant_id"]
        assert e["revenue"] == _german(t["revenue"], " $")
        assert e["avg_ticket"] == _german(t["avg_ticket"], " $")
        assert e["txn_per_buyer"] == _german(t["txn_per_buyer"])
        assert e["txn_count"] == str(t["txn_count"]) and e["buyers"] == str(t["buyers"])


def test_csv_round_trip_keeps_rows_and_nulls(spark, sf0001):
    report = jobs.csv_to_parquet_job(spark, sf0001).collect()
    raw = RawTables(spark, sf0001)
    for name in ("card_txn", "card_holder", "card_account"):
        source = raw.table(name)
        rows = [r for r in report if r["table_name"] == name]
        assert [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])] == source.columns
        assert {r["rows"] for r in rows} == {source.count()}
        for r in rows:
            assert r["nulls"] == source.where(F.col(r["column_name"]).isNull()).count(), (name, r["column_name"])
            if r["column_name"] in ("id", "client_id", "cvv", "mcc", "credit_score"):
                assert r["inferred_type"] in ("int", "bigint")


def test_clean_raw_tables_verdicts(spark, sf0001):
    rows = {(r["table_name"], r["column_name"]): r for r in jobs.clean_raw_tables_job(spark, sf0001).collect()}
    assert rows[("card_holder", "per_capita_income")]["converted"]
    assert rows[("card_account", "credit_limit")]["verdict"] == "single"
    assert not rows[("card_txn", "id")]["converted"]
    assert all(r["nulled"] == 0 for r in rows.values() if not r["converted"])


def test_customer_segments_cover_known_buyers(spark, sf0001):
    seg = jobs.customer_segments_job(spark, sf0001)
    holders = RawTables(spark, sf0001).holders().select(F.col("id").alias("client_id"))
    buyers = current_transactions(RawTables(spark, sf0001).feed()).select("client_id").distinct()
    known = buyers.join(holders, "client_id").count()
    assert seg.count() == known
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0


def test_dashboard_refresh_has_every_view(spark, sf001):
    views = {r["view"] for r in jobs.dashboard_refresh_job(spark, sf001).select("view").distinct().collect()}
    assert {"industry_kpis", "merchant_profile", "wallet_top_and_other", "industry_persona", "top_states"} <= views


def test_dashboard_shows_the_merchants_own_months(spark, sf0001):
    views = jobs.dashboard_refresh_job(spark, sf0001).where("view = 'merchant_monthly_revenue'").select("payload").collect()
    shown = {(row["year_month"], round(row["revenue"], 2)) for row in (json.loads(v.payload) for v in views)}
    months = jobs.monthly_merchant_revenue_job(spark, sf0001).where("merchant_id = 61407").groupBy("year_month").agg(F.sum("revenue").alias("revenue"))
    assert shown == {(r.year_month, float(r.revenue)) for r in months.collect()} and len(shown) == 3
