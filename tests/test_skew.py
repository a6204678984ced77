"""Hot keys: one merchant and one client each hold a third of all rows.

The rows are made up for the test. Results must equal a pandas computation
of the same definitions, whatever the partitioning; adaptive execution is
told to treat even small partitions as skewed so its split paths run.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from cardpulse.operators import persona, sales, wallet
from cardpulse.schema import PERIOD_COLUMNS

HOT_MERCHANT = 61407
HOT_CLIENT = 100001


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        third = i % 3
        merchant = HOT_MERCHANT if third == 0 else rng.randint(1, 400)
        client = HOT_CLIENT if third == 1 else rng.randint(2, 900)
        mcc = 5311 if merchant == HOT_MERCHANT else rng.choice([5411, 5812, 5541, 4829])
        ts = dt.datetime(2020, 9, 1) + dt.timedelta(minutes=rng.randint(0, 91 * 24 * 60 - 1))
        amt = None if rng.random() < 0.01 else Decimal(rng.randint(-2000, 40000)) / 100
        city = "ONLINE" if merchant == HOT_MERCHANT else f"City{rng.randint(1, 20)}"
        state = None if city == "ONLINE" else f"S{rng.randint(1, 9)}"
        rows.append((i, ts, amt, merchant, mcc, client, city, state, 200000 + client))
    schema = (
        "id bigint, ts timestamp_ntz, amt decimal(18,2), merchant_id bigint, mcc int, client_id bigint, "
        "merchant_city string, merchant_state string, card_id bigint"
    )
    df = spark.createDataFrame(rows, schema).select(*PERIOD_COLUMNS).repartition(8)
    pdf = pd.DataFrame(rows, columns=PERIOD_COLUMNS)
    pdf["amt"] = pdf["amt"].astype(object)
    saved = {
        k: spark.conf.get(k)
        for k in (
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
    }
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    yield df, pdf
    for k, v in saved.items():
        spark.conf.set(k, v)


def _sum(series):
    vals = [v for v in series if v is not None]
    return sum(vals, Decimal("0.00"))


def test_league_table_with_a_hot_merchant(skewed):
    df, pdf = skewed
    got = {(r["mcc"], r["merchant_id"]): r for r in sales.merchant_kpi_table(df).collect()}
    for (mcc, merchant), grp in pdf.groupby(["mcc", "merchant_id"]):
        row = got[(mcc, merchant)]
        assert row["revenue"] == _sum(grp["amt"])
        assert row["buyers"] == grp["client_id"].nunique()
        assert row["txn_count"] == grp["amt"].notna().sum()


def test_customer_value_with_hot_keys(skewed):
    df, pdf = skewed
    got = {r["merchant_id"]: r for r in sales.customer_value(df).collect()}
    hot = pdf[pdf["merchant_id"] == HOT_MERCHANT]
    expected = float(_sum(hot["amt"])) / hot["client_id"].nunique()
    assert got[HOT_MERCHANT]["buyers"] == hot["client_id"].nunique()
    assert abs(got[HOT_MERCHANT]["customer_value"] - expected) < 1e-9 * max(1, abs(expected))


def test_monthly_spend_with_a_hot_client(skewed):
    df, pdf = skewed
    got = {r["mcc"]: r for r in persona.avg_monthly_spend(df).collect()}
    pdf = pdf.assign(ym=pdf["ts"].dt.strftime("%Y-%m"))
    for mcc, grp in pdf.groupby("mcc"):
        ratios = [float(_sum(g["amt"])) / g["ym"].nunique() for _, g in grp.groupby("client_id")]
        expected = int(sum(ratios) / len(ratios) * 100) / 100
        assert got[mcc]["buyers"] == len(ratios)
        assert abs(got[mcc]["avg_monthly_spend"] - expected) <= 0.01


def test_all_industry_wallet_with_a_hot_client(spark, skewed):
    df, pdf = skewed
    lookup = spark.createDataFrame([("5411", "Grocery")], "mcc_code string, description string")
    got = {(r["base_mcc"], r["mcc"]): r for r in wallet.all_industry_wallet(df, lookup).collect()}
    pdf = pdf.assign(ym=pdf["ts"].dt.strftime("%Y-%m"))
    months = pdf.groupby("client_id")["ym"].nunique()
    spend = {k: float(_sum(g["amt"])) for k, g in pdf.groupby(["client_id", "mcc"])}
    codes = pdf.groupby("client_id")["mcc"].apply(set)
    for base in pdf["mcc"].unique():
        cohort = [c for c, s in codes.items() if base in s]
        for mcc in pdf["mcc"].unique():
            ratios = [spend[(c, mcc)] / months[c] for c in cohort if (c, mcc) in spend]
            if ratios:
                row = got[(base, mcc)]
                assert row["buyers"] == len(ratios)
                assert abs(row["monthly_avg"] - sum(ratios) / len(ratios)) < 1e-6


def test_a_huge_group_of_copies_collapses_before_the_shuffle(spark):
    from cardpulse.operators.current import current_rows_where, current_transactions
    from cardpulse.operators.periods import Period, in_period, raw_text_may_fall_in
    from cardpulse.schema import FEED_SCHEMA

    received = dt.datetime(2020, 10, 2, 9, 0)

    def line(id_, amount):
        return (id_, "2020-10-02 08:00", 7, 8, amount, "Chip Transaction", 9, "Reno", "NV", 89501.0, 5411, None, received)

    # Made-up feed: one line repeated until it is a third of all lines.
    rows = [line(1, "$10.00")] * 1500 + [line(i, f"${i}.00") for i in range(2, 3002)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(8)
    current = current_transactions(feed, ["id", "amt"])
    assert current.count() == 3001
    assert current.where("id = 1").collect()[0]["amt"] == Decimal("10.00")
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    period = Period("2020-11", "last_3_months")
    sliced = current_rows_where(feed, in_period(period), raw_text_may_fall_in(period), ["id", "amt"])
    assert sliced.count() == 3001 and sliced.where("id = 1").count() == 1
