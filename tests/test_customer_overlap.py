"""Competitors, sales cube, cohorts and share shifts on rows made up for the test, with clients that buy everywhere."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import cohorts, competitors, cube, ingest, market
from cardpulse.operators.periods import Period
from cardpulse.plans import reports
from cardpulse.plans.context import JobContext


def plain_competitors(visits: set[tuple[int, int, int]], k: int) -> set[tuple]:
    buyers = defaultdict(set)
    for mcc, merchant, client in visits:
        buyers[mcc, merchant].add(client)
    out = set()
    for (mcc, a), own in buyers.items():
        scored = [(-len(own & other) / len(own | other), -len(own & other), b) for (m, b), other in buyers.items() if m == mcc and b != a and own & other]
        for rank, (overlap, shared, b) in enumerate(sorted(scored)[:k], 1):
            out.add((mcc, a, rank, b, -shared, len(own), len(buyers[mcc, b]), -overlap))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_competitors_with_clients_that_buy_everywhere(spark, seed):
    dice = random.Random(seed)
    # most merchants are known to few clients, some only to those that buy nearly everywhere
    visits = {(mcc, dice.randint(1, 60), int(dice.paretovariate(0.7))) for mcc in (1, 2) for _ in range(150)}
    visits |= {(1, m, -1) for m in range(1, 61)} | {(1, m, -2) for m in range(1, 61, 2)} | {(1, m, -3) for m in range(40, 80)}
    rows = spark.createDataFrame(sorted(visits) * 2, "mcc int, merchant_id long, client_id long").repartition(8)
    expected = plain_competitors(visits, 4)
    for busy in (2, 5, 1000):
        found = competitors.closest_competitors(rows, k=4, busy_client=busy).collect()
        assert len(found) == len(expected)
        assert {tuple(r) for r in found} == expected


@pytest.fixture(scope="module")
def sales(spark):
    dice = random.Random(9)
    rows = []
    for i in range(3000):
        ts = dt.datetime(2019, 1, 1) + dt.timedelta(minutes=dice.randint(0, 24 * 31 * 24 * 60))
        client = 1 if i % 3 == 0 else dice.randint(2, 60)
        state = dice.choice([None, "CA", "NV", "all", ""])
        amt = None if dice.random() < 0.05 else Decimal(dice.randint(-900, 9000)) / 100
        rows.append((i, ts, amt, client, dice.randint(1, 30), "ONLINE" if state is None else "Reno", state, dice.choice([5411, 5812])))
    names = "id long, ts timestamp_ntz, amt decimal(18,2), client_id long, merchant_id long, merchant_city string, merchant_state string, mcc int"
    return spark.createDataFrame(rows, names).withColumns({"year": F.year("ts"), "month": F.month("ts")}).repartition(8)


def test_cube_adds_up(sales):
    rows = cube.sales_cube(sales).collect()
    found = {(r.year_month, r.mcc, r.merchant_state): r for r in rows}
    assert len(found) == len(rows)
    months = {k[0] for k in found if k[0]}
    for month in [*months, None]:
        parts = [found[month, mcc, None] for mcc in (5411, 5812) if (month, mcc, None) in found]
        total = found[month, None, None]
        assert (total.revenue, total.txn_count) == (sum(r.revenue for r in parts), sum(r.txn_count for r in parts))
        assert max(r.buyers for r in parts) <= total.buyers <= sum(r.buyers for r in parts)
    everything = found[None, None, None]
    pdf = sales.toPandas()
    assert (everything.txn_count, everything.buyers, everything.merchants) == (len(pdf), pdf.client_id.nunique(), pdf.merchant_id.nunique())
    # sales without a state count in no state, and a state may be called anything
    assert sum(r.txn_count for k, r in found.items() if k[0] is None and k[1] is None and k[2] is not None) == pdf.merchant_state.notna().sum()


def test_cube_counts_everyone_once_in_each_subset(sales):
    pdf = sales.toPandas().assign(year_month=lambda d: d.ts.dt.strftime("%Y-%m"))
    rows = cube.sales_cube(sales)
    expected = {(None, None, None): (pdf.client_id.nunique(), pdf.merchant_id.nunique())}
    for n in (1, 2, 3):
        for kept in combinations(cube.DIMENSIONS, n):
            for key, group in pdf.groupby(list(kept)):
                named = dict(zip(kept, key))
                expected[tuple(named.get(d) for d in cube.DIMENSIONS)] = (group.client_id.nunique(), group.merchant_id.nunique())
    assert {(r.year_month, r.mcc, r.merchant_state): (r.buyers, r.merchants) for r in rows.collect()} == expected
    # only sums are copied to the subtotals, never a row per buyer or merchant
    copied = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand [" in line]
    assert copied and not any("client_id#" in line or "merchant_id#" in line for line in copied)


def test_kpi_history_keeps_sums_and_no_clients(sales, monkeypatch):
    kept, checkpoint = [], type(sales).checkpoint
    monkeypatch.setattr(type(sales), "checkpoint", lambda self, eager=True: kept.append(checkpoint(self, eager)) or kept[-1])
    # clients that pause for up to a year
    rows = sales.where("client_id = 1 OR (month + client_id) % 4 = 0 OR year = 2020 AND client_id > 50")
    found = {(r.anchor, r.mcc): r for r in reports.industry_kpis_history(rows).collect()}
    # whatever the number of clients: an industry and month has a row for each of 3 x 3 distances to the last purchases
    assert kept and all(k.groupBy("mcc", "m_idx").count().where("count > 9").isEmpty() and "client_id" not in k.columns for k in kept)
    pdf = rows.toPandas().assign(m=lambda d: d.year * 12 + d.month - 1)
    expected = {}
    for anchor in pdf.m.unique():
        period = pdf[pdf.m.between(anchor - 2, anchor)]
        average = float(sum(period.amt.dropna())) / period.client_id.nunique()
        for mcc, group in period.groupby("mcc"):
            buyers, revenue = group.client_id.nunique(), sum(group.amt.dropna())
            expected[f"{anchor // 12:04d}-{anchor % 12 + 1:02d}", mcc] = (buyers, revenue, pytest.approx(100 * float(revenue) / buyers / average))
    assert {k: (r.buyers, r.revenue, r.spend_share_pct) for k, r in found.items()} == expected


def test_cohorts_start_complete_and_add_up(sales):
    rows = cohorts.cohort_lifetime_value(sales).collect()
    assert all(r.active_buyers == r.cohort_size and r.retained_pct == 100 for r in rows if r.age_months == 0)
    assert {(r.mcc, r.cohort) for r in rows} == {(r.mcc, r.cohort) for r in rows if r.age_months == 0}
    for code, total in sales.groupBy("mcc").agg(F.sum("amt")).collect():
        assert sum(r.revenue for r in rows if r.mcc == code) == total
    last = max((r for r in rows if r.mcc == 5411 and r.cohort == "2019-01"), key=lambda r: r.age_months)
    spent = sum(r.revenue for r in rows if r.mcc == 5411 and r.cohort == "2019-01")
    assert last.lifetime_value == pytest.approx(float(spent) / last.cohort_size)


def test_exchanged_periods_exchange_the_columns(sales):
    now, before = (sales.where(F.col("year") == y) for y in (2020, 2019))
    before = before.where("merchant_id > 3")
    other = {"mcc": "prev_mcc", "revenue": "prev_revenue", "share_pct": "prev_share_pct", "new_buyers": "lost_buyers"}
    other |= {b: a for a, b in other.items()}
    forth = market.market_share_shift(now, before)
    back = market.market_share_shift(before, now)
    back = back.toDF(*(other.get(c, c) for c in back.columns)).select(*forth.columns)
    assert sorted(map(str, forth.collect())) == sorted(map(str, back.collect()))
    assert forth.where("merchant_id <= 3 AND prev_mcc IS NULL AND prev_revenue = 0 AND kept_buyers = 0 AND lost_buyers = 0").count() == 3


def test_share_shift_reads_only_its_months(spark, sales, tmp_path):
    full = sales.withColumns({c: F.lit(None) for c in ("amount_unparsed", "card_id", "use_chip", "zip", "errors", "received_at")})
    ingest.write_month_table(full, str(tmp_path))
    slices = [JobContext(spark, "", Period(a, "last_3_months"), str(tmp_path)).slice() for a in ("2020-11", "2019-11")]
    plan = market.market_share_shift(*slices)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert scans and all("year" in line.split("PartitionFilters: [")[1].split("]")[0] for line in scans)
    assert {f"{r.y}-{r.m:02d}" for s in slices for r in s.select(F.year("ts").alias("y"), F.month("ts").alias("m")).distinct().collect()} == {
        f"{y}-{m:02d}" for y in (2019, 2020) for m in (9, 10, 11)
    }
