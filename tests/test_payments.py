"""Refunds against a plain pile of purchases, on the odd tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from cardpulse.operators import payments
from cardpulse.plans.context import JobContext

COLUMNS = ("merchant_id", "client_id", "ts", "id", "amt")


def plain_revenue(rows: list[tuple]) -> dict[tuple, list[Decimal]]:
    """booked, sales, returned and unmatched money by merchant and month."""
    out = defaultdict(lambda: [Decimal(0)] * 4)
    piles = defaultdict(list)
    for merchant, client, ts, i, amt in sorted(rows, key=lambda r: (r[2], (r[4] or 0) < 0, r[3])):
        month = (merchant, f"{ts:%Y-%m}")
        sums, pile = out[month], piles[merchant, client]
        out[month] = sums = list(sums)
        sums[0] += amt or 0
        if amt and amt > 0:
            sums[1] += amt
            pile.append([month, amt])
        while amt and amt < 0 and pile:
            taken = min(-amt, pile[-1][1])
            amt += taken
            pile[-1][1] -= taken
            out[pile[-1][0]][2] += taken
            if not pile[-1][1]:
                pile.pop()
        if amt and amt < 0:
            sums[3] -= amt
    return out


def made_up(seed: int) -> list[tuple]:
    dice = random.Random(seed)
    rows = []
    for i in range(3000):
        # one buyer has a third of all rows; many rows share a minute
        client = 1 if i % 3 else dice.randint(2, 40)
        ts = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=60 * dice.randint(0, 24 * 200))
        amt = dice.choice([None, Decimal(0), Decimal(dice.randint(1, 900)) / 100, Decimal(dice.randint(1, 900)) / 100, -Decimal(dice.randint(1, 1500)) / 100])
        rows.append((dice.randint(1, 4), client, ts, i, amt))
    return rows


def check(df) -> None:
    expected = plain_revenue([tuple(r) for r in df.select(*COLUMNS).collect()])
    found = payments.refund_adjusted_revenue(df).collect()
    assert len(found) == len(expected)
    for r in found:
        assert [r.booked_revenue, r.sales, r.returned, r.unmatched] == expected[r.merchant_id, r.year_month]
        assert r.net_revenue == r.sales - r.returned - r.unmatched
    for merchant in {r.merchant_id for r in found}:
        assert sum(r.booked_revenue - r.net_revenue for r in found if r.merchant_id == merchant) == 0


@pytest.mark.parametrize("seed", range(2))
def test_refunds_take_from_the_latest_purchases(spark, seed):
    check(spark.createDataFrame(made_up(seed), "merchant_id long, client_id long, ts timestamp_ntz, id long, amt decimal(18,2)").repartition(8))


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_refunds_of_a_feed(spark, folder, request):
    check(JobContext(spark, request.getfixturevalue(folder)).current(list(COLUMNS)))
