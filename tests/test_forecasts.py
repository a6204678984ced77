"""The forecasts on held-out months, and what they may learn from."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cardpulse.operators.forecast import TREND_MONTHS, TRIALS, customer_value_forecast, industry_revenue_forecast
from cardpulse.plans.context import JobContext

COLUMNS = ["client_id", "year", "month", "amt"]


def test_customer_forecast_beats_repeating_the_last_quarter(spark, sf001):
    current = JobContext(spark, sf001).current(COLUMNS)
    spent, first = defaultdict(float), {}
    for client, year, month, amt in current.collect():
        m = year * 12 + month - 1
        spent[client, m] += float(amt or 0)
        first[client] = min(m, first.get(client, m))
    last = max(m for _, m in spent)
    quarter = lambda client, start: sum(spent.get((client, m), 0) for m in range(start, start + 3))
    rows = customer_value_forecast(current).collect()
    assert len(rows) == len({(r.client_id, r.period_start) for r in rows})
    assert {r.client_id for r in rows if r.actual is None} == set(first)
    held_out = {r.client_id: r for r in rows if r.actual is not None}
    assert held_out.keys() == {c for c, m in first.items() if m < last - 2}
    assert all(abs(float(r.actual) - quarter(c, last - 2)) < 0.01 for c, r in held_out.items())
    error = sum(abs(r.expected_spend - float(r.actual)) for r in held_out.values())
    assert error <= 0.9 * sum(abs(quarter(c, last - 5) - float(r.actual)) for c, r in held_out.items())


def test_customer_forecast_uses_nothing_later(spark, sf0001):
    current = JobContext(spark, sf0001).current(COLUMNS).checkpoint()
    held_out = lambda df: {(r.client_id, r.expected_spend) for r in customer_value_forecast(df).where("actual IS NOT NULL").collect()}
    month = F.col("year") * 12 + F.col("month")
    last = current.agg(F.max(month)).first()[0]
    changed = current.withColumn("amt", F.when(month > last - 3, F.col("amt") * -7).otherwise(F.col("amt")).cast("decimal(18,2)"))
    assert held_out(current) == held_out(changed)


def test_customer_forecast_of_short_histories(spark):
    schema = "client_id long, year int, month int, amt decimal(18,2)"
    assert customer_value_forecast(spark.createDataFrame([], schema)).collect() == []
    only = spark.createDataFrame([(1, 2020, 5, None)], schema)
    assert [tuple(r) for r in customer_value_forecast(only).collect()] == [(1, "2020-06", 0.0, None)]


def _forecasts(series: dict[int, dict[int, float]], last: int) -> dict[tuple[int, int], tuple]:
    """(mcc, month) -> months used, slope, forecast and actual revenue, one industry and way after the other."""

    def fit(mcc, target, span, trend):
        first = min(series[mcc])
        start = first if span is None else max(first, target - span)
        x = np.arange(start, target)
        y = np.array([series[mcc].get(m, 0.0) for m in x])
        if trend and len(x) > 1:
            slope, value = np.polyfit(x - target, y, 1)
            return len(x), slope, value
        return len(x), 0.0, y.mean()

    known = lambda target: [mcc for mcc, months in series.items() if min(months) < target]
    miss = lambda target, way: sum(abs(fit(mcc, target, *way)[2] - series[mcc].get(target, 0.0)) for mcc in known(target))
    ways, found = [(span, trend) for span in TREND_MONTHS for trend in (False, True)], {}
    for target in (last, last + 1):
        best = min(ways, key=lambda way: sum(miss(t, way) for t in range(target - TRIALS, target)))
        found |= {(mcc, target): (*fit(mcc, target, *best), series[mcc].get(target, 0.0) if target == last else None) for mcc in known(target)}
    return found


def test_industry_forecast_equals_a_plain_one_and_beats_the_straight_line(spark, sf001):
    current = JobContext(spark, sf001).current(["mcc", "year", "month", "ts", "amt"])
    series = defaultdict(dict)
    for mcc, year, month, amt in current.groupBy("mcc", "year", "month").agg(F.sum("amt")).collect():
        series[mcc][year * 12 + month - 1] = float(amt or 0)
    last = max(m for months in series.values() for m in months)
    expected = _forecasts(series, last)
    index = lambda text: int(text[:4]) * 12 + int(text[5:]) - 1
    rows = {(r.mcc, index(r.forecast_month)): r for r in industry_revenue_forecast(current).collect()}
    assert rows.keys() == expected.keys()
    for key, (months, slope, value, actual) in expected.items():
        row = rows[key]
        assert row.months_used == months
        assert np.allclose([row.slope, row.forecast_revenue], [slope, value], rtol=1e-6, atol=0.011), key
        assert (row.actual_revenue is None) == (actual is None) and abs((row.actual_revenue or 0) - (actual or 0)) < 0.011
    held_out = [r for (_, m), r in rows.items() if m == last]
    line = 0.0
    for r in held_out:
        x = [m for m in series[r.mcc] if m < last]
        y = [series[r.mcc][m] for m in x]
        line += abs((np.polyval(np.polyfit(np.array(x) - last, y, 1), 0) if len(x) > 1 else y[0]) - r.actual_revenue)
    assert sum(abs(r.forecast_revenue - r.actual_revenue) for r in held_out) <= line


def test_industry_forecast_of_short_and_unfinished_histories(spark):
    schema = "mcc int, year int, month int, ts timestamp_ntz, amt decimal(18,2)"
    make = lambda *rows: spark.createDataFrame(rows, "mcc int, day string, amt string").selectExpr(
        "mcc", "year(day) year", "month(day) month", "cast(day as timestamp_ntz) ts", "cast(amt as decimal(18,2)) amt"
    )
    assert industry_revenue_forecast(spark.createDataFrame([], schema)).collect() == []
    one = industry_revenue_forecast(make((1, "2020-04-30", None))).collect()
    assert [tuple(r) for r in one] == [(1, "2020-05", 1, 0.0, 0.0, None)]
    # May has ended nowhere near its last day: it is forecast, and its one sale is not used
    part = industry_revenue_forecast(make((1, "2020-04-30", "8.00"), (1, "2020-05-03", "1.00"), (2, "2020-05-03", "1.00"))).collect()
    assert [tuple(r) for r in part] == [(1, "2020-05", 1, 0.0, 8.0, None)]
