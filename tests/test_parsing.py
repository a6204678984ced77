"""Golden cases for the text parsers, classes and periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardpulse.functions.classes import card_type_group, income_class, score_band, title_case
from cardpulse.functions.parsing import parse_amount, purchase_time, trunc2
from cardpulse.functions.units import cell_unit, strip_unit
from cardpulse.operators.periods import Period


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


AMOUNTS = [
    ("$14.57", Decimal("14.57")),
    ("$-77.00", Decimal("-77.00")),
    ("-$77.00", Decimal("-77.00")),
    ("  $34.85 ", Decimal("34.85")),
    ("12.00 USD", Decimal("12.00")),
    ("$0.00", Decimal("0.00")),
    ("$1,234.56", None),
    ("$1,234", None),
    ("$12,5", Decimal("12.50")),
    ("abc", None),
    ("$", None),
    (None, None),
]


def test_parse_amount(spark):
    got = _eval(spark, [a for a, _ in AMOUNTS], parse_amount)
    assert got == [b for _, b in AMOUNTS]


TIMES = [
    ("2012-01-01 02:54", dt.datetime(2012, 1, 1, 2, 54)),
    ("2017-11-13 17:52:07", dt.datetime(2017, 11, 13, 17, 52, 7)),
    ("11/22/2012 01:37", dt.datetime(2012, 11, 22, 1, 37)),
    ("  2012-01-01 02:54 ", dt.datetime(2012, 1, 1, 2, 54)),
    ("2021-02-30 10:00", None),
    ("2021-2-3 10:00", None),
    ("2021-02-03 24:00", None),
    ("13/01/2012 01:37", None),
    ("garbage", None),
    (None, None),
]


def test_purchase_time(spark):
    got = _eval(spark, [a for a, _ in TIMES], purchase_time)
    assert got == [b for _, b in TIMES]


# Unit detection and stripping of dirty cells; the second value is the unit,
# the third the converted number.
CELLS = [
    ("$14.57", "$", 14.57),
    ("$-77.00", None, -77.0),
    ("-$77.00", "$", -77.0),
    ("12,5 €", "€", 12.5),
    ("+5%", "%", 5.0),
    ("$5k", "$", 5.0),
    ("$1,234", "$", 1.234),
    ("$1,234.56", "$", None),
    ("A123", "A", 123.0),
    ("St. Louis", None, None),
    ("42", None, 42.0),
    ("3.11.98", None, None),
    ("1999-7-4", None, None),
    ("7:05:59", None, None),
    ("9/2031", None, None),
    ("2018-01-10 10:00:00", None, None),
    (None, None, None),
]


def test_cell_units(spark):
    assert _eval(spark, [c for c, _, _ in CELLS], cell_unit) == [u for _, u, _ in CELLS]


def test_strip_units(spark):
    assert _eval(spark, [c for c, _, _ in CELLS], strip_unit) == [n for _, _, n in CELLS]


def test_title_case(spark):
    values = ["VISA", "v-pay", "mastercard", "AMEX", "a--b c", None]
    assert _eval(spark, values, title_case) == ["Visa", "V-Pay", "Mastercard", "Amex", "A--B C", None]


def test_card_type_groups(spark):
    values = ["Debit", "credit", "PREPAID", "Debit (Prepaid)", "Charge", " debit", None]
    assert _eval(spark, values, card_type_group) == ["Debit", "Credit", "Prepaid", "Prepaid", "Other", "Other", "Other"]


def test_income_classes(spark):
    values = [Decimal(x) for x in ("0", "14999", "14999.50", "15000", "-1", "500000", "99999999", "100000000")]
    got = _eval(spark, values, income_class, "decimal(18,2)")
    assert got == [0, 0, None, 1, None, 6, 6, None]


def test_score_bands(spark):
    values = [299.99, 300.0, 579.99, 580.0, 739.5, 799.99, 800.0, 850.0, 850.01, None]
    assert _eval(spark, values, score_band, "double") == [None, 0, 0, 1, 2, 3, 4, 4, None, None]


def test_trunc2_is_floating_point_truncation(spark):
    assert _eval(spark, [0.29, 2.675, -1.239, 143.889], trunc2, "double") == [0.28, 2.67, -1.23, 143.88]


@pytest.mark.parametrize(
    "anchor,mode,first,last",
    [
        ("2020-11", "last_3_months", "2020-09", "2020-11"),
        ("2021-02", "last_3_months", "2020-12", "2021-02"),
        ("2021-02", "last_6_months", "2020-09", "2021-02"),
        ("2021-02", "last_month", "2021-02", "2021-02"),
        ("2021-02", "last_year", "2020-01", "2020-12"),
        ("2021-02", "something_else", "2021-02", "2021-02"),
    ],
)
def test_period_months(anchor, mode, first, last):
    period = Period(anchor, mode)
    assert (period.start, period.end) == (first, last)
    start, end = period.bounds()
    assert start == dt.datetime(int(first[:4]), int(first[5:]), 1)
    assert end > start
