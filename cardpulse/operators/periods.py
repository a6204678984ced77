"""Analysis periods and the period slice of current transactions.

A period is an anchor month plus a mode. It resolves to a list of whole
months, which becomes both a half-open ``ts`` range and a predicate on the
``year``/``month`` columns. On a month-partitioned table the second predicate
reaches the scan as a partition filter, so only the period's folders are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.parsing import month_index
from cardpulse.schema import PERIOD_COLUMNS

MODES = ("last_month", "last_3_months", "last_6_months", "last_year")


def _shift(year: int, month: int, delta: int) -> tuple[int, int]:
    idx = year * 12 + (month - 1) + delta
    return idx // 12, idx % 12 + 1


@dataclass(frozen=True)
class Period:
    """Anchor month ``yyyy-MM`` and mode.

    ``last_month`` is the anchor itself; ``last_3_months`` and ``last_6_months``
    end with and include it, crossing years; ``last_year`` is January to
    December of the year before the anchor; any other mode means the anchor.
    """

    anchor: str = "2020-11"
    mode: str = "last_3_months"

    def months(self) -> list[tuple[int, int]]:
        year, month = (int(p) for p in self.anchor.split("-"))
        if self.mode == "last_year":
            return [(year - 1, m) for m in range(1, 13)]
        span = {"last_3_months": 3, "last_6_months": 6}.get(self.mode, 1)
        return [_shift(year, month, -k) for k in range(span - 1, -1, -1)]

    @property
    def start(self) -> str:
        y, m = self.months()[0]
        return f"{y:04d}-{m:02d}"

    @property
    def end(self) -> str:
        y, m = self.months()[-1]
        return f"{y:04d}-{m:02d}"

    def bounds(self) -> tuple[datetime, datetime]:
        """Half-open ``[first day 00:00, day after the last month 00:00)``."""
        (y0, m0), (y1, m1) = self.months()[0], self.months()[-1]
        ny, nm = _shift(y1, m1, 1)
        return datetime(y0, m0, 1), datetime(ny, nm, 1)

    def month_range(self) -> tuple[int, int]:
        (y0, m0), (y1, m1) = self.months()[0], self.months()[-1]
        return y0 * 12 + m0 - 1, y1 * 12 + m1 - 1


def in_period(period: Period):
    """Row predicate for a period on a frame with ``ts``, ``year`` and ``month``."""
    lo, hi = period.month_range()
    start, end = (F.lit(b.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") for b in period.bounds())
    return (
        month_index(F.col("year"), F.col("month")).between(lo, hi)
        & (F.col("ts") >= start)
        & (F.col("ts") < end)
    )


def raw_text_may_fall_in(period: Period, raw_date: str = "date"):
    """Cheap test on the raw date text that keeps every line whose purchase can fall in the period.

    ISO text starts with ``yyyy-MM``; US text is ``MM/dd/yyyy``. Lines failing
    this test cannot parse to a time inside the period, so they are dropped
    before the costlier parse.
    """
    text = F.trim(F.col(raw_date), F.lit(" \t\n\r\f\u000b"))
    iso_keys = [f"{y:04d}-{m:02d}" for y, m in period.months()]
    us_keys = [f"{m:02d}/{y:04d}" for y, m in period.months()]
    us_key = F.concat(F.substring(text, 1, 2), F.lit("/"), F.substring(text, 7, 4))
    return F.substring(text, 1, 7).isin(iso_keys) | us_key.isin(us_keys)


def period_slice(current: DataFrame, period: Period) -> DataFrame:
    """Current rows whose purchase falls in the period, analysis columns only."""
    return current.where(in_period(period)).select(*PERIOD_COLUMNS)


def available_periods(current: DataFrame) -> DataFrame:
    """``(year, month, rows)`` for every month holding current rows; no gap filling."""
    return current.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
