"""Forecasts of an industry's revenue and of a customer's spend, from their monthly history.

Both try several simple ways on months that are known already and use the one that
did best there. All fits are built-in aggregates over monthly sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, month_index
from cardpulse.schema import MONEY_SUM
from cardpulse.session import workspace

#: Months of history that a customer's average may be taken over; None is all since its first purchase.
SPANS = (3, 6, 12, 24, None)
QUARTER = 3
#: Months of history that an industry's average or trend may be taken over; None is all.
TREND_MONTHS = (3, 6, 12, 24, None)
#: Months before a forecast on which the ways to forecast are compared.
TRIALS = 6


def _month_text(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def industry_revenue_forecast(current: DataFrame) -> DataFrame:
    """Next month's revenue of every industry, and the same for the last month, with what came true.

    A forecast is the average of an industry's latest months or the trend through them.
    Which of the two, and over how many months, is learned from the ``TRIALS`` months
    before the forecast: the way that would have foretold them with the least error in
    total. Nothing from the forecast month or later is used, so the last month shows how
    good the forecasts are.

    A last month without purchases on its last day is unfinished: it is left out and
    forecast itself. Months without sales count as zero from an industry's first month
    on. ``slope`` is the trend's change per month, 0 for an average. Every industry with
    sales before a month has a row for it; an empty history gives an empty result.
    """
    workspace(current.sparkSession)
    month = month_index(F.col("year"), F.col("month")).alias("m")
    sales = current.groupBy("mcc", month).agg(money_sum("amt").alias("revenue"), F.max("ts").alias("latest")).checkpoint()
    newest = sales.agg(F.max("m").alias("m"), F.max("latest").alias("t"))
    last, finished = newest.select("m", F.to_date("t") == F.last_day("t")).first()
    last = (last or 0) - (not finished)
    known = sales.where(F.col("m") <= last)
    every = known.groupBy("mcc").agg(F.min("m").alias("first")).select("mcc", F.explode(F.sequence("first", F.lit(last))).alias("m"))
    monthly = every.join(known, ["mcc", "m"], "left").select("mcc", "m", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))

    # each month serves all forecasts of later months, and its own as the truth
    targets = F.sequence(F.greatest("m", F.lit(last - TRIALS)), F.lit(last + 1))
    seen = monthly.withColumn("target", F.explode(targets))
    age, fits = F.col("target") - F.col("m"), []
    for i, span in enumerate(TREND_MONTHS):
        used = (age > 0) if span is None else age.between(1, span)
        y, x = F.when(used, F.col("revenue")), -age.cast("double")
        fits += [F.avg(y).alias(f"mean_{i}"), F.count(y).alias(f"months_{i}"), F.regr_slope(y, x).alias(f"slope_{i}"), F.regr_intercept(y, x).alias(f"trend_{i}")]
    tried = seen.groupBy("mcc", "target").agg(F.max(F.when(age == 0, F.col("revenue"))).alias("actual"), *fits).where("months_0 > 0").checkpoint()

    ways = [(i, kind) for i in range(len(TREND_MONTHS)) for kind in ("mean", "trend")]
    estimate = {(i, kind): F.coalesce(F.col(f"{kind}_{i}"), F.col(f"mean_{i}")) for i, kind in ways}
    misses = tried.where("actual IS NOT NULL").groupBy("target").agg(*[F.sum(F.abs(estimate[w] - F.col("actual"))) for w in ways])
    errors = {row[0]: row[1:] for row in misses.collect()}  # a row for each of the few months tried
    out = []
    for target in (last, last + 1):
        past = [e for t, e in errors.items() if target - TRIALS <= t < target]
        i, kind = min(ways, key=lambda w: sum(e[ways.index(w)] for e in past))
        slope = F.coalesce(F.col(f"slope_{i}"), F.lit(0.0)) if kind == "trend" else F.lit(0.0)
        out.append(
            tried.where(F.col("target") == target).select(
                "mcc",
                _month_text(F.col("target")).alias("forecast_month"),
                F.col(f"months_{i}").alias("months_used"),
                slope.alias("slope"),
                F.round(estimate[i, kind], 2).alias("forecast_revenue"),
                F.round("actual", 2).alias("actual_revenue"),
            )
        )
    return out[0].union(out[1])


def _expected_spend(monthly: DataFrame, start: int) -> DataFrame:
    """Three months of average spend for every client known before ``start``, one column ``by_<i>`` for each span."""
    known = F.lit(start) - F.min("m")
    estimates = []
    for i, span in enumerate(SPANS):
        spent = F.sum("spent") if span is None else F.sum(F.when(F.col("m") >= start - span, F.col("spent")))
        months = known if span is None else F.least(known, F.lit(span))
        estimates.append((QUARTER * F.coalesce(spent.cast("double"), F.lit(0.0)) / months).alias(f"by_{i}"))
    return monthly.where(F.col("m") < start).groupBy("client_id").agg(*estimates)


def _with_actual(expected: DataFrame, monthly: DataFrame, start: int) -> DataFrame:
    """Add what each client spent in the three months from ``start`` on."""
    spent = monthly.where(F.col("m").between(start, start + QUARTER - 1)).groupBy("client_id").agg(F.sum("spent").alias("actual"))
    return expected.join(spent, "client_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast(MONEY_SUM))


def customer_value_forecast(current: DataFrame) -> DataFrame:
    """What every customer will spend in the next three months, and the same for the last three, with what came true.

    The forecast is the customer's average monthly spend, three times. How far back to
    average is learned from the quarter before the forecast: the span in ``SPANS`` that
    would have foretold it with the least error in total. Nothing from the forecast
    quarter or later is used, so the last three months show how good the forecasts are.

    Every client with rows before a period has a row for it. An empty history gives an
    empty result.
    """
    workspace(current.sparkSession)
    months = current.groupBy("client_id", month_index(F.col("year"), F.col("month")).alias("m"))
    monthly = months.agg(money_sum("amt").alias("spent")).checkpoint()
    last = monthly.agg(F.max("m")).first()[0] or 0
    periods = []
    for start in (last - QUARTER + 1, last + 1):
        tried = _with_actual(_expected_spend(monthly, start - QUARTER), monthly, start - QUARTER)
        errors = tried.agg(*(F.sum(F.abs(F.col(f"by_{i}") - F.col("actual").cast("double"))) for i in range(len(SPANS)))).first()
        # without a quarter to learn from, all of the history counts
        best = min(range(len(SPANS)), key=lambda i: errors[i]) if errors[0] is not None else len(SPANS) - 1
        expected = _expected_spend(monthly, start)
        rows = _with_actual(expected, monthly, start) if start <= last else expected.withColumn("actual", F.lit(None).cast(MONEY_SUM))
        periods.append(rows.select("client_id", _month_text(F.lit(start)).alias("period_start"), F.col(f"by_{best}").alias("expected_spend"), "actual"))
    return periods[0].union(periods[1])
