"""Approximate aggregates that stay cheap over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.parsing import year_month

# Two to this power registers: a standard error of 0.65%. A sketch grows with the
# buyers it has seen, so the many small merchants cost a few bytes each.
BUYER_SKETCH_LOG2 = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers(current: DataFrame) -> DataFrame:
    """Estimated distinct buyers and exact rows per (merchant, month) over all history.

    Sketches merge map-side, so a merchant with a large share of the feed
    sends one sketch per partition instead of its clients.
    """
    return current.groupBy("merchant_id", year_month(F.col("ts")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", BUYER_SKETCH_LOG2)).alias("buyers_est"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def approx_ticket_quantiles(current: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile ticket per industry; ``n`` is exact."""
    amounts = current.where(F.col("amt").isNotNull())
    agg = amounts.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amt", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "mcc",
        "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
