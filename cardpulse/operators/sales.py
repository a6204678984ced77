"""Sales aggregates over a period slice P.

Every function answers for all industries or merchants at once: the grouping
key is part of the output. Revenue is net (refunds subtract), NULL amounts are
ignored and an empty sum is 0. Money sums stay exact decimals; ratios are
computed once, from the exact sums, as doubles.

All aggregates are hash aggregates with a map-side partial step, so a merchant
holding a large share of the rows only adds partial rows, not a hot task.
Distinct buyer counts go through Spark's distinct-aggregate rewrite, which
shuffles on ``(key, client_id)`` and therefore spreads a hot key too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, percent, ratio, year_month
from cardpulse.operators.ranking import with_full_rank

ONLINE_CITY = "ONLINE"


def is_online(city: str = "merchant_city"):
    """E-commerce rows: the upper-cased city reads ONLINE (no trimming; NULL is not online)."""
    return F.coalesce(F.upper(F.col(city)) == F.lit(ONLINE_CITY), F.lit(False))


def with_year_month(tx: DataFrame) -> DataFrame:
    return tx.withColumn("year_month", year_month(F.col("ts")))


def revenue_by_state(tx: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Revenue per key and state; rows without a state (online sales) are left out."""
    return (
        tx.where(F.col("merchant_state").isNotNull())
        .groupBy(*by, "merchant_state")
        .agg(money_sum("amt").alias("revenue"))
    )


def revenue_by_merchant(tx: DataFrame) -> DataFrame:
    """Revenue per (industry, merchant); a merchant with two codes appears under each."""
    return tx.groupBy("mcc", "merchant_id").agg(money_sum("amt").alias("revenue"))


def monthly_merchant_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per (industry, month, merchant); months without rows are absent."""
    return (
        with_year_month(tx)
        .groupBy("mcc", "year_month", "merchant_id")
        .agg(money_sum("amt").alias("revenue"))
    )


def monthly_revenue(tx: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Monthly revenue series per key; empty months are absent."""
    return with_year_month(tx).groupBy(*by, "year_month").agg(money_sum("amt").alias("revenue"))


def monthly_active_merchants(tx: DataFrame) -> DataFrame:
    """Distinct merchants with rows per (industry, month)."""
    return (
        with_year_month(tx)
        .groupBy("mcc", "year_month")
        .agg(F.count_distinct("merchant_id").alias("active_merchants"))
    )


def _kpi_columns(txn_count):
    return [
        money_sum("amt").alias("revenue"),
        txn_count.alias("txn_count"),
        ratio(F.sum("amt"), F.count("amt")).alias("avg_ticket"),
        F.count_distinct("client_id").alias("buyers"),
    ]


def _with_per_buyer(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_per_buyer", ratio(F.col("txn_count"), F.col("buyers")))


def sales_summary(tx: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Revenue, rows, mean ticket, distinct buyers and rows per buyer, per key."""
    agg = tx.groupBy(*by).agg(*_kpi_columns(F.count(F.lit(1))))
    return _with_per_buyer(agg)


def merchant_kpi_table(tx: DataFrame) -> DataFrame:
    """League table of merchants within every industry, ranked by revenue.

    ``txn_count`` counts non-NULL amounts. Rank 1 is the largest revenue; ties
    go to the smaller merchant id. No limit.
    """
    agg = _with_per_buyer(tx.groupBy("mcc", "merchant_id").agg(*_kpi_columns(F.count("amt"))))
    return with_full_rank(agg, "mcc", [F.col("revenue").desc(), F.col("merchant_id").asc()]).select(
        "mcc", "merchant_id", "rank", "revenue", "txn_count", "avg_ticket", "buyers", "txn_per_buyer"
    )


def state_kpi_table(tx: DataFrame) -> DataFrame:
    """The same five measures per (merchant, state); stateless online rows left out."""
    agg = (
        tx.where(F.col("merchant_state").isNotNull())
        .groupBy("merchant_id", "merchant_state")
        .agg(*_kpi_columns(F.count("amt")))
    )
    return _with_per_buyer(agg)


def online_share(tx: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Online revenue, revenue and the online percentage (NULL unless revenue > 0)."""
    agg = tx.groupBy(*by).agg(
        money_sum(F.when(is_online(), F.col("amt"))).alias("online_revenue"),
        money_sum("amt").alias("revenue"),
    )
    return agg.withColumn(
        "online_pct",
        F.when(F.col("revenue") > 0, percent(F.col("online_revenue"), F.col("revenue"))),
    )


def revenue_growth(monthly: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Growth from the first to the last month with rows, from a monthly series.

    NULL unless the first month's revenue is positive; a single positive month
    gives 0.
    """
    agg = monthly.groupBy(*by).agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.min_by("revenue", "year_month").alias("first_revenue"),
        F.max_by("revenue", "year_month").alias("last_revenue"),
    )
    return agg.withColumn(
        "growth_pct",
        F.when(
            F.col("first_revenue") > 0,
            percent(F.col("last_revenue") - F.col("first_revenue"), F.col("first_revenue")),
        ),
    )


def average_buyer_spend(tx: DataFrame) -> DataFrame:
    """One row: mean spend per distinct buyer over the whole slice (``all_avg``)."""
    return tx.agg(ratio(money_sum("amt"), F.count_distinct("client_id")).alias("all_avg"))


def consumer_spend_share(tx: DataFrame, by: tuple[str, ...] = ("mcc",)) -> DataFrame:
    """Mean buyer spend within each key relative to the mean buyer spend overall.

    The mean of per-buyer sums equals revenue divided by distinct buyers, so no
    per-buyer table is needed. The overall mean is a one-row frame, joined by
    broadcast.
    """
    per_key = tx.groupBy(*by).agg(
        ratio(money_sum("amt"), F.count_distinct("client_id")).alias("industry_avg")
    )
    overall = average_buyer_spend(tx)
    joined = per_key.crossJoin(F.broadcast(overall))
    return joined.withColumn(
        "spend_share_pct",
        F.try_divide(F.lit(100.0) * F.col("industry_avg"), F.col("all_avg")),
    )


def customer_value(tx: DataFrame, by: tuple[str, ...] = ("merchant_id",)) -> DataFrame:
    """Mean spend per distinct buyer of each key within the slice."""
    return tx.groupBy(*by).agg(
        F.count_distinct("client_id").alias("buyers"),
        ratio(money_sum("amt"), F.count_distinct("client_id")).alias("customer_value"),
    )


AMOUNT_BANDS = (
    # (band name, predicate): below 50 (refunds and zero included), 50 to 200
    # with both ends included, above 200.
    ("lt_50", lambda a: a < 50),
    ("50_200", lambda a: (a >= 50) & (a <= 200)),
    ("gt_200", lambda a: a > 200),
)


def amount_bands(tx: DataFrame, by: tuple[str, ...] = ("merchant_id",)) -> DataFrame:
    """Rows per ticket-size band, three zero-filled rows per key; NULL amounts in none."""
    counts = tx.groupBy(*by).agg(
        *[F.count_if(pred(F.col("amt"))).alias(f"_{name}") for name, pred in AMOUNT_BANDS]
    )
    bands = F.array(
        *[
            F.struct(F.lit(name).alias("band"), F.col(f"_{name}").alias("txn_count"))
            for name, _ in AMOUNT_BANDS
        ]
    )
    return counts.select(*by, F.inline(bands))


def ranked(df: DataFrame, partition: str, order: list, k: int | None) -> DataFrame:
    """Add a 1-based ``rank`` within ``partition`` and keep ranks up to ``k``.

    Spark pushes the ``rank <= k`` limit below the window exchange, so only k
    rows per partition key travel.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out if k is None else out.where(F.col("rank") <= k)


def top_merchants(by_merchant: DataFrame, k: int = 5) -> DataFrame:
    """Each industry's k largest merchants by revenue; ties by ascending id."""
    order = [F.col("revenue").desc(), F.col("merchant_id").asc()]
    return ranked(by_merchant, "mcc", order, k).select("mcc", "rank", "merchant_id", "revenue")


def bottom_merchants(by_merchant: DataFrame, k: int = 5) -> DataFrame:
    """Each industry's k smallest merchants by revenue (negative first); ties by id."""
    order = [F.col("revenue").asc(), F.col("merchant_id").asc()]
    return ranked(by_merchant, "mcc", order, k).select("mcc", "rank", "merchant_id", "revenue")


def top_states(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each merchant's k highest-revenue states; ties by ascending state text."""
    states = revenue_by_state(tx, by=("merchant_id",))
    order = [F.col("revenue").desc(), F.col("merchant_state").asc()]
    return ranked(states, "merchant_id", order, k).select(
        "merchant_id", "rank", "merchant_state", "revenue"
    )
