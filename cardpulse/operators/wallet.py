"""Cross-industry wallets: where an industry's buyers spend their money.

A buyer's monthly spend in an industry is its spend there divided by the
number of distinct months in which it bought anything in the period. The
wallet of a base industry averages that ratio, per industry, over the base
industry's buyers who bought there.

Everything is aggregated to ``(client, mcc)`` first. The all-industry wallet
then joins that table with itself on ``client_id``: a buyer contributes one
row per pair of its own industries, a count bounded by the size of the
category-code space, never by its number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, year_month
from cardpulse.operators.lookup import with_industry_name
from cardpulse.operators.persona import mean_spend_per_month

OTHER_SLICE = "Other"


def cohort_transactions(tx: DataFrame, mcc: int) -> DataFrame:
    """Every row of the buyers who bought at least once in industry ``mcc``."""
    buyers = tx.where(F.col("mcc") == F.lit(mcc)).select("client_id").distinct()
    return tx.join(buyers, "client_id", "left_semi").select(*tx.columns)


def client_industry_spend(tx: DataFrame) -> DataFrame:
    """``(client_id, mcc, spend, months)``: spend per industry, months active overall."""
    keyed = tx.withColumn("year_month", year_month(F.col("ts")))
    spend = keyed.groupBy("client_id", "mcc").agg(money_sum("amt").alias("spend"))
    months = keyed.groupBy("client_id").agg(F.count_distinct("year_month").alias("months"))
    return spend.join(months, "client_id")


def _finish(wallet: DataFrame, lookup: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Add each row's share of its wallet and the industry description.

    A wallet holds at most one row per category code, so the total is a
    window over a bounded group; the wallet is computed once.
    """
    total = F.sum("monthly_avg").over(Window.partitionBy(*by) if by else Window.partitionBy())
    out = wallet.withColumn("pct", F.try_divide(F.lit(100.0) * F.col("monthly_avg"), total))
    return with_industry_name(out, lookup)


def wallet_by_industry(tx: DataFrame, lookup: DataFrame, mcc: int) -> DataFrame:
    """Monthly-average spend of industry ``mcc``'s buyers in every industry, and its share."""
    per_client = client_industry_spend(cohort_transactions(tx, mcc))
    wallet = per_client.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("buyers"),
        mean_spend_per_month(F.col("spend"), F.col("months")).alias("monthly_avg"),
    )
    return _finish(wallet, lookup, ()).select("mcc", "description", "buyers", "monthly_avg", "pct")


def all_industry_wallet(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """The wallet of every base industry at once, one row per (base, industry)."""
    per_client = client_industry_spend(tx)
    bases = per_client.select("client_id", F.col("mcc").alias("base_mcc"))
    pairs = bases.join(per_client, "client_id")
    wallet = pairs.groupBy("base_mcc", "mcc").agg(
        F.count(F.lit(1)).alias("buyers"),
        mean_spend_per_month(F.col("spend"), F.col("months")).alias("monthly_avg"),
    )
    return _finish(wallet, lookup, ("base_mcc",)).select(
        "base_mcc", "mcc", "description", "buyers", "monthly_avg", "pct"
    )


def wallet_top_and_other(wallet: DataFrame, mcc: int, k: int = 4) -> DataFrame:
    """The base industry, its k largest other industries and a remainder slice.

    A wallet has at most one row per category code, so ordering it in one
    partition is bounded. The remainder row appears only when its sum is
    positive; percentages keep the full wallet's denominator.
    """
    order = Window.orderBy(F.col("monthly_avg").desc(), F.col("mcc").asc())
    others = wallet.where(F.col("mcc") != F.lit(mcc)).withColumn("position", F.row_number().over(order))
    base = wallet.where(F.col("mcc") == F.lit(mcc)).withColumn("position", F.lit(0))
    kept = base.unionByName(others.where(F.col("position") <= k))
    rest = others.where(F.col("position") > k).agg(
        F.sum("monthly_avg").alias("monthly_avg"), F.sum("pct").alias("pct")
    )
    other_row = rest.where(F.col("monthly_avg") > 0).select(
        F.lit(k + 1).alias("position"),
        F.lit(None).cast("int").alias("mcc"),
        F.lit(OTHER_SLICE).alias("description"),
        "monthly_avg",
        "pct",
    )
    cols = ["position", "mcc", "description", "monthly_avg", "pct"]
    return kept.select(*cols).unionByName(other_row.select(*cols))
