"""Merchant-to-industry assignment, market share and peer slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, month_index, percent
from cardpulse.operators.lookup import with_industry_name
from cardpulse.schema import MONEY_SUM


def main_industry(tx: DataFrame) -> DataFrame:
    """One industry per merchant active in the slice.

    Among the merchant's rows in the latest month in which it has rows, the
    row with the earliest ``ts`` decides; ties on ``ts`` go to the smaller
    code. A pre-aggregation to ``(merchant, code, month)`` keeps the final
    choice small, so a merchant with many rows never reaches one task whole.
    """
    per_month = tx.groupBy(
        "merchant_id", "mcc", month_index(F.year("ts"), F.month("ts")).alias("_month")
    ).agg(F.min("ts").alias("_first_ts"))
    order = F.struct(-F.col("_month"), F.col("_first_ts"), F.col("mcc"))
    return per_month.groupBy("merchant_id").agg(F.min_by("mcc", order).alias("mcc"))


def merchant_industry(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """``main_industry`` with the industry's description."""
    return with_industry_name(main_industry(tx), lookup).select("merchant_id", "mcc", "description")


def market_share(tx: DataFrame, industries: DataFrame) -> DataFrame:
    """Each merchant's revenue as a share of its industry's revenue.

    The numerator spans all of the merchant's rows whatever their code, so the
    share may exceed 100. NULL unless the industry's revenue is positive.
    """
    merchant_rev = tx.groupBy("merchant_id").agg(money_sum("amt").alias("revenue"))
    industry_rev = tx.groupBy("mcc").agg(money_sum("amt").alias("industry_revenue"))
    out = (
        industries.select("merchant_id", "mcc")
        .join(merchant_rev, "merchant_id")
        .join(industry_rev, "mcc", "left")
        .withColumn(
            "industry_revenue",
            F.coalesce(F.col("industry_revenue"), F.lit(0).cast("decimal(28,2)")),
        )
    )
    return out.select(
        "merchant_id",
        "mcc",
        "revenue",
        "industry_revenue",
        F.when(
            F.col("industry_revenue") > 0, percent(F.col("revenue"), F.col("industry_revenue"))
        ).alias("share_pct"),
    )


def market_share_slices(shares: DataFrame) -> DataFrame:
    """The merchant-versus-industry pie: two rows per merchant.

    The industry slice contains the merchant again, as on the dashboard. Slice
    percentages are NULL when a value is negative or the total not positive.
    """
    total = F.col("revenue") + F.col("industry_revenue")
    valid = (F.col("revenue") >= 0) & (F.col("industry_revenue") >= 0) & (total > 0)
    slices = F.array(
        F.struct(F.lit("merchant").alias("slice"), F.col("revenue").alias("value")),
        F.struct(F.lit("industry").alias("slice"), F.col("industry_revenue").alias("value")),
    )
    return shares.select(
        "merchant_id", total.alias("_total"), valid.alias("_valid"), F.inline(slices)
    ).select(
        "merchant_id",
        "slice",
        "value",
        F.when(F.col("_valid"), percent(F.col("value"), F.col("_total"))).alias("slice_pct"),
    )


def peer_transactions(tx: DataFrame, industries: DataFrame, merchant_id: int) -> DataFrame:
    """All rows of the industry the given merchant belongs to, its own included.

    The merchant's industry is at most one row, so the semi-join broadcasts it.
    """
    code = industries.where(F.col("merchant_id") == F.lit(merchant_id)).select("mcc")
    return tx.join(F.broadcast(code), "mcc", "left_semi").select(*tx.columns)


def market_share_shift(now: DataFrame, before: DataFrame) -> DataFrame:
    """Each merchant's market share in two periods, and the buyers it kept, won and lost between them.

    The industry is picked anew for each period. In a period without rows of the
    merchant its industry and share are NULL and its revenue is 0. Exchanging the
    periods exchanges each column with its ``prev_`` column, and new with lost buyers.
    """
    shares = [market_share(tx, main_industry(tx)).select("merchant_id", "mcc", "revenue", "share_pct") for tx in (now, before)]
    prev = shares[1].withColumnsRenamed({c: f"prev_{c}" for c in ("mcc", "revenue", "share_pct")})
    visits = now.select("merchant_id", "client_id", F.lit(1).alias("now"), F.lit(0).alias("before")).unionByName(
        before.select("merchant_id", "client_id", F.lit(0).alias("now"), F.lit(1).alias("before"))
    )
    buyers = visits.where("client_id IS NOT NULL").groupBy("merchant_id", "client_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    moves = buyers.groupBy("merchant_id").agg(
        F.sum(F.col("now") * F.col("before")).alias("kept_buyers"),
        F.sum(F.col("now") * (1 - F.col("before"))).alias("new_buyers"),
        F.sum((1 - F.col("now")) * F.col("before")).alias("lost_buyers"),
    )
    none, zero = F.lit(0).cast("long"), F.lit(0).cast(MONEY_SUM)
    return shares[0].join(prev, "merchant_id", "full").join(moves, "merchant_id", "left").select(
        "merchant_id",
        "mcc",
        "prev_mcc",
        *(F.coalesce(c, zero).cast(MONEY_SUM).alias(c) for c in ("revenue", "prev_revenue")),
        "share_pct",
        "prev_share_pct",
        *(F.coalesce(c, none).alias(c) for c in ("kept_buyers", "new_buyers", "lost_buyers")),
    )
