"""Refunds set against the purchases they reverse, and what declined payments cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, strip_space, year_month
from cardpulse.schema import MONEY_SUM
from cardpulse.session import workspace

_PAIR, _MONTH = ("merchant_id", "client_id"), ("merchant_id", "client_id", "year_month")


def _reversals(moves: DataFrame) -> DataFrame:
    """(merchant_id, year_month, returned, unmatched) of buyers that had refunds.

    Purchases of one buyer at one merchant pile up, and a refund takes its money from
    the top of the pile. So what is left of a purchase is the part that lies below the
    lowest height the pile has afterwards, and running sums and minima are all it takes.

    Every month is gone through by itself and tells only its sum and its lowest point
    to the others, so a buyer with very many purchases is spread over many tasks.
    """
    within = Window.partitionBy(*_MONTH).orderBy("ts", F.col("amt") < 0, "id")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = moves.withColumn("sum", F.sum("amt").over(so_far)).withColumn("low", F.min("sum").over(so_far))
    rows = rows.withColumn("low_before", F.min("sum").over(within.rowsBetween(Window.unboundedPreceding, -1)))

    months = Window.partitionBy(*_PAIR).orderBy("year_month")
    earlier, later = months.rowsBetween(Window.unboundedPreceding, -1), months.rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0).cast(MONEY_SUM)
    starts = rows.groupBy(*_MONTH).agg(F.sum("amt").alias("net"), F.min("sum").alias("lowest"))
    starts = starts.withColumn("start", F.coalesce(F.sum("net").over(earlier), zero))
    starts = starts.withColumn("floor", F.least(zero, F.min(F.col("start") + F.col("lowest")).over(earlier)))

    # refunds beyond the pile have no purchase; they lower the floor that the pile stands on
    rows = rows.join(starts.select(*_MONTH, "start", "floor"), list(_MONTH))
    floor, floor_before = (F.least("floor", F.col("start") + F.col(c)) for c in ("low", "low_before"))
    rows = rows.withColumns({"height": F.col("start") + F.col("sum") - floor, "unmatched": floor_before - floor})
    ends = rows.groupBy(*_MONTH).agg(F.min("height").alias("lowest")).withColumn("lowest_later", F.min("lowest").over(later))
    rows = rows.join(ends.select(*_MONTH, "lowest_later"), list(_MONTH))
    lowest = F.least(F.min("height").over(within.rowsBetween(Window.currentRow, Window.unboundedFollowing)), "lowest_later")
    rows = rows.withColumn("returned", F.when(F.col("amt") > 0, F.least("amt", F.col("height") - lowest)))
    return rows.groupBy("merchant_id", "year_month").agg(F.sum("returned").alias("returned"), F.sum("unmatched").alias("unmatched"))


def refund_adjusted_revenue(current: DataFrame) -> DataFrame:
    """Monthly revenue of every merchant with refunds taken off the purchases they reverse.

    The feed doesn't say which purchase a refund belongs to. A refund takes its money
    back from the same buyer's purchases at the merchant, the latest before it first,
    as far as anything is left of them. ``returned`` is what was taken back from the
    month's purchases, whenever that was; ``unmatched`` is money of the month's own
    refunds that found no purchase. Over all months, ``net_revenue`` adds up to the
    booked revenue.
    """
    workspace(current.sparkSession)
    rows = current.select("merchant_id", "client_id", year_month(F.col("ts")).alias("year_month"), "ts", "id", "amt").checkpoint()
    buyers = rows.where("amt < 0").select(*_PAIR).distinct()
    reversals = _reversals(rows.where("amt <> 0").join(buyers, list(_PAIR), "left_semi"))
    booked = rows.groupBy("merchant_id", "year_month").agg(
        money_sum("amt").cast(MONEY_SUM).alias("booked_revenue"), money_sum(F.when(F.col("amt") > 0, F.col("amt"))).cast(MONEY_SUM).alias("sales")
    )
    joined = booked.join(reversals, ["merchant_id", "year_month"], "left")
    amounts = {c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM) for c in ("returned", "unmatched")}
    return joined.withColumns(amounts).select(
        "merchant_id", "year_month", "booked_revenue", "sales", "returned", "unmatched",
        (F.col("sales") - F.col("returned") - F.col("unmatched")).cast(MONEY_SUM).alias("net_revenue"),
    )


def failed_payment_losses(current: DataFrame) -> DataFrame:
    """Failures, failed money and lost buyers of every merchant, by reason.

    A payment fails if it has a reason; one with two reasons counts under both. A
    buyer is lost if no payment at the merchant succeeded after its last failure for
    the reason. ``lost_buyer_revenue`` is all that lost buyers ever paid there.
    Refunds are left out.

    Rows are reduced to one per merchant, buyer and reason first, so a buyer's
    successful payments meet only its few reasons, not its other payments.
    """
    reasons = F.array_distinct(F.filter(F.transform(F.split("errors", ","), strip_space), lambda r: r != ""))
    payments = current.where("amt IS NULL OR amt >= 0").select("merchant_id", "client_id", "ts", "amt", F.explode_outer(reasons).alias("reason"))
    by_reason = payments.groupBy(*_PAIR, "reason").agg(F.count("*").alias("n"), F.sum("amt").alias("amt"), F.max("ts").alias("last"))
    succeeded, buyer = F.col("reason").isNull(), Window.partitionBy(*_PAIR)
    by_reason = by_reason.withColumns(
        {"paid": F.sum(F.when(succeeded, F.col("amt"))).over(buyer), "last_paid": F.max(F.when(succeeded, F.col("last"))).over(buyer)}
    )
    lost = F.col("last_paid").isNull() | (F.col("last_paid") <= F.col("last"))
    return by_reason.where(~succeeded).groupBy("merchant_id", "reason").agg(
        F.sum("n").alias("failures"),
        money_sum("amt").cast(MONEY_SUM).alias("failed_amount"),
        F.count("client_id").alias("buyers"),
        F.count_if(lost).alias("lost_buyers"),
        money_sum(F.when(lost, F.col("paid"))).cast(MONEY_SUM).alias("lost_buyer_revenue"),
    )
