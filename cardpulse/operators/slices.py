"""Row filters of a period slice, and directories of merchants and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.sales import is_online


def merchant_transactions(tx: DataFrame, merchant_id: int) -> DataFrame:
    """One merchant's rows; the equality reaches the Parquet scan as a pushed filter."""
    return tx.where(F.col("merchant_id") == F.lit(merchant_id))


def industry_transactions(tx: DataFrame, mcc: int) -> DataFrame:
    """Rows whose own category code is ``mcc``, whatever codes the merchant uses elsewhere."""
    return tx.where(F.col("mcc") == F.lit(mcc))


def online_transactions(tx: DataFrame) -> DataFrame:
    """E-commerce rows: city reads ONLINE in any case; no trimming; NULL city is not online."""
    return tx.where(is_online())


def merchant_directory(current: DataFrame) -> DataFrame:
    """Every merchant in the history with its row count and first and last purchase."""
    return current.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def merchant_locations(tx: DataFrame) -> DataFrame:
    """Distinct ``(merchant, city, state)`` triples and the merchant's location count.

    Comparison is exact and a NULL city or state is a value of its own, so an
    online site without a state is a location. The count is a window over the
    already distinct triples.
    """
    triples = tx.select("merchant_id", "merchant_city", "merchant_state").distinct()
    per_merchant = Window.partitionBy("merchant_id")
    return triples.withColumn("n_locations", F.count(F.lit(1)).over(per_merchant))
