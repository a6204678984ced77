"""Customer lifetime value by the month of a buyer's first purchase in an industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, month_index, percent, ratio
from cardpulse.schema import MONEY_SUM


def cohort_lifetime_value(current: DataFrame) -> DataFrame:
    """How many buyers of each first month come back, and what they have spent so far, month by month.

    A buyer joins the cohort of its first month with rows in the industry, whatever
    the amounts. ``lifetime_value`` is the cohort's net revenue up to and including
    that age, per buyer of the cohort. Months in which no one of the cohort bought
    are absent; their revenue is zero.

    Rows are first reduced to one per industry, buyer and month. Finding a buyer's
    first month then compares one row per month of history at most.
    """
    months = current.groupBy("mcc", "client_id", month_index(F.col("year"), F.col("month")).alias("at")).agg(F.sum("amt").alias("spent"))
    first = F.min("at").over(Window.partitionBy("mcc", "client_id"))
    ages = months.withColumn("first", first).groupBy("mcc", "first", (F.col("at") - F.col("first")).alias("age_months")).agg(
        F.count("client_id").alias("active_buyers"), money_sum("spent").cast(MONEY_SUM).alias("revenue")
    )
    cohort = Window.partitionBy("mcc", "first").orderBy("age_months")
    size = F.first("active_buyers").over(cohort)
    so_far = F.sum("revenue").over(cohort)
    return ages.select(
        "mcc",
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "age_months",
        size.alias("cohort_size"),
        "active_buyers",
        percent(F.col("active_buyers"), size).alias("retained_pct"),
        "revenue",
        ratio(so_far, size).alias("lifetime_value"),
    )
