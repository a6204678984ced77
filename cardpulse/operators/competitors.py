"""Which merchants of an industry share most of their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import ratio
from cardpulse.session import workspace

#: Merchants of one industry that a client may have bought from before it is handled apart.
BUSY_CLIENT = 1000


def _met_at_usual_clients(visits: DataFrame) -> DataFrame:
    """(mcc, a, b): two merchants for every client that bought from both; no client has more than ``BUSY_CLIENT`` merchants."""
    listed = visits.groupBy("mcc", "client_id").agg(F.array_sort(F.collect_list("merchant")).alias("all"))
    first = listed.select("mcc", "all", F.posexplode("all").alias("place", "a"))
    return first.select("mcc", "a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b"))


def _met_at_busy_clients(merchants: DataFrame, k: int) -> DataFrame:
    """(mcc, a, b): for every merchant those that may be among its best ``k`` through busy clients alone.

    Merchants with the same busy clients share equally many of them with any other
    merchant, so of each such set the ``k`` with the fewest buyers overlap most.
    Another one could only do better through a usual client, where it is met anyway.
    """
    served = merchants.where(F.size("merchant.busy") > 0)
    by_size = Window.partitionBy("mcc", "merchant.busy").orderBy("merchant.buyers", "merchant.merchant_id")
    # one more than k, as a merchant may be in its own set
    smallest = served.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= k + 1).drop("place")
    at = lambda rows, name: rows.select("mcc", F.col("merchant").alias(name), F.explode("merchant.busy").alias("client_id"))
    met = at(served, "x").join(at(smallest, "y"), ["mcc", "client_id"]).where("x.merchant_id <> y.merchant_id")
    return met.select("mcc", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def closest_competitors(current: DataFrame, k: int = 10, busy_client: int = BUSY_CLIENT) -> DataFrame:
    """For every merchant the ``k`` merchants of its industry with the largest overlap of buyers.

    Overlap is the number of shared buyers divided by the buyers of either. Ties go
    to the larger number of shared buyers, then to the smaller id. A merchant
    competes in each of its industries; one that shares no buyer has no rows.

    Clients are the link between merchants: each puts all pairs of its merchants
    forward, and the pairs are counted. A company card that is used at thousands of
    merchants would put millions forward. Such busy clients are listed with each
    merchant instead and are added to the count of every pair; see
    ``_met_at_busy_clients`` for pairs that have no other client in common. All
    numbers are exact, whatever ``busy_client`` is.
    """
    workspace(current.sparkSession)
    visits = current.where("client_id IS NOT NULL").select("mcc", "merchant_id", "client_id").distinct().checkpoint()
    busy = visits.groupBy("mcc", "client_id").agg(F.count("*").alias("n")).where(F.col("n") > busy_client).select("mcc", "client_id", F.lit(True).alias("is_busy"))
    visits = visits.join(busy, ["mcc", "client_id"], "left")
    busy_ids = F.array_sort(F.collect_list(F.when(F.col("is_busy"), F.col("client_id"))))
    merchants = visits.groupBy("mcc", "merchant_id").agg(F.count("*").alias("buyers"), busy_ids.alias("busy"))
    merchants = merchants.select("mcc", F.struct("merchant_id", "buyers", "busy").alias("merchant"))

    usual = visits.where("is_busy IS NULL").join(merchants.select("mcc", "merchant.merchant_id", "merchant"), ["mcc", "merchant_id"])
    met = _met_at_usual_clients(usual).withColumn("n", F.lit(1)).union(_met_at_busy_clients(merchants, k).withColumn("n", F.lit(0)))
    pairs = met.groupBy("mcc", "a", "b").agg(F.sum("n").alias("n"))
    pairs = pairs.withColumn("shared", F.col("n") + F.size(F.array_intersect("a.busy", "b.busy")))
    sides = F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))
    rows = pairs.select("mcc", "shared", F.inline(sides)).select(
        "mcc",
        "own.merchant_id",
        F.col("other.merchant_id").alias("competitor_id"),
        "shared",
        "own.buyers",
        F.col("other.buyers").alias("competitor_buyers"),
        ratio(F.col("shared"), F.col("own.buyers") + F.col("other.buyers") - F.col("shared")).alias("overlap"),
    )
    best = Window.partitionBy("mcc", "merchant_id").orderBy(F.desc("overlap"), F.desc("shared"), "competitor_id")
    rows = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return rows.select("mcc", "merchant_id", "rank", "competitor_id", "shared", "buyers", "competitor_buyers", "overlap")
