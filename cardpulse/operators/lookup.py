"""The category-code lookup: one JSON object from code text to description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Category codes are four-digit numbers, so the lookup never holds more than
# 10,000 entries; that bound is what makes broadcasting it safe.
MAX_LOOKUP_ENTRIES = 10_000

UNKNOWN_INDUSTRY = "Unknown"


def load_mcc_lookup(source: DataFrame) -> DataFrame:
    """One row per entry of each lookup body: ``(mcc_code, description)``.

    Keys and values keep their text exactly, padding and Unicode included. If a
    key occurs twice in one object the later entry wins. A body that is not a
    JSON object of strings raises an error instead of being skipped.
    """
    parsed = source.select(
        F.from_json(
            F.col("body"), "map<string,string>", {"mode": "FAILFAST"}
        ).alias("entries"),
        "file_name",
    )
    checked = parsed.select(
        "file_name",
        F.when(
            F.col("entries").isNull(),
            F.raise_error(F.lit("category-code lookup body is not a JSON object")),
        )
        .otherwise(F.col("entries"))
        .alias("entries")
    )
    entries = checked.select("file_name", F.posexplode("entries").alias("place", "mcc_code", "description"))
    last = entries.groupBy("file_name", "mcc_code").agg(F.max_by("description", "place").alias("description"))
    return last.select("mcc_code", "description")


def lookup_for_join(lookup: DataFrame) -> DataFrame:
    """The lookup ready for a broadcast join on the code text."""
    return F.broadcast(lookup.select("mcc_code", "description"))


def with_industry_name(tx: DataFrame, lookup: DataFrame, code: str = "mcc") -> DataFrame:
    """Attach the description of each row's code; ``Unknown`` when the lookup has none."""
    codes = lookup_for_join(lookup).withColumnRenamed("mcc_code", "_code")
    joined = tx.join(codes, F.col(code).cast("string") == F.col("_code"), "left")
    return joined.withColumn(
        "description", F.coalesce(F.col("description"), F.lit(UNKNOWN_INDUSTRY))
    ).drop("_code")


def industry_directory(lookup: DataFrame, current: DataFrame) -> DataFrame:
    """Every lookup code, with or without sales, plus codes that sell but are not listed."""
    sold = current.groupBy("mcc").agg(F.count(F.lit(1)).alias("txn_count")).select(
        F.col("mcc").cast("string").alias("mcc_code"), "txn_count"
    )
    listed = lookup.select("mcc_code", "description").dropDuplicates(["mcc_code"])
    listed = listed.withColumn("in_lookup", F.lit(True))
    out = listed.join(sold, "mcc_code", "full_outer")
    return out.select(
        "mcc_code",
        "description",
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
        F.coalesce(F.col("txn_count"), F.lit(0).cast("bigint")).alias("txn_count"),
    )
