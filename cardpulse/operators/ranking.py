"""Ranks over whole groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.session import fresh_path

# monotonically_increasing_id keeps the partition above this bit and the row's position below it
_POSITION_BITS = 33


def with_full_rank(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``rank``, the 1-based position of each row in its group; ``order`` must leave no ties.

    A window over the group would sort all of it in one task. Here rows are cut into
    sorted ranges, so a large group spans many tasks, and a row's rank is its position
    in the range plus the rows that its group has in earlier ranges. Positions are
    written once, because another run could cut the ranges elsewhere.
    """
    path = fresh_path(rows.sparkSession, "ranges")
    ranges = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    # one row for each group in each range: at most the number of groups plus that of ranges
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_run")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    same_run = (F.col("_range") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group"))
    rank = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return placed.join(runs, same_run).select(*rows.columns, rank.cast("int").alias("rank"))
