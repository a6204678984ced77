"""Sales figures for every combination of month, industry and state, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.parsing import money_sum, year_month
from cardpulse.operators.sales import is_online
from cardpulse.schema import MONEY_SUM
from cardpulse.session import workspace

DIMENSIONS = ("year_month", "mcc", "merchant_state")

# Any subset of the dimensions is the beginning of one of these orders.
ORDERS = (
    ("year_month", "mcc", "merchant_state"),
    ("mcc", "merchant_state", "year_month"),
    ("merchant_state", "year_month", "mcc"),
)


def _level(kept: tuple[str, ...]) -> int:
    """Spark's grouping id of a subset: a bit for each dimension that is summed over."""
    return sum(1 << bit for bit, name in enumerate(reversed(DIMENSIONS)) if name not in kept)


def _first_visits(rows: DataFrame, who: str, parts: int) -> DataFrame:
    """Per finest group and each subset of the dimensions, how many of ``who`` have their first row there.

    Of all rows that someone has in a group of a subset, one counts. So the distinct
    number in any group is the sum over the finest groups that it consists of.
    """
    # Once per finest group: then even the largest merchant has few rows.
    flagged = rows.select(*DIMENSIONS, who).where(F.col(who).isNotNull()).distinct().repartition(parts, who)
    for order in ORDERS:
        sorted_rows = Window.partitionBy(who).orderBy(*order)
        new = F.lag(F.lit(False), 1, True).over(sorted_rows)
        flags = {}
        for n in range(len(order) + 1):
            if n:
                new = new | ~F.col(order[n - 1]).eqNullSafe(F.lag(order[n - 1]).over(sorted_rows))
            flags[f"{who}_{_level(order[:n])}"] = new
        flagged = flagged.withColumns({name: flag for name, flag in flags.items() if name not in flagged.columns})
    return flagged.groupBy(*DIMENSIONS).agg(*[F.count_if(f"{who}_{level}").alias(f"{who}_{level}") for level in range(8)])


def sales_cube(current: DataFrame) -> DataFrame:
    """Revenue, online revenue, transactions, buyers and merchants per month, industry and state, and for all subtotals.

    NULL in a dimension means all of its values. A row without a value in a dimension,
    such as an online sale without a state, counts only where that dimension is summed over.

    Everything is first summed up per finest group, of which there are few however many
    sales there are. Distinct counts of finer groups would count a buyer several times, so each
    subset of the dimensions has a count of its own, in which every buyer counts in one finest group.
    """
    keys = [year_month(F.col("ts")).alias("year_month"), "mcc", "merchant_state"]
    rows = current.select(*keys, "client_id", "merchant_id", "amt", F.when(is_online(), F.col("amt")).alias("online"))
    # three branches read these rows: deduplicate the feed once
    workspace(current.sparkSession)
    rows = rows.checkpoint()
    # Buyers and merchants are sorted three times over, so their tasks get smaller parts than the others.
    parts = 4 * rows.rdd.getNumPartitions()
    sums = rows.groupBy(*DIMENSIONS).agg(F.sum("amt").alias("amt"), F.sum("online").alias("online"), F.count("*").alias("n"))
    finest = sums.unionByName(_first_visits(rows, "client_id", parts), True).unionByName(_first_visits(rows, "merchant_id", parts), True)
    counts = [f"{who}_{level}" for who in ("client_id", "merchant_id") for level in range(8)]
    finest = finest.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("amt", "online", "n", *counts)])

    def of_level(who: str) -> F.Column:
        return F.element_at(F.array(*[F.coalesce(F.sum(f"{who}_{level}"), F.lit(0)) for level in range(8)]), (F.grouping_id() + 1).cast("int"))

    cube = finest.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("level"),
        money_sum("amt").cast(MONEY_SUM).alias("revenue"),
        money_sum("online").cast(MONEY_SUM).alias("online_revenue"),
        F.sum("n").alias("txn_count"),
        of_level("client_id").alias("buyers"),
        of_level("merchant_id").alias("merchants"),
    )
    for bit, name in enumerate(reversed(DIMENSIONS)):
        cube = cube.where((F.col("level").bitwiseAND(1 << bit) != 0) | F.col(name).isNotNull())
    return cube.where("txn_count > 0").drop("level")
