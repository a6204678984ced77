"""Keeps the stored KPI history in step with the stored transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import ingest
from cardpulse.plans import reports


def _anchor_texts(months: list[tuple[int, int]], span: int = 3) -> set[str]:
    """The anchors whose period holds one of the months, as 'yyyy-MM'."""
    indices = {y * 12 + m - 1 + k for y, m in months for k in range(span)}
    return {f"{i // 12:04d}-{i % 12 + 1:02d}" for i in indices}


def merge_and_refresh(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, history: str) -> DataFrame:
    """Merge new feed lines into the stored transactions, then renew the KPIs of the periods they touch.

    Returns a row per anchor month and industry of every touched period: 'added',
    'removed' or 'kept', the revenue before, and all KPIs as they are now. Other
    anchors stay as they are stored.

    The old KPIs are noted before the first one is replaced. A run that was stopped
    is finished by the next one, which reports its changes too, with the noted values.
    """
    noted: list[tuple[str, set[str]]] = []

    def refresh(changes: DataFrame, folder: str) -> None:
        months = ingest.changed_months(changes)
        anchors, before = _anchor_texts(months), f"{folder}/kpis_before"
        if not ingest.path_exists(spark, f"{before}/_SUCCESS"):
            stored = reports.read_kpis_history(spark, history)
            stored.where(F.col("anchor").isin(*anchors)).write.mode("overwrite").parquet(before)
        reports.refresh_kpis_history(ingest.read_month_table(spark, table), history, months)
        noted.append((before, anchors))

    ingest.merge_lines(spark, lines, table, quarantine, after=refresh)

    # an anchor that two merges touched was last reported before the first of them
    olds, seen = [], set()
    for path, anchors in noted:
        rows = spark.read.parquet(path).select("anchor", "mcc", F.col("revenue").alias("old_revenue"), F.lit(True).alias("was"))
        olds.append(rows.where(F.col("anchor").isin(*(anchors - seen))))
        seen |= anchors
    new = reports.read_kpis_history(spark, history).where(F.col("anchor").isin(*seen)).withColumn("is", F.lit(True))
    status = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("kept")
    joined = reduce(DataFrame.union, olds).join(new, ["anchor", "mcc"], "full")
    return joined.select("anchor", "mcc", status.alias("status"), "old_revenue", *(c for c in new.columns if c not in ("anchor", "mcc", "is")))
