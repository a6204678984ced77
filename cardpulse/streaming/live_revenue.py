"""Live revenue from the feed: monthly per merchant, daily per industry, late lines.

A line counts when it can be dated and arrives no more than ``allowed_lateness``
after its purchase; per id the latest counted line wins, so corrections
replace earlier versions and repeats count once. Later lines are written to a
side table, never dropped silently.

Counted lines are kept in a month-partitioned table (the stream's state,
updated with the same merge as the ingest). After each batch only the months
that changed are re-aggregated and replaced in the result tables. A daily
window is final once the stream's watermark, the latest ``received_at`` seen
minus the allowance, has passed its end: no counted line can reach it any
more. Final windows are appended to their own table exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.parsing import MONEY_SUM, money_sum, purchase_time, year_month
from cardpulse.operators.ingest import changed_months, merge_lines, month_filter, path_exists, read_month_table
from cardpulse.operators.sales import is_online
from cardpulse.streaming.landing import read_landing_stream

LATE_COLUMNS = ["id", "received_at", "ts", "late_days", "merchant_id", "amount"]
LATE_TABLE_SCHEMA = (
    "id bigint, received_at timestamp_ntz, ts timestamp_ntz, late_days int, merchant_id bigint, "
    "amount string, arrival_month string"
)
MONTHLY_SCHEMA = "merchant_id bigint, year_month string, revenue decimal(28,2), txn_count bigint"
DAILY_SCHEMA = "day date, mcc int, revenue decimal(28,2), txn_count bigint, online_count bigint, year_month string"


@dataclass(frozen=True)
class LiveRevenue:
    """Folders of the live pipeline under one base path."""

    base: str
    allowed_lateness_days: int = 30

    @property
    def counted(self) -> str:
        return f"{self.base}/counted"

    @property
    def counted_quarantine(self) -> str:
        return f"{self.base}/counted_undatable"

    @property
    def late(self) -> str:
        return f"{self.base}/late_lines"

    @property
    def monthly(self) -> str:
        return f"{self.base}/monthly_merchant_revenue"

    @property
    def daily(self) -> str:
        return f"{self.base}/daily_industry_revenue"

    @property
    def closed_days(self) -> str:
        return f"{self.base}/closed_days"

    @property
    def watermark(self) -> str:
        return f"{self.base}/watermark"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    # -- batch logic ---------------------------------------------------------

    def split(self, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Counted and late lines of a batch with its purchase times ``_ts``; undatable lines are ignored."""
        dated = parsed.where(F.col("_ts").isNotNull())
        limit = F.col("_ts") + F.make_dt_interval(F.lit(self.allowed_lateness_days))
        counted = dated.where(F.col("received_at") <= limit).drop("_ts")
        late = dated.where(F.col("received_at") > limit).select(
            "id",
            "received_at",
            F.col("_ts").alias("ts"),
            # Whole days of the (positive) zone-free interval between purchase and arrival.
            F.extract(F.lit("DAY"), F.col("received_at") - F.col("_ts")).cast("int").alias("late_days"),
            "merchant_id",
            "amount",
        )
        return counted, late

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Late lines, counted lines and the watermark are all taken from the batch: read and date it once.
        parsed = batch.withColumn("_ts", purchase_time(F.col("date"))).persist()
        try:
            counted, late = self.split(parsed)
            self._append_late(spark, late)
            merge_lines(spark, counted, self.counted, self.counted_quarantine, after=self._refresh_changed)
            self._advance_watermark(spark, parsed)
        finally:
            parsed.unpersist()

    def _refresh_changed(self, changes: DataFrame, folder: str) -> None:
        months = changed_months(changes)
        if months:
            self._refresh(changes.sparkSession, months)

    def _append_late(self, spark: SparkSession, late: DataFrame) -> None:
        """Append late lines not seen before.

        The side table is partitioned by arrival month; a repeated line has
        the same ``received_at``, so only the batch's arrival months are read
        to drop repeats.
        """
        fresh = late.dropDuplicates(["id", "received_at"]).withColumn(
            "arrival_month", year_month(F.col("received_at"))
        )
        if path_exists(spark, self.late):
            arrivals = [r[0] for r in fresh.select("arrival_month").distinct().collect()]
            seen = (
                spark.read.schema(LATE_TABLE_SCHEMA)
                .parquet(self.late)
                .where(F.col("arrival_month").isin(arrivals))
                .select("id", "received_at")
            )
            fresh = fresh.join(seen, ["id", "received_at"], "left_anti")
        fresh.hint("rebalance", "arrival_month").write.mode("append").partitionBy("arrival_month").parquet(self.late)

    def _refresh(self, spark: SparkSession, months: list[tuple[int, int]]) -> None:
        """Re-aggregate the changed purchase months (a partition-pruned read of the counted lines)."""
        rows = read_month_table(spark, self.counted).where(month_filter(months))
        touched = rows.select("merchant_id", "mcc", "ts", "amt", "merchant_city", year_month(F.col("ts")).alias("year_month")).persist()
        try:
            self._replace_results(touched)
        finally:
            touched.unpersist()

    def _replace_results(self, touched: DataFrame) -> None:
        monthly = touched.groupBy("merchant_id", "year_month").agg(
            money_sum("amt").alias("revenue"), F.count(F.lit(1)).alias("txn_count")
        )
        (
            monthly.hint("rebalance", "year_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year_month")
            .parquet(self.monthly)
        )
        daily = touched.groupBy(F.to_date("ts").alias("day"), "mcc", "year_month").agg(
            money_sum("amt").alias("revenue"),
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_online()).alias("online_count"),
        )
        (
            daily.hint("rebalance", "year_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year_month")
            .parquet(self.daily)
        )

    def _advance_watermark(self, spark: SparkSession, batch: DataFrame) -> None:
        seen = batch.agg(F.max("received_at")).first()[0]
        if seen is None:
            return
        # Appended, not replaced: a stop while writing never loses the watermark.
        spark.createDataFrame([(seen,)], "seen timestamp_ntz").coalesce(1).write.mode("append").parquet(self.watermark)

    def close_days(self, spark: SparkSession) -> None:
        """Append the days that no counted line can reach any more.

        Call it when all landed files are processed: files of one delivery
        overlap in time, so the latest arrival of one says nothing about the rest.
        """
        if not path_exists(spark, self.watermark) or not path_exists(spark, self.daily):
            return
        seen = spark.read.parquet(self.watermark).agg(F.max("seen")).first()[0]
        seen_text = seen.strftime("%Y-%m-%d %H:%M:%S.%f")
        cutoff = F.lit(seen_text).cast("timestamp_ntz") - F.make_dt_interval(F.lit(self.allowed_lateness_days))
        daily = spark.read.schema(DAILY_SCHEMA).parquet(self.daily)
        closed = daily.where((F.col("day") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz") <= cutoff)
        if path_exists(spark, self.closed_days):
            done = spark.read.parquet(self.closed_days).select("day").distinct()
            closed = closed.join(done, "day", "left_anti")
        closed.drop("year_month").write.mode("append").parquet(self.closed_days)

    # -- running -----------------------------------------------------------------

    def run(self, spark: SparkSession, landing_dir: str) -> None:
        """Process every file now in the landing folder, then stop (restartable)."""
        query = (
            read_landing_stream(spark, landing_dir)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.close_days(spark)

    # -- results -----------------------------------------------------------------

    def monthly_result(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MONTHLY_SCHEMA).parquet(self.monthly).select(
            "merchant_id", "year_month", F.col("revenue").cast(MONEY_SUM), "txn_count"
        )

    def daily_result(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(DAILY_SCHEMA).parquet(self.daily).select(
            "day", "mcc", "revenue", "txn_count", "online_count"
        )

    def late_result(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LATE_TABLE_SCHEMA).parquet(self.late).select(*LATE_COLUMNS)
