"""Continuous ingest: new feed lines upserted into the month table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators.ingest import compact_months, merge_lines, read_month_table
from cardpulse.streaming.landing import read_landing_stream


def run_ingest_stream(
    spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str, checkpoint: str
) -> None:
    """Process every file now in the landing folder, then stop.

    Progress lives in ``checkpoint``: a restart continues with unprocessed
    files only, and a batch replayed after a failure merges to the same rows.
    At the end, the corrections of all batches are folded into the months.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_lines(batch.sparkSession, batch, table_path, quarantine_path)

    query = (
        read_landing_stream(spark, landing_dir)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact_months(spark, table_path)


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_month_table(spark, table_path)
