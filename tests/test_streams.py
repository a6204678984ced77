"""How the streams divide what has landed into batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardpulse.operators import ingest
from cardpulse.schema import FEED_SCHEMA
from cardpulse.streaming import ingest_stream, live_revenue


def land(spark, folder: str, ids: range) -> None:
    """One file for each id; the lines are made up for the test."""
    rows = [(i, "2020-01-05 10:00", 1, 2, "$2.00", "Chip Transaction", 3, "Reno", "NV", 89501.0, 5411, None, dt.datetime(2020, 1, 6 + i)) for i in ids]
    spark.createDataFrame(rows, FEED_SCHEMA).repartitionByRange(len(rows), "id").write.mode("append").parquet(folder)


@pytest.mark.parametrize("module", [ingest_stream, live_revenue])
def test_waiting_files_are_merged_together(spark, tmp_path, monkeypatch, module):
    merges = []

    def merge(*args, **kwargs):
        merges.append(1)
        return ingest.merge_lines(*args, **kwargs)

    monkeypatch.setattr(module, "merge_lines", merge)
    landing, live = f"{tmp_path}/landing", live_revenue.LiveRevenue(f"{tmp_path}/live")
    land(spark, landing, range(4))
    if module is live_revenue:
        live.run(spark, landing)
    else:
        ingest_stream.run_ingest_stream(spark, landing, f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/c")
    assert len(merges) == 1
    if module is live_revenue:
        assert [(r.revenue, r.txn_count) for r in live.monthly_result(spark).collect()] == [(Decimal(8), 4)]
    else:
        assert sorted(r.id for r in ingest.read_month_table(spark, f"{tmp_path}/t").collect()) == list(range(4))


def test_a_merge_reads_its_new_lines_once(spark, tmp_path):
    """Counts how often Spark asks the source for its only line; the line is made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def line(_):
        read.add(1)
        yield (1, "2020-01-05 10:00", 1, 2, "$2.00", "Chip Transaction", 3, "Reno", "NV", 89501.0, 5411, None, dt.datetime(2020, 1, 6))

    lines = spark.createDataFrame(spark.sparkContext.parallelize([0], 1).mapPartitions(line), FEED_SCHEMA)
    assert ingest.merge_lines(spark, lines, f"{tmp_path}/t", f"{tmp_path}/q").count() == 1
    assert read.value == 1
