"""Merges, live revenue and the KPI history after a stop half-way."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import ingest
from cardpulse.plans import reports
from cardpulse.schema import FEED_SCHEMA
from cardpulse.streaming.live_revenue import LiveRevenue


class Stopped(Exception):
    pass


def lines(spark, *rows):
    """Invented feed lines: (id, date, amount, received)."""
    full = [(i, date, 1, 2, amount, "Chip Transaction", 3, "Reno", "NV", 89501.0, 5411, None, at) for i, date, amount, at in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def first_and_second(spark):
    first = lines(
        spark,
        (1, "2020-01-31 23:00", "$10.00", dt.datetime(2020, 2, 1)),
        (2, "2020-02-03 10:00", "$5.00", dt.datetime(2020, 2, 4)),
        (3, "2020-01-20 10:00", "$7.00", dt.datetime(2020, 1, 21)),
        (4, "no date", "$8.00", dt.datetime(2020, 1, 22)),
    )
    second = lines(
        spark,
        (1, "2020-02-01 01:00", "$12.00", dt.datetime(2020, 2, 8)),
        (4, "2020-02-07 10:00", "$8.00", dt.datetime(2020, 2, 8)),
        (5, "2020-02-07 11:00", "$9.00", dt.datetime(2020, 2, 8)),
    )
    return first, second


@pytest.mark.parametrize("step", ["write_corrections", "write_quarantine", "after"])
def test_next_merge_finishes_a_stopped_one(spark, tmp_path, monkeypatch, step):
    first, second = first_and_second(spark)
    table, quarantine = f"{tmp_path}/t", f"{tmp_path}/q"
    ingest.ingest_transactions(first, table, quarantine)
    reported = []

    def after(changes, folder):
        if step == "after" and not reported:
            reported.append(set())
            raise Stopped
        reported.append({r.id for r in changes.collect()})

    with monkeypatch.context() as patched:
        if step != "after":
            write = getattr(ingest, step)

            def write_and_stop(rows, path):
                write(rows, path)
                if path.startswith(str(tmp_path)):
                    raise Stopped

            patched.setattr(ingest, step, write_and_stop)
        with pytest.raises(Stopped):
            ingest.merge_lines(spark, second, table, quarantine, after)

    assert ingest.merge_lines(spark, second, table, quarantine, after).count() == 0
    assert set().union(*reported) == {1, 4, 5}
    stored = sorted((r.id, r.month, r.amt) for r in ingest.read_month_table(spark, table).collect())
    assert stored == [(1, 2, 12), (2, 2, 5), (3, 1, 7), (4, 2, 8), (5, 2, 9)]
    assert ingest.read_quarantine(spark, quarantine).count() == 0


@pytest.mark.parametrize("step", ["write_month_table", "_clear_corrections"])
@pytest.mark.parametrize("next_job", ["merge", "compaction"])
def test_a_stopped_compaction_is_finished(spark, tmp_path, monkeypatch, step, next_job):
    first, second = first_and_second(spark)
    table, quarantine = f"{tmp_path}/t", f"{tmp_path}/q"
    ingest.ingest_transactions(first, table, quarantine)
    ingest.merge_lines(spark, second, table, quarantine)
    # the only row that January has left moves as well, so its folder must end up empty
    moved = lines(spark, (3, "2020-02-20 10:00", "$7.00", dt.datetime(2020, 2, 21)))
    ingest.merge_lines(spark, moved, table, quarantine)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(ingest, step, stop)
        with pytest.raises(Stopped):
            ingest.compact_months(spark, table)
    if next_job == "merge":
        assert ingest.merge_lines(spark, second, table, quarantine).count() == 0
    else:
        ingest.compact_months(spark, table)
    stored = sorted((r.id, r.month, r.amt) for r in ingest.read_month_table(spark, table).collect())
    assert stored == [(1, 2, 12), (2, 2, 5), (3, 2, 7), (4, 2, 8), (5, 2, 9)]
    assert spark.read.schema(ingest.CURRENT_SCHEMA).parquet(table).count() == 5


def test_replayed_batch_refreshes_live_revenue(spark, tmp_path, monkeypatch):
    first, second = first_and_second(spark)
    live = LiveRevenue(str(tmp_path))
    live.process(first, 0)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(LiveRevenue, "_refresh", stop)
        with pytest.raises(Stopped):
            live.process(second, 1)
    live.process(second, 1)
    got = {r.year_month: (r.revenue, r.txn_count) for r in live.monthly_result(spark).collect()}
    assert got == {"2020-01": (Decimal(7), 1), "2020-02": (Decimal(34), 4)}


def test_days_close_once_all_files_are_processed(spark, tmp_path):
    live = LiveRevenue(str(tmp_path))
    # two files of one delivery, the later arrivals first
    live.process(lines(spark, (1, "2020-01-01 10:00", "$10.00", dt.datetime(2020, 1, 2)), (9, "2020-03-01 10:00", "$1.00", dt.datetime(2020, 3, 2))), 0)
    live.process(lines(spark, (2, "2020-01-01 11:00", "$5.00", dt.datetime(2020, 1, 3))), 1)
    live.close_days(spark)
    live.close_days(spark)
    assert [(str(r.day), r.revenue) for r in spark.read.parquet(live.closed_days).collect()] == [("2020-01-01", 15)]


def test_history_drops_an_anchor_that_lost_its_rows(spark, tmp_path):
    first, _ = first_and_second(spark)
    ingest.ingest_transactions(first, f"{tmp_path}/t", f"{tmp_path}/q")
    current = ingest.read_month_table(spark, f"{tmp_path}/t")
    path = f"{tmp_path}/history"
    reports.write_kpis_history(reports.industry_kpis_history(current), path)
    left = current.where("month <> 1")
    reports.refresh_kpis_history(left, path, [(2020, 1)])
    full = reports.industry_kpis_history(left)
    got = spark.read.parquet(path).withColumn("anchor", F.col("anchor").cast("string")).select(*full.columns)
    assert got.collect() == full.collect()
