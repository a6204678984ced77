"""Stored-table ingest, merges and reruns."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from cardpulse.operators import ingest
from cardpulse.operators.current import current_transactions
from cardpulse.sources.raw import RawTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_then_rerun_gives_same_rows(spark, sf0001):
    feed = RawTables(spark, sf0001).feed()
    base = tempfile.mkdtemp(prefix="ingest-")
    ingest.ingest_transactions(feed, f"{base}/t", f"{base}/q")
    first = _rows(ingest.read_month_table(spark, f"{base}/t"))
    ingest.ingest_transactions(feed, f"{base}/t", f"{base}/q")
    second = _rows(ingest.read_month_table(spark, f"{base}/t"))
    assert first == second == _rows(current_transactions(feed))
    ids = ingest.read_month_table(spark, f"{base}/t").groupBy("id").count().where(F.col("count") > 1).count()
    assert ids == 0


def test_merge_equals_full_ingest(spark, sf0001):
    feed = RawTables(spark, sf0001).feed()
    base = tempfile.mkdtemp(prefix="merge-")
    cut = F.lit("2019-06-01 00:00:00").cast("timestamp_ntz")
    ingest.ingest_transactions(feed.where(F.col("received_at") < cut), f"{base}/t", f"{base}/q")
    changes = ingest.merge_lines(spark, feed.where(F.col("received_at") >= cut), f"{base}/t", f"{base}/q")
    assert changes.count() > 0
    assert _rows(ingest.read_month_table(spark, f"{base}/t")) == _rows(current_transactions(feed))
    # Merging the same lines again changes nothing.
    again = ingest.merge_lines(spark, feed.where(F.col("received_at") >= cut), f"{base}/t", f"{base}/q")
    assert again.count() == 0
    assert _rows(ingest.read_month_table(spark, f"{base}/t")) == _rows(current_transactions(feed))


def test_merge_moves_a_row_between_months(spark):
    base = tempfile.mkdtemp(prefix="move-")
    from cardpulse.schema import FEED_SCHEMA

    def line(id_, date, amount, received):
        return (id_, date, 1, 2, amount, "Chip Transaction", 3, "Reno", "NV", 89501.0, 5411, None, received)

    import datetime as dt

    # Invented feed lines for the test: id 1 is corrected into another month,
    # id 2 becomes undatable, id 3 is new and id 4 is repeated unchanged.
    old = spark.createDataFrame(
        [
            line(1, "2020-01-31 23:00", "$10.00", dt.datetime(2020, 2, 1)),
            line(2, "2020-01-15 10:00", "$5.00", dt.datetime(2020, 1, 16)),
            line(4, "2020-01-20 10:00", "$7.00", dt.datetime(2020, 1, 21)),
        ],
        FEED_SCHEMA,
    )
    new = spark.createDataFrame(
        [
            line(1, "2020-02-01 01:00", "$12.00", dt.datetime(2020, 3, 1)),
            line(2, "not a date", "$5.00", dt.datetime(2020, 3, 2)),
            line(3, "2020-02-10 10:00", "$-3.00", dt.datetime(2020, 3, 3)),
            line(4, "2020-01-20 10:00", "$7.00", dt.datetime(2020, 1, 21)),
        ],
        FEED_SCHEMA,
    )
    ingest.ingest_transactions(old, f"{base}/t", f"{base}/q")
    changes = {r["id"]: r for r in ingest.merge_lines(spark, new, f"{base}/t", f"{base}/q").collect()}
    assert set(changes) == {1, 3}
    assert changes[1]["moved"] and not changes[1]["is_new"]
    assert changes[3]["is_new"] and changes[3]["new_amt"] == -3
    stored = {r["id"]: r for r in ingest.read_month_table(spark, f"{base}/t").collect()}
    assert set(stored) == {1, 3, 4}
    assert (stored[1]["year"], stored[1]["month"]) == (2020, 2)
    quarantined = [r["id"] for r in ingest.read_quarantine(spark, f"{base}/q").collect()]
    assert quarantined == [2]


def test_kpi_history_refreshes_only_changed_anchors(spark, sf0001):
    from cardpulse.plans import reports

    feed = RawTables(spark, sf0001).feed()
    base = tempfile.mkdtemp(prefix="history-")
    cut = F.lit("2021-03-01 00:00:00").cast("timestamp_ntz")
    ingest.ingest_transactions(feed.where(F.col("received_at") < cut), f"{base}/t", f"{base}/q")
    stored = ingest.read_month_table(spark, f"{base}/t")
    reports.write_kpis_history(reports.industry_kpis_history(stored), f"{base}/h")
    changes = ingest.merge_lines(spark, feed.where(F.col("received_at") >= cut), f"{base}/t", f"{base}/q")
    months = ingest.changed_months(changes)
    assert months
    reports.refresh_kpis_history(ingest.read_month_table(spark, f"{base}/t"), f"{base}/h", months)
    refreshed = spark.read.parquet(f"{base}/h")
    full = reports.industry_kpis_history(current_transactions(feed))
    cols = full.columns

    def rows(df):
        out = []
        for r in df.select(*cols).collect():
            out.append(tuple(round(x, 9) if isinstance(x, float) else x for x in r))
        return sorted(out, key=str)

    assert rows(refreshed.withColumn("anchor", F.col("anchor").cast("string"))) == rows(full)


def test_a_very_late_line_leaves_all_month_files_alone(spark, sf0001):
    feed = RawTables(spark, sf0001).feed()
    base = tempfile.mkdtemp(prefix="late-")
    ingest.ingest_transactions(feed, f"{base}/t", f"{base}/q")
    months = lambda: {str(f): f.stat().st_mtime_ns for f in Path(f"{base}/t").glob("year=*/month=*/*.parquet")}
    before = months()
    oldest = current_transactions(feed).orderBy("ts", "id").first()
    late = feed.where(F.col("id") == oldest["id"]).limit(1)
    late = late.withColumns({"amount": F.lit("$1.25"), "received_at": F.lit("2099-01-01").cast("timestamp_ntz")})
    changes = ingest.merge_lines(spark, late, f"{base}/t", f"{base}/q").collect()
    assert [(r["id"], str(r["new_amt"]), r["moved"]) for r in changes] == [(oldest["id"], "1.25", False)]
    assert months() == before
    expected = _rows(current_transactions(feed.unionByName(late)))
    assert _rows(ingest.read_month_table(spark, f"{base}/t")) == expected
    ingest.compact_months(spark, f"{base}/t")
    rewritten = {Path(f).parent.name for f, t in before.items() if months().get(f) != t}
    assert rewritten == {f"month={oldest['month']}"}
    assert _rows(ingest.read_month_table(spark, f"{base}/t")) == expected


def test_periods_prune_corrections_too(spark, sf0001):
    feed = RawTables(spark, sf0001).feed()
    base = tempfile.mkdtemp(prefix="late-")
    cut = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    ingest.ingest_transactions(feed.where(F.col("received_at") < cut), f"{base}/t", f"{base}/q")
    ingest.merge_lines(spark, feed.where(F.col("received_at") >= cut), f"{base}/t", f"{base}/q")
    period = ingest.read_month_table(spark, f"{base}/t").where(ingest.month_filter([(2020, 3)]))
    scans = period._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1:]
    assert len(scans) >= 3 and all("year" in scan.split("PushedFilters")[0] for scan in scans)
