"""The KPI history and the report store after merges, reruns and stops."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import duck
from pyspark.sql import functions as F
from test_restarts import Stopped, first_and_second, lines

from cardpulse.operators import ingest
from cardpulse.plans import jobs, kpi_history, report_store, reports
from cardpulse.plans.duckdb_sql import CURRENT_ROWS_CTE
from cardpulse.sources.raw import RawTables

CUT = dt.datetime(2021, 6, 1)


def as_set(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refresh_reports_touched_anchors(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    feed = RawTables(spark, data_dir).feed()
    current = lambda rows: jobs.cur.current_transactions(rows)
    after = {(r.anchor, r.mcc): tuple(r)[2:] for r in reports.industry_kpis_history(current(feed)).collect()}
    old = current(feed.where(F.col("received_at") < CUT))
    before = {(r.anchor, r.mcc): r.revenue for r in reports.industry_kpis_history(old).collect()}
    ids = feed.where(F.col("received_at") >= CUT).select("id").distinct()
    months = old.join(ids, "id").select("year", "month").union(current(feed).join(ids, "id").select("year", "month")).distinct().collect()
    anchors = {f"{(i := y * 12 + m - 1 + k) // 12:04d}-{i % 12 + 1:02d}" for y, m in months for k in range(3)}
    expected = {
        (*key, "kept" if key in before and key in after else "added" if key in after else "removed", before.get(key), *after.get(key, (None,) * 7))
        for key in before.keys() | after.keys()
        if key[0] in anchors
    }
    assert as_set(jobs.refresh_kpi_history_job(spark, data_dir)) == expected


def stored(spark, base):
    """The paths of a small store as of the first delivery, and the second one."""
    first, second = first_and_second(spark)
    # the correction takes away the date of a transaction
    second = second.union(lines(spark, (3, "lost", "$7.00", dt.datetime(2020, 2, 9))))
    paths = [f"{base}/{name}" for name in ("t", "q", "h")]
    ingest.ingest_transactions(first, *paths[:2])
    reports.write_kpis_history(reports.industry_kpis_history(ingest.read_month_table(spark, paths[0])), paths[2])
    return paths, second


def is_up_to_date(spark, table: str, history: str) -> bool:
    return as_set(reports.read_kpis_history(spark, history)) == as_set(reports.industry_kpis_history(ingest.read_month_table(spark, table)))


def test_history_equals_a_full_rebuild_and_rests(spark, tmp_path):
    paths, second = stored(spark, tmp_path)
    report = kpi_history.merge_and_refresh(spark, second, *paths)
    found = {(r.anchor, r.status, r.old_revenue, r.revenue) for r in report.collect()}
    # January has lost its last row, and with it its place among the anchors
    assert found == {("2020-01", "removed", 17, None), ("2020-02", "kept", 22, 34)}
    assert is_up_to_date(spark, paths[0], paths[2])
    assert kpi_history.merge_and_refresh(spark, second, *paths).count() == 0
    assert is_up_to_date(spark, paths[0], paths[2])


@pytest.mark.parametrize("step", ["refresh_kpis_history", "write_kpis_history"])
def test_stopped_refresh_is_finished_with_the_old_values(spark, tmp_path, monkeypatch, step):
    paths, second = stored(spark, tmp_path)
    act = getattr(reports, step)

    def act_and_stop(*args):
        act(*args)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(reports, step, act_and_stop)
        with pytest.raises(Stopped):
            kpi_history.merge_and_refresh(spark, second, *paths)
    report = kpi_history.merge_and_refresh(spark, second, *paths)
    assert {(r.anchor, r.status, r.old_revenue, r.revenue) for r in report.collect()} == {("2020-01", "removed", 17, None), ("2020-02", "kept", 22, 34)}
    assert is_up_to_date(spark, paths[0], paths[2])


def test_second_ingest_replaces_the_first(spark, tmp_path):
    path = f"{tmp_path}/a store"
    first, second = first_and_second(spark)
    ingest.ingest_transactions(first, f"{path}/t", f"{path}/q")
    ingest.merge_lines(spark, second, f"{path}/t", f"{path}/q")
    moved = lines(spark, (2, "2020-01-03 10:00", "$5.00", dt.datetime(2020, 2, 5)))
    ingest.ingest_transactions(moved, f"{path}/t", f"{path}/q")
    assert [(r.id, r.month) for r in ingest.read_month_table(spark, f"{path}/t").collect()] == [(2, 1)]
    assert ingest.read_quarantine(spark, f"{path}/q").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_store_holds_what_the_exports_hold(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.rebuild_report_store_job(spark, data_dir, str(tmp_path)).collect()}
    con = duck(data_dir)
    con.execute("CREATE TABLE transactions AS " + CURRENT_ROWS_CTE + " SELECT *, strftime(ts, '%Y-%m') AS period FROM cur")
    con.execute("CREATE TABLE quarantine AS " + CURRENT_ROWS_CTE + " SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors, received_at, '' AS period FROM latest WHERE ts IS NULL")
    con.execute("CREATE TABLE industries AS " + CURRENT_ROWS_CTE + " SELECT *, '' AS period FROM lookup")
    con.execute("CREATE TABLE holders AS SELECT * EXCLUDE (per_capita_income, yearly_income, total_debt), '' AS period FROM card_holder")
    con.execute("CREATE TABLE cards AS SELECT * EXCLUDE (credit_limit), '' AS period FROM card_account")
    compared = set()
    for name in report_store.TABLES:
        for column in con.sql(f"SELECT * EXCLUDE (period) FROM {name}").columns:
            for period, *numbers in con.sql(f"SELECT period, count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {name} GROUP BY ALL").fetchall():
                assert found[name, period, column] == tuple(numbers), (name, period, column)
                compared.add((name, period, column))
    money = {"credit_limit", *report_store.HOLDER_MONEY}
    made = money | {f"{c}_unparsed" for c in money} | {"class_idx", "label", "card_brand_norm", "card_type_norm"}
    assert {key[2] for key in found.keys() - compared} == made

    tables = report_store.read_tables(spark, report_store.current_version(spark, str(tmp_path)))
    assert as_set(tables["holders"].select("id", "class_idx", "label")) == as_set(jobs.with_income_class_job(spark, data_dir).drop("income"))
    assert as_set(tables["holders"].select(*(stripped := jobs.strip_units_job(spark, data_dir)).columns)) == as_set(stripped)


def test_stopped_rebuild_leaves_the_old_store(spark, sf0001, tmp_path, monkeypatch):
    store, raw = str(tmp_path), RawTables(spark, sf0001)
    assert report_store.current_version(spark, store) is None
    full = report_store.rebuild_report_store(raw, store)
    old = report_store.current_version(spark, store)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(report_store, "column_report", stop)
        with pytest.raises(Stopped):
            report_store.rebuild_report_store(raw, store)
    assert report_store.current_version(spark, store) == old
    assert as_set(report_store.rebuild_report_store(raw, store)) == as_set(full)

    # a later export with fewer months leaves nothing of the others
    part = RawTables(spark, f"{tmp_path}/exports")
    for name in ("card_txn", "card_holder", "card_account", "mcc_source"):
        table = raw.table(name)
        (table.where("date LIKE '2020-03%'") if name == "card_txn" else table).write.parquet(part.path(name))
    months = report_store.rebuild_report_store(part, store).where("table_name = 'transactions'").select("year_month").distinct()
    assert [r[0] for r in months.collect()] == ["2020-03"]
