"""Inputs at the edges of what the exports may hold; all rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardpulse.functions.parsing import parse_amount, purchase_time
from cardpulse.operators.cleaning import csv_to_parquet, write_header_csv
from cardpulse.operators.current import current_rows_where
from cardpulse.operators.lookup import load_mcc_lookup


def test_long_amounts_are_read_whole(spark):
    rows = spark.createDataFrame([("$" + "0" * 70 + "5.00",)], "amount string")
    assert rows.select(parse_amount(F.col("amount"))).first()[0] == Decimal("5.00")


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2020-01-01 10:00:60",), ("2020-01-01 10:00:59",)], "date string")
    assert [r[0] is None for r in rows.select(purchase_time(F.col("date"))).collect()] == [True, False]


def test_later_lookup_entry_wins(spark):
    source = spark.createDataFrame([("codes", '{"1": "x", "2": "y", "1": "z"}')], "file_name string, body string")
    assert {tuple(r) for r in load_mcc_lookup(source).collect()} == {("1", "z"), ("2", "y")}


def test_csv_keeps_padding_and_line_breaks(spark, tmp_path):
    rows = [(1, " padded "), (2, "two\nlines"), (3, "  "), (4, None)]
    write_header_csv(spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "csv"))
    back = csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "parquet"))
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_newest_version_counts_when_ids_do_not_rise_with_dates(spark):
    line = "id long, date string, client_id long, card_id long, amount string, use_chip string, merchant_id long, merchant_city string, merchant_state string, zip double, mcc int, errors string, received_at timestamp_ntz"
    rest = (1, 1, "$1.00", "Swipe Transaction", 1, "Town", "TX", None, 5411, None)
    lines = [(9, "2020-01-05 10:00", "2020-01-05"), (2, "2020-03-01 10:00", "2020-03-01"), (5, "2020-01-06 10:00", "2020-01-06"), (5, "2020-02-06 10:00", "2020-02-07"), (3, "2020-01-09 10:00", "2020-01-09")]
    feed = spark.createDataFrame([(i, date, *rest, None) for i, date, _ in lines], line)
    feed = feed.withColumn("received_at", F.col("date").cast("timestamp_ntz"))
    found = current_rows_where(feed, F.col("month") == 1, columns=["id", "month"])
    assert sorted(r.id for r in found.collect()) == [3, 9]
