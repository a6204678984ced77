"""Everything that the dashboard reads, rebuilt from the raw exports as one.

A store is a folder with a subfolder for each version and a list of the finished
ones. A version gets on the list once all of its tables are written and read back,
so readers see the old tables or the new ones, never some of each. Earlier versions
stay until you remove them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.classes import card_type_group, income_class, income_label, title_case
from cardpulse.functions.parsing import year_month
from cardpulse.operators import cleaning, ingest
from cardpulse.operators.lookup import load_mcc_lookup
from cardpulse.operators.persona import parse_income
from cardpulse.sources.raw import RawTables

HOLDER_MONEY = ["per_capita_income", "yearly_income", "total_debt"]
TABLES = ("transactions", "quarantine", "holders", "cards", "industries")


def write_tables(raw: RawTables, version: str) -> None:
    """Store the five tables below ``version``.

    Transactions are stored by year and month, with lines that can't be dated in
    ``quarantine``. Money columns of holders and cards become numbers, with text that
    is none in ``<column>_unparsed``. Holders get their income class, cards their
    canonical brand and type.
    """
    ingest.ingest_transactions(raw.feed(), f"{version}/transactions", f"{version}/quarantine")
    level = income_class(parse_income(F.col("per_capita_income")))
    holders = raw.holders().withColumns({"class_idx": level, "label": income_label(level)})
    names = {"card_brand_norm": title_case(F.col("card_brand")), "card_type_norm": card_type_group(F.col("card_type"))}
    cleaning.strip_units(holders, HOLDER_MONEY).write.parquet(f"{version}/holders")
    cleaning.strip_units(raw.cards().withColumns(names), ["credit_limit"]).write.parquet(f"{version}/cards")
    load_mcc_lookup(raw.lookup_source()).write.parquet(f"{version}/industries")


def read_tables(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    tables = {name: spark.read.parquet(f"{version}/{name}") for name in ("holders", "cards", "industries")}
    return tables | {
        "transactions": ingest.read_month_table(spark, f"{version}/transactions"),
        "quarantine": ingest.read_quarantine(spark, f"{version}/quarantine"),
    }


def column_report(name: str, table: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column; of transactions for each month."""
    by = year_month(F.col("ts")) if name == "transactions" else F.lit("")
    counts = [F.struct(F.lit(c).alias("column_name"), (F.count("*") - F.count(c)).alias("nulls"), F.count_distinct(c).alias("distinct_values")) for c in table.columns]
    report = table.groupBy(by.alias("year_month")).agg(F.count("*").alias("rows"), F.array(*counts).alias("columns"))
    return report.select(F.lit(name).alias("table_name"), "year_month", "rows", F.inline("columns")).select(
        "table_name", "year_month", "column_name", "rows", "nulls", "distinct_values"
    )


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder with the latest complete version, for ``read_tables``; None if there is none yet."""
    if not ingest.path_exists(spark, f"{store}/versions"):
        return None
    return spark.read.schema("built_at timestamp_ntz, version string").parquet(f"{store}/versions").agg(F.max_by("version", "built_at")).first()[0]


def rebuild_report_store(raw: RawTables, store: str) -> DataFrame:
    """Build a new version of the store, check what was stored and make it the current one.

    Returns a row per table, month (of transactions, else empty) and column, computed
    from the stored tables. A run that stops leaves the version before as the current one.
    """
    spark, now = raw.spark, dt.datetime.now(dt.UTC).replace(tzinfo=None)
    version = f"{store}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_tables(raw, version)
    tables = read_tables(spark, version)
    reduce(DataFrame.union, (column_report(name, tables[name]) for name in TABLES)).write.parquet(f"{version}/report")
    # appended, not replaced: a stop while writing never loses the versions before
    spark.createDataFrame([(now, version)], "built_at timestamp_ntz, version string").coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return spark.read.parquet(f"{version}/report")
