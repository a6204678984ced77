"""Declared-schema scans of the four raw exports.

Each export is read with its schema declared rather than inferred, so a scan
never needs a sampling pass and later columns cannot silently change type.
Only the columns a query selects are read from Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardpulse.schema import CARD_SCHEMA, FEED_SCHEMA, HOLDER_SCHEMA, LOOKUP_SOURCE_SCHEMA

FEED = "card_txn"
HOLDERS = "card_holder"
CARDS = "card_account"
LOOKUP = "mcc_source"


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The transaction feed, one row per delivered line."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_holders(spark: SparkSession, path: str) -> DataFrame:
    """The card-holder export."""
    return spark.read.schema(HOLDER_SCHEMA).parquet(path)


def read_cards(spark: SparkSession, path: str) -> DataFrame:
    """The card export."""
    return spark.read.schema(CARD_SCHEMA).parquet(path)


def read_lookup_source(spark: SparkSession, path: str) -> DataFrame:
    """The category-code lookup file(s): name and full JSON text."""
    return spark.read.schema(LOOKUP_SOURCE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The four exports found under one folder as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return _table_path(self.data_dir, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path(FEED))

    def holders(self) -> DataFrame:
        return read_holders(self.spark, self.path(HOLDERS))

    def cards(self) -> DataFrame:
        return read_cards(self.spark, self.path(CARDS))

    def lookup_source(self) -> DataFrame:
        return read_lookup_source(self.spark, self.path(LOOKUP))

    def table(self, name: str) -> DataFrame:
        readers = {FEED: self.feed, HOLDERS: self.holders, CARDS: self.cards, LOOKUP: self.lookup_source}
        return readers[name]()
