"""Declared schemas of the raw exports and the typed analysis tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw transaction feed: money and purchase time arrive as text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.DoubleType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("errors", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

HOLDER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("current_age", T.IntegerType()),
        T.StructField("retirement_age", T.IntegerType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("birth_month", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("per_capita_income", T.StringType()),
        T.StructField("yearly_income", T.StringType()),
        T.StructField("total_debt", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("num_credit_cards", T.IntegerType()),
    ]
)

CARD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("expires", T.StringType()),
        T.StructField("cvv", T.IntegerType()),
        T.StructField("has_chip", T.StringType()),
        T.StructField("num_cards_issued", T.IntegerType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("acct_open_date", T.StringType()),
        T.StructField("year_pin_last_changed", T.IntegerType()),
        T.StructField("card_on_dark_web", T.StringType()),
    ]
)

LOOKUP_SOURCE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]
)

# Typed, current transaction rows: one per id, stored by purchase month.
CURRENT_COLUMNS = [
    "id", "ts", "amt", "amount_unparsed", "client_id", "card_id", "use_chip",
    "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors",
    "received_at", "year", "month",
]

# Columns of an analysis period slice.
PERIOD_COLUMNS = [
    "id", "ts", "amt", "merchant_id", "mcc", "client_id", "merchant_city",
    "merchant_state", "card_id",
]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
