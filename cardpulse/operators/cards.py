"""Card attributes of transactions and card mix per industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.classes import card_type_group, title_case
from cardpulse.functions.parsing import trunc2


def normalize_cards(cards: DataFrame) -> DataFrame:
    """Canonical card type group and title-cased brand of every card."""
    return cards.select(
        "id",
        "client_id",
        title_case(F.col("card_brand")).alias("card_brand_norm"),
        card_type_group(F.col("card_type")).alias("card_type_norm"),
    )


def with_cards(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Attach raw brand and type of each row's card; unknown cards give NULLs."""
    attrs = cards.select(F.col("id").alias("card_id"), "card_brand", "card_type")
    return tx.join(attrs, "card_id", "left").select(*tx.columns, "card_brand", "card_type")


def card_usage(tx: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions per (industry, normalised brand, normalised type).

    Rows are first counted per ``(mcc, card_id)`` so the join with the card
    export moves one row per card and industry rather than one per purchase.
    Unknown cards and NULL brands drop out.
    """
    per_card = tx.groupBy("mcc", "card_id").agg(F.count(F.lit(1)).alias("_n"))
    norm = normalize_cards(cards).select(
        F.col("id").alias("card_id"),
        F.col("card_brand_norm").alias("card_brand"),
        F.col("card_type_norm").alias("card_type"),
    )
    joined = per_card.join(norm, "card_id").where(F.col("card_brand").isNotNull())
    return joined.groupBy("mcc", "card_brand", "card_type").agg(F.sum("_n").alias("txn_count"))


def card_usage_share(usage: DataFrame) -> DataFrame:
    """Each type's truncated percentage of its (industry, brand) transactions."""
    brand_total = F.sum("txn_count").over(Window.partitionBy("mcc", "card_brand"))
    return usage.withColumn(
        "pct", trunc2(F.col("txn_count") * F.lit(100) / brand_total.cast("double"))
    )
