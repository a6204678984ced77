"""Validation reports over the raw exports, run before the analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.classes import income_class
from cardpulse.functions.parsing import parse_amount, purchase_time, year_month
from cardpulse.operators.persona import parse_income


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per purchase month of each line (NULL for undatable lines): repeats,
    corrections, late arrival and unparsable amounts.

    Copies of a line are first collapsed to one row with a multiplicity, which
    keeps every later count exact. Their flags are then sorted by id and month, where
    the second line marks a versioned id, and summed per month. A hash table by
    month and id would hold nearly all lines of a task a second time.
    """
    ts = purchase_time(F.col("date"))
    # Lines equal in id and received_at are copies, so the other columns need not be compared.
    lines = feed.groupBy("id", "received_at", "date", "amount").agg(F.count(F.lit(1)).alias("k"))
    typed = lines.withColumns({"ts": ts, "amt": parse_amount(F.col("amount"))})
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")
    flagged = typed.select(
        year_month(F.col("ts")).alias("year_month"),
        "id",
        "k",
        late.alias("late"),
        (F.col("amount").isNotNull() & F.col("amt").isNull()).alias("bad"),
        F.col("amount").isNull().alias("no_amount"),
    )
    place = F.row_number().over(Window.partitionBy("id", "year_month").orderBy("id"))

    def lines_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("k")).otherwise(0))

    return flagged.withColumn("place", place).groupBy("year_month").agg(
        F.sum("k").alias("lines"),
        F.sum(F.col("k") - 1).alias("repeat_lines"),
        F.count_if(F.col("place") == 2).alias("versioned_ids"),
        lines_where(F.col("late")).alias("late_lines"),
        lines_where(F.col("bad")).alias("bad_amount"),
        lines_where(F.col("no_amount")).alias("null_amount"),
    )


def holder_checks(holders: DataFrame) -> dict[str, F.Column]:
    """Failure predicate of every card-holder check."""
    income = parse_income(F.col("per_capita_income"))
    gender = F.lower(F.col("gender"))
    score = F.col("credit_score")
    return {
        "birth_date": F.col("birth_year").isNull()
        | F.col("birth_month").isNull()
        | ~F.col("birth_month").between(1, 12),
        "income": income.isNull(),
        "income_class": income.isNotNull() & income_class(income).isNull(),
        "gender": gender.isNull() | ~gender.isin("female", "male"),
        "credit_score": score.isNull() | ~score.between(300, 850),
    }


def holder_failures(holders: DataFrame) -> DataFrame:
    """``(check_name, id)`` of every holder failing a check."""
    checks = holder_checks(holders)
    failing = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return holders.select("id", F.explode(failing).alias("check_name")).select("check_name", "id")


def holder_export_quality(holders: DataFrame) -> DataFrame:
    """Failing and total holders per check, in one pass over the export."""
    checks = holder_checks(holders)
    agg = holders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(pred).alias(name) for name, pred in checks.items()],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("bad_rows")) for name in checks]
    )
    return agg.select(F.inline(rows), "total_rows")


def orphan_reference_report(current: DataFrame, holders: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions whose buyer or card is unknown, cards of another client, and ownerless cards.

    Transactions are first counted per ``(client_id, card_id)``, so the joins
    with the exports move one row per key pair instead of one per purchase.
    """
    pairs = current.groupBy("client_id", "card_id").agg(F.count(F.lit(1)).alias("n"))
    holder_ids = holders.select(F.col("id").alias("_holder")).distinct()
    card_owner = cards.select(F.col("id").alias("_card"), F.col("client_id").alias("_owner"))
    checked = pairs.join(holder_ids, pairs["client_id"] == holder_ids["_holder"], "left").join(
        card_owner, pairs["card_id"] == card_owner["_card"], "left"
    )
    no_client = F.col("_holder").isNull()
    no_card = F.col("_card").isNull()
    other_owner = F.col("_card").isNotNull() & ~F.col("_owner").eqNullSafe(F.col("client_id"))
    txn = checked.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(no_client, F.col("n")).otherwise(0)).alias("txn_client"),
        F.count_distinct(F.when(no_client, F.col("client_id"))).alias("txn_client_keys"),
        F.sum(F.when(no_card, F.col("n")).otherwise(0)).alias("txn_card"),
        F.count_distinct(F.when(no_card, F.col("card_id"))).alias("txn_card_keys"),
        F.sum(F.when(other_owner, F.col("n")).otherwise(0)).alias("txn_card_owner"),
        F.count_distinct(F.when(other_owner, F.col("card_id"))).alias("txn_card_owner_keys"),
    )
    owners = cards.join(holder_ids, cards["client_id"] == holder_ids["_holder"], "left")
    card_rows = owners.agg(
        F.count(F.lit(1)).alias("card_total"),
        F.count_if(F.col("_holder").isNull()).alias("card_client"),
        F.count_distinct(F.when(F.col("_holder").isNull(), F.col("client_id"))).alias("card_client_keys"),
    )
    both = txn.crossJoin(card_rows)

    def row(name: str, total: str):
        return F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("bad_rows"),
            F.col(f"{name}_keys").cast("bigint").alias("distinct_keys"),
            F.coalesce(F.col(total), F.lit(0)).cast("bigint").alias("total_rows"),
        )

    rows = F.array(
        row("txn_client", "total"), row("txn_card", "total"), row("txn_card_owner", "total"),
        row("card_client", "card_total"),
    )
    return both.select(F.inline(rows))
