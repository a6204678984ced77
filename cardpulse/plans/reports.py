"""Composite per-entity reports: one row per industry or merchant of a period.

Each report reads the period slice once per aggregation grain and joins the
small per-entity results. Spark reuses the identical scan-and-deduplicate
subplan (the same exchange) across the branches of one report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.classes import INCOME_CLASSES, score_band
from cardpulse.functions.formatting import count_text, german_number, money_text
from cardpulse.functions.parsing import MONEY_SUM, money_sum, month_index, percent, ratio, trunc2
from cardpulse.operators import market, persona, sales
from cardpulse.operators.ingest import path_exists
from cardpulse.operators.periods import Period
from cardpulse.operators.sales import is_online
from cardpulse.session import workspace


def _period_columns(period: Period) -> list:
    return [F.lit(period.start).alias("period_start"), F.lit(period.end).alias("period_end")]


def merchant_profile(tx: DataFrame, lookup: DataFrame, period: Period) -> DataFrame:
    """Industry name, revenue, market share, rows, online share and locations per merchant."""
    industries = market.merchant_industry(tx, lookup)
    shares = market.market_share(tx, industries)
    per_merchant = tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum(F.when(is_online(), F.col("amt"))).alias("_online"),
        F.count_distinct(F.struct("merchant_city", "merchant_state")).alias("n_locations"),
    )
    out = (
        per_merchant.join(shares.select("merchant_id", "revenue", "share_pct"), "merchant_id")
        .join(industries.select("merchant_id", "description"), "merchant_id", "left")
    )
    return out.select(
        "merchant_id",
        F.coalesce(F.col("description"), F.lit("Unknown")).alias("description"),
        "revenue",
        "share_pct",
        "row_count",
        F.when(F.col("revenue") > 0, percent(F.col("_online"), F.col("revenue"))).alias("online_pct"),
        "n_locations",
        *_period_columns(period),
    )


def _entity_kpis(tx: DataFrame, key: str) -> DataFrame:
    """Revenue, rows, ticket, buyers, per-buyer rows, online revenue, growth and spend share."""
    totals = tx.groupBy(key).agg(
        money_sum("amt").alias("revenue"),
        F.count(F.lit(1)).alias("txn_count"),
        ratio(F.sum("amt"), F.count("amt")).alias("avg_ticket"),
        F.count_distinct("client_id").alias("buyers"),
        money_sum(F.when(is_online(), F.col("amt"))).alias("_online"),
    )
    growth = sales.revenue_growth(sales.monthly_revenue(tx, by=(key,)), by=(key,))
    overall = sales.average_buyer_spend(tx)
    out = totals.join(growth.select(key, "growth_pct"), key, "left").crossJoin(F.broadcast(overall))
    per_buyer = ratio(F.col("revenue"), F.col("buyers"))
    return out.withColumns(
        {
            "txn_per_buyer": ratio(F.col("txn_count"), F.col("buyers")),
            "customer_value": per_buyer,
            "spend_share_pct": F.try_divide(F.lit(100.0) * per_buyer, F.col("all_avg")),
            "online_pct": F.when(F.col("revenue") > 0, percent(F.col("_online"), F.col("revenue"))),
        }
    )


def industry_kpis(tx: DataFrame, period: Period) -> DataFrame:
    """One KPI row per industry: sales, growth, spend share and online share."""
    return _entity_kpis(tx, "mcc").select(
        "mcc", "revenue", "avg_ticket", "txn_per_buyer", "buyers", "growth_pct",
        "spend_share_pct", "online_pct", *_period_columns(period),
    )


def merchant_kpis(tx: DataFrame, period: Period) -> DataFrame:
    """One KPI row per merchant over all its rows: sales, growth, spend share, customer value."""
    return _entity_kpis(tx, "merchant_id").select(
        "merchant_id", "revenue", "txn_count", "avg_ticket", "buyers", "txn_per_buyer",
        "growth_pct", "spend_share_pct", "customer_value", *_period_columns(period),
    )


def merchant_growth_leaders(tx: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """Within every industry, the k merchants with the highest revenue growth."""
    industries = market.merchant_industry(tx, lookup).select("merchant_id", "mcc")
    totals = tx.groupBy("merchant_id").agg(money_sum("amt").alias("revenue"))
    growth = sales.revenue_growth(sales.monthly_revenue(tx, by=("merchant_id",)), by=("merchant_id",))
    joined = (
        industries.join(totals, "merchant_id")
        .join(growth.select("merchant_id", "growth_pct"), "merchant_id")
        .where(F.col("growth_pct").isNotNull())
    )
    order = [F.col("growth_pct").desc(), F.col("merchant_id").asc()]
    return sales.ranked(joined, "mcc", order, k).select("mcc", "rank", "merchant_id", "revenue", "growth_pct")


def industry_persona(tx: DataFrame, holders: DataFrame, period: Period, anchor: str | None = None) -> DataFrame:
    """One buyer-persona row per industry of the period.

    Known buyers are joined to the holder export once; age, income, income
    position, gender shares and credit score come out of one aggregation.
    Industries without known buyers keep NULL persona values; monthly spend
    counts all buyers.
    """
    anchor = anchor or period.anchor
    profiles = persona.buyer_profiles(persona.industry_customers(tx, holders), anchor)
    stats = profiles.groupBy("mcc").agg(
        F.count("age").alias("_aged"),
        F.sum("age").alias("_age_sum"),
        F.count("income").alias("_incomes"),
        F.sum("income").alias("_income_sum"),
        *[F.count_if(F.col("class_idx") == F.lit(idx)).alias(f"_c{idx}") for idx, *_ in INCOME_CLASSES],
        *[F.count_if(F.col("gender_lc") == F.lit(g)).alias(f"_{g}") for g in persona.GENDERS],
        F.count("credit_score").alias("_scored"),
        F.sum("credit_score").alias("_score_sum"),
    )
    classified = sum((F.col(f"_c{idx}") for idx, *_ in INCOME_CLASSES), F.lit(0))
    pcts = [percent(F.col(f"_c{idx}"), F.nullif(classified, F.lit(0))) for idx, *_ in INCOME_CLASSES]
    avg_income = trunc2(F.try_divide(F.col("_income_sum").cast("double"), F.col("_incomes").cast("double")))
    stats = stats.withColumn("avg_income", avg_income)
    _, position = persona.position_in_distribution(F.col("avg_income"), pcts)
    both = F.nullif(F.col("_female") + F.col("_male"), F.lit(0))
    score = trunc2(F.try_divide(F.col("_score_sum").cast("double"), F.col("_scored").cast("double")))
    persona_row = stats.select(
        "mcc",
        trunc2(F.try_divide(F.col("_age_sum").cast("double"), F.col("_aged").cast("double"))).alias("avg_age"),
        "avg_income",
        position.alias("position_pct"),
        percent(F.col("_female"), both).alias("female_pct"),
        percent(F.col("_male"), both).alias("male_pct"),
        score.alias("avg_credit_score"),
        score_band(score).alias("band"),
    )
    spend = persona.avg_monthly_spend(tx).select("mcc", "avg_monthly_spend")
    out = spend.join(persona_row, "mcc", "left")
    return out.select(
        "mcc", "avg_age", "avg_income", "position_pct", "avg_monthly_spend", "female_pct",
        "male_pct", "avg_credit_score", "band", *_period_columns(period),
    )


def format_report(kpi_table: DataFrame, mcc: int) -> DataFrame:
    """One industry's merchant league table in display form, in rank order."""
    rows = kpi_table.where(F.col("mcc") == F.lit(mcc))
    return rows.select(
        "rank",
        "merchant_id",
        money_text(F.col("revenue")).alias("revenue"),
        count_text(F.col("txn_count")).alias("txn_count"),
        money_text(F.col("avg_ticket")).alias("avg_ticket"),
        count_text(F.col("buyers")).alias("buyers"),
        german_number(F.col("txn_per_buyer")).alias("txn_per_buyer"),
    ).orderBy("rank")


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a UTF-8 CSV with a header and no index, replacing any earlier export."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


# KPI history: every anchor month with its own three-month period ------------


def _first_anchors(keys: list[str], span: int) -> Column:
    """To how many anchors, at most ``span``, a row's month brings the group of ``keys`` for the first time.

    A month belongs to the anchors from itself to ``span - 1`` months later. Those that the
    group's month before already belongs to are not counted again.
    """
    before = F.lag("m_idx").over(Window.partitionBy(*keys).orderBy("m_idx"))
    return F.coalesce(F.least(F.col("m_idx") - before, F.lit(span)), F.lit(span))


def industry_kpis_history(current: DataFrame, span: int = 3, anchors: DataFrame | None = None) -> DataFrame:
    """Industry KPIs for every anchor month, each over the ``span`` months ending with it.

    Rows are first reduced to ``(mcc, month, client)``. Each reduced row then learns for
    how many of its anchors it is the first one of its client, in its industry and overall, so
    sums of these rows count every buyer of an anchor exactly once. Only such sums, a few per
    industry and month, are copied to the ``span`` anchors whose period contains the month.
    ``anchors`` (``anchor_idx`` month indices) limits the output,
    for example to the anchors whose months changed; by default every month
    with rows is an anchor.
    """
    base = current.select(
        "mcc", "client_id", "amt",
        month_index(F.col("year"), F.col("month")).alias("m_idx"),
        is_online().alias("online"),
    )
    reduced = base.groupBy("mcc", "m_idx", "client_id").agg(
        F.sum("amt").alias("s"),
        F.count("amt").alias("na"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("online"), F.col("amt"))).alias("so"),
    )
    # A client has a row per industry and month at most, so none is too large for one task.
    counted = reduced.repartition("client_id").withColumns(
        {"firsts": _first_anchors(["client_id", "mcc"], span), "firsts_overall": _first_anchors(["client_id"], span)}
    )
    sums = counted.groupBy("mcc", "m_idx", "firsts", "firsts_overall").agg(
        F.sum("s").alias("s"), F.sum("na").alias("na"), F.sum("n").alias("n"), F.sum("so").alias("so"), F.count(F.lit(1)).alias("clients")
    )
    # Several branches read the sums: cut the lineage once, in the
    # shared checkpoint folder, instead of deduplicating the feed per branch.
    workspace(current.sparkSession)
    sums = sums.checkpoint(eager=True)
    if anchors is None:
        # One row per month with data: bounded by the length of the history.
        anchors = sums.select(F.col("m_idx").alias("anchor_idx")).distinct()
    offsets = F.array(*[F.lit(k) for k in range(span)])
    spread = (
        sums.withColumn("_offset", F.explode(offsets))
        .withColumn("anchor_idx", F.col("m_idx") + F.col("_offset"))
        .join(F.broadcast(anchors), "anchor_idx", "left_semi")
    )

    def buyers(firsts: str) -> Column:
        # the last of a month's anchors are those that its clients are new to
        return F.sum(F.when(F.col("_offset") >= span - F.col(firsts), F.col("clients")).otherwise(0))

    zero = F.lit(0).cast(MONEY_SUM)
    totals = spread.groupBy("anchor_idx", "mcc").agg(
        F.coalesce(F.sum("s"), zero).cast(MONEY_SUM).alias("revenue"),
        F.sum("n").alias("txn_count"),
        ratio(F.sum("s"), F.sum("na")).alias("avg_ticket"),
        buyers("firsts").alias("buyers"),
        F.coalesce(F.sum("so"), zero).cast(MONEY_SUM).alias("_online"),
    )
    monthly = spread.groupBy("anchor_idx", "mcc", "m_idx").agg(
        F.coalesce(F.sum("s"), zero).alias("revenue")
    )
    growth = monthly.groupBy("anchor_idx", "mcc").agg(
        F.min_by("revenue", "m_idx").alias("first_revenue"),
        F.max_by("revenue", "m_idx").alias("last_revenue"),
    ).withColumn(
        "growth_pct",
        F.when(
            F.col("first_revenue") > 0,
            percent(F.col("last_revenue") - F.col("first_revenue"), F.col("first_revenue")),
        ),
    )
    overall = spread.groupBy("anchor_idx").agg(
        ratio(F.coalesce(F.sum("s"), zero), buyers("firsts_overall")).alias("all_avg")
    )
    out = totals.join(growth.select("anchor_idx", "mcc", "growth_pct"), ["anchor_idx", "mcc"], "left").join(
        overall, "anchor_idx", "left"
    )
    per_buyer = ratio(F.col("revenue"), F.col("buyers"))
    anchor_text = F.format_string(
        "%04d-%02d", F.floor(F.col("anchor_idx") / 12).cast("int"), (F.col("anchor_idx") % 12 + 1).cast("int")
    )
    return out.select(
        anchor_text.alias("anchor"),
        "mcc",
        "revenue",
        "avg_ticket",
        ratio(F.col("txn_count"), F.col("buyers")).alias("txn_per_buyer"),
        "buyers",
        "growth_pct",
        F.try_divide(F.lit(100.0) * per_buyer, F.col("all_avg")).alias("spend_share_pct"),
        F.when(F.col("revenue") > 0, percent(F.col("_online"), F.col("revenue"))).alias("online_pct"),
    )


def anchors_for_months(spark, months: list[tuple[int, int]], span: int = 3) -> DataFrame:
    """Anchor indices whose ``span``-month period contains any of ``months``."""
    idx = sorted({y * 12 + m - 1 + k for y, m in months for k in range(span)})
    return spark.createDataFrame([(i,) for i in idx], "anchor_idx int")


def write_kpis_history(history: DataFrame, path: str) -> None:
    """Write one partition per anchor; only the anchors present are replaced.

    The history holds one row per anchor and industry (months times codes,
    small whatever the feed size), so rows are grouped by anchor first to
    write one file per anchor instead of one per task and anchor.
    """
    (
        history.repartition("anchor")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("anchor")
        .parquet(path)
    )


HISTORY_SCHEMA = (
    "mcc int, revenue decimal(28,2), avg_ticket double, txn_per_buyer double, buyers bigint, growth_pct double, "
    "spend_share_pct double, online_pct double, anchor string"
)


def read_kpis_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; a filter on ``anchor`` reads only those parts."""
    table = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return table.select("anchor", *(c for c in table.columns if c != "anchor"))


def refresh_kpis_history(current: DataFrame, path: str, months: list[tuple[int, int]], span: int = 3) -> None:
    """Recompute and replace only the anchors whose period contains one of ``months``.

    Only the months of those periods are read. As in a full backfill, a month
    without rows is no anchor: if it was one before, its part becomes empty.
    """
    if not months:
        return
    spark = current.sparkSession
    changed = {y * 12 + m - 1 for y, m in months}
    needed = sorted({i + k for i in changed for k in range(1 - span, span)})
    current = current.where(month_index(F.col("year"), F.col("month")).isin(needed))
    present = current.select(month_index(F.col("year"), F.col("month")).alias("anchor_idx")).distinct()
    anchors = anchors_for_months(spark, months, span)
    history = industry_kpis_history(current, span, anchors=anchors.join(present, "anchor_idx", "left_semi"))
    write_kpis_history(history, path)
    for row in anchors.join(present, "anchor_idx", "left_anti").collect():
        part = f"{path}/anchor={row[0] // 12:04d}-{row[0] % 12 + 1:02d}"
        if path_exists(spark, part):
            spark.createDataFrame([], history.drop("anchor").schema).write.mode("overwrite").parquet(part)
