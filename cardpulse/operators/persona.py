"""Buyer personas of every industry: age, income, gender, credit score, spend.

The persona of an industry is built from its *known* buyers: distinct
``(mcc, client_id)`` pairs of the period whose client has a card-holder row.
Each buyer counts once however many purchases it made. The distinct pairs are
built once, joined to the holder export once, and every measure is one
aggregation over that joined table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.classes import (
    INCOME_CLASSES,
    add_all,
    class_bound,
    income_class,
    income_label,
    score_band,
)
from cardpulse.functions.parsing import MONEY, money_sum, percent, strip_space, trunc2, year_month

# Lowest common multiple of 1..12: spend * (LCM / months) is exact for any
# period of up to twelve months, so means of spend-per-month ratios are
# computed from exact sums.
MONTHS_LCM = 27_720

HOLDER_COLUMNS = ["birth_year", "birth_month", "gender", "per_capita_income", "credit_score"]


def industry_customers(tx: DataFrame, holders: DataFrame) -> DataFrame:
    """Known buyers of every industry, each once, with their holder columns.

    Pairs are deduplicated before the join so the join moves one row per
    buyer and industry, not one per purchase.
    """
    pairs = tx.select("mcc", "client_id").distinct()
    people = holders.select(F.col("id").alias("client_id"), *HOLDER_COLUMNS)
    return pairs.join(people, "client_id").select("mcc", "client_id", *HOLDER_COLUMNS)


def parse_income(raw) -> F.Column:
    """Per-capita income text such as ``$29278`` as a decimal; NULL if unparsable."""
    return F.regexp_replace(strip_space(raw), r"^([-+]?)\$", "$1").try_cast(MONEY)


def birthdate(year, month) -> F.Column:
    """First day of the birth month, or NULL when year or month is impossible."""
    valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def age_at(birth, anchor: str) -> F.Column:
    """Whole 365-day years from ``birth`` to the first day of the anchor month."""
    y, m = (int(p) for p in anchor.split("-"))
    days = F.datediff(F.lit(date(y, m, 1)), birth)
    return F.floor(days / F.lit(365)).cast("int")


def with_age(holders: DataFrame, anchor: str = "2020-11") -> DataFrame:
    """Age of every holder with a valid birth date at the anchor month; negatives kept."""
    born = holders.select("id", birthdate(F.col("birth_year"), F.col("birth_month")).alias("birthdate"))
    return born.where(F.col("birthdate").isNotNull()).withColumn(
        "age", age_at(F.col("birthdate"), anchor)
    )


def with_income_class(holders: DataFrame) -> DataFrame:
    """Parsed income, income class and label of every holder."""
    income = parse_income(F.col("per_capita_income"))
    cls = income_class(income)
    return holders.select(
        "id", income.alias("income"), cls.alias("class_idx"), income_label(cls).alias("label")
    )


def buyer_profiles(customers: DataFrame, anchor: str = "2020-11") -> DataFrame:
    """Known buyers with age, income, class and lower-cased gender."""
    birth = birthdate(F.col("birth_year"), F.col("birth_month"))
    income = parse_income(F.col("per_capita_income"))
    return customers.select(
        "mcc",
        "client_id",
        F.when(birth.isNotNull(), age_at(birth, anchor)).alias("age"),
        income.alias("income"),
        income_class(income).alias("class_idx"),
        F.lower(F.col("gender")).alias("gender_lc"),
        "credit_score",
    )


def avg_age(profiles: DataFrame) -> DataFrame:
    """Mean age of buyers with a valid age, truncated to two decimals."""
    aged = profiles.where(F.col("age").isNotNull())
    return aged.groupBy("mcc").agg(
        F.count("age").alias("aged"),
        trunc2(F.sum("age").cast("double") / F.count("age")).alias("avg_age"),
    )


def age_histogram(profiles: DataFrame, width: int = 5) -> DataFrame:
    """Buyers per half-open age bin ``[bin_start, bin_start + width)``; empty bins absent."""
    start = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    binned = profiles.where(F.col("age").isNotNull()).withColumn("bin_start", start)
    return binned.groupBy("mcc", "bin_start").agg(F.count(F.lit(1)).alias("customers")).select(
        "mcc", "bin_start", (F.col("bin_start") + F.lit(width)).alias("bin_end"), "customers"
    )


def _avg_income_expr():
    return trunc2(F.try_divide(F.sum("income").cast("double"), F.count("income").cast("double")))


def avg_income(profiles: DataFrame) -> DataFrame:
    """Buyers and their mean income (unclassified incomes included), truncated."""
    return profiles.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("customers"), _avg_income_expr().alias("avg_income")
    )


def _class_counts():
    return [
        F.count_if(F.col("class_idx") == F.lit(idx)).alias(f"_c{idx}") for idx, *_ in INCOME_CLASSES
    ]


def _class_pcts(df: DataFrame) -> DataFrame:
    classified = add_all([F.col(f"_c{idx}") for idx, *_ in INCOME_CLASSES])
    return df.withColumns(
        {f"_p{idx}": percent(F.col(f"_c{idx}"), F.nullif(classified, F.lit(0))) for idx, *_ in INCOME_CLASSES}
    )


def income_distribution(profiles: DataFrame) -> DataFrame:
    """Seven zero-filled class rows per industry; unclassified buyers outside the denominator."""
    wide = _class_pcts(profiles.groupBy("mcc").agg(*_class_counts()))
    rows = F.array(
        *[
            F.struct(
                F.lit(idx).alias("class_idx"),
                F.lit(label).alias("label"),
                F.col(f"_c{idx}").alias("customers"),
                F.col(f"_p{idx}").alias("pct"),
            )
            for idx, label, *_ in INCOME_CLASSES
        ]
    )
    return wide.select("mcc", F.inline(rows))


def position_in_distribution(avg: F.Column, pct_cols: list[F.Column]) -> tuple[F.Column, F.Column]:
    """Class of ``avg`` and its position on the stacked class bar, in percent.

    Position = sum of lower classes' percentages + (avg - class min) /
    (class max - class min) * own class percentage; 0 when ``avg`` is NULL or
    fits no class. NULL percentages count as 0.
    """
    cls = income_class(avg)
    lower = F.lit(0.0)
    for idx, *_ in INCOME_CLASSES:
        lower = lower + F.when(cls > F.lit(idx), F.coalesce(pct_cols[idx], F.lit(0.0))).otherwise(F.lit(0.0))
    own = F.coalesce(F.element_at(F.array(*pct_cols), cls + F.lit(1)), F.lit(0.0))
    lo, hi = class_bound(cls, "min"), class_bound(cls, "max")
    frac = (avg - lo.cast("double")) / (hi - lo).cast("double")
    position = F.when(cls.isNull(), F.lit(0.0)).otherwise(lower + frac * own)
    return cls, position


def income_position(avg_rows: DataFrame, distribution: DataFrame) -> DataFrame:
    """Where each industry's mean income sits on its class distribution bar."""
    wide = distribution.groupBy("mcc").agg(
        *[F.max(F.when(F.col("class_idx") == F.lit(idx), F.col("pct"))).alias(f"_p{idx}") for idx, *_ in INCOME_CLASSES]
    )
    joined = avg_rows.select("mcc", "avg_income").join(wide, "mcc", "left")
    cls, position = position_in_distribution(
        F.col("avg_income"), [F.col(f"_p{idx}") for idx, *_ in INCOME_CLASSES]
    )
    return joined.select("mcc", "avg_income", cls.alias("class_idx"), position.alias("position_pct"))


GENDERS = ("female", "male")


def gender_split(profiles: DataFrame) -> DataFrame:
    """Female and male buyers and their share of the two; other values count in neither."""
    counts = profiles.groupBy("mcc").agg(
        *[F.count_if(F.col("gender_lc") == F.lit(g)).alias(f"_{g}") for g in GENDERS]
    )
    both = F.col("_female") + F.col("_male")
    rows = F.array(
        *[
            F.struct(
                F.lit(g).alias("gender"),
                F.col(f"_{g}").alias("customers"),
                percent(F.col(f"_{g}"), F.nullif(both, F.lit(0))).alias("pct"),
            )
            for g in GENDERS
        ]
    )
    return counts.select("mcc", F.inline(rows))


def avg_credit_score(profiles: DataFrame) -> DataFrame:
    """Mean credit score of scored buyers (truncated) and its band; missing scores skipped."""
    agg = profiles.groupBy("mcc").agg(
        F.count("credit_score").alias("scored"),
        trunc2(F.try_divide(F.sum("credit_score").cast("double"), F.count("credit_score").cast("double"))).alias(
            "avg_credit_score"
        ),
    )
    return agg.withColumn("band", score_band(F.col("avg_credit_score")))


def mean_spend_per_month(spend, months) -> F.Column:
    """Aggregate: mean over rows of ``spend / months`` from an exact decimal sum; ``months`` must divide ``MONTHS_LCM``."""
    too_long = F.raise_error(F.concat(F.lit("no exact monthly mean over "), months.cast("string"), F.lit(" months")))
    per_month_factor = F.when(F.lit(MONTHS_LCM) % months == 0, (F.lit(MONTHS_LCM) / months).cast("long")).otherwise(too_long.cast("long"))
    scaled = spend * per_month_factor
    return F.sum(scaled).cast("double") / (F.lit(float(MONTHS_LCM)) * F.count(F.lit(1)))


def avg_monthly_spend(tx: DataFrame) -> DataFrame:
    """Mean over an industry's buyers of spend per month active in that industry."""
    per_buyer = with_month_key(tx).groupBy("mcc", "client_id").agg(
        money_sum("amt").alias("spend"), F.count_distinct("year_month").alias("months")
    )
    return per_buyer.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("buyers"),
        trunc2(mean_spend_per_month(F.col("spend"), F.col("months"))).alias("avg_monthly_spend"),
    )


def with_month_key(tx: DataFrame) -> DataFrame:
    return tx.withColumn("year_month", year_month(F.col("ts")))
