"""Every view of the dashboard for one selection, computed in one Spark job.

A selection is an anchor month, a mode, an industry code and a merchant id.
Views that depend only on the selected industry's (or merchant's) rows are
computed from the filtered slice, so the filter reaches the scan; views that
need period-wide totals (spend share, market share, the wallet) start from the
whole slice and are filtered afterwards. The result is one long table of
``(view, payload)`` rows with each view row as JSON, produced by a single
action, in which Spark reuses the common scan and deduplication exchanges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators import cards, market, persona, sales, wallet
from cardpulse.operators.periods import Period
from cardpulse.plans import reports


@dataclass(frozen=True)
class Selection:
    anchor: str = "2020-11"
    mode: str = "last_3_months"
    mcc: int = 5411
    merchant_id: int = 61407

    @property
    def period(self) -> Period:
        return Period(self.anchor, self.mode)


def _view(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("view"), F.to_json(F.struct(*df.columns)).alias("payload"))


def dashboard_views(tx: DataFrame, holders: DataFrame, card_table: DataFrame, lookup: DataFrame, sel: Selection) -> DataFrame:
    """All views of one selection as ``(view, payload)`` rows."""
    period = sel.period
    industry = tx.where(F.col("mcc") == F.lit(sel.mcc))
    merchant = tx.where(F.col("merchant_id") == F.lit(sel.merchant_id))
    by_merchant = sales.revenue_by_merchant(industry)
    profiles = persona.buyer_profiles(persona.industry_customers(industry, holders), sel.anchor)
    wallet_rows = wallet.wallet_by_industry(tx, lookup, sel.mcc)
    views = [
        _view("industry_kpis", reports.industry_kpis(tx, period).where(F.col("mcc") == sel.mcc)),
        _view("revenue_by_state", sales.revenue_by_state(industry)),
        _view("top_merchants", sales.top_merchants(by_merchant)),
        _view("bottom_merchants", sales.bottom_merchants(by_merchant)),
        _view("monthly_revenue", sales.monthly_revenue(industry)),
        _view("monthly_active_merchants", sales.monthly_active_merchants(industry)),
        _view("merchant_kpi_table", sales.merchant_kpi_table(industry)),
        _view("industry_persona", reports.industry_persona(industry, holders, period, sel.anchor)),
        _view("income_distribution", persona.income_distribution(profiles)),
        _view("age_histogram", persona.age_histogram(profiles)),
        _view("gender_split", persona.gender_split(profiles)),
        _view("card_usage_share", cards.card_usage_share(cards.card_usage(industry, card_table))),
        _view("wallet_top_and_other", wallet.wallet_top_and_other(wallet_rows, sel.mcc)),
        _view(
            "merchant_profile",
            reports.merchant_profile(tx, lookup, period).where(F.col("merchant_id") == sel.merchant_id),
        ),
        _view("merchant_kpis", reports.merchant_kpis(tx, period).where(F.col("merchant_id") == sel.merchant_id)),
        _view(
            "market_share_slices",
            market.market_share_slices(market.market_share(tx, market.merchant_industry(tx, lookup))).where(
                F.col("merchant_id") == sel.merchant_id
            ),
        ),
        _view("merchant_monthly_revenue", sales.monthly_revenue(merchant, by=("merchant_id",))),
        _view("amount_bands", sales.amount_bands(merchant)),
        _view("top_states", sales.top_states(merchant)),
        _view("state_kpi_table", sales.state_kpi_table(merchant)),
    ]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out
