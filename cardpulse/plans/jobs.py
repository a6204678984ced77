"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw exports as ``card_txn.parquet``,
``card_holder.parquet``, ``card_account.parquet`` and ``mcc_source.parquet``.
Period jobs use the anchor month 2020-11 with mode ``last_3_months`` unless
stated otherwise; parameters are keyword arguments with those defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import approx, cleaning, cohorts, competitors, cube, forecast, ingest, market, payments, persona, quality, sales, segments, slices, wallet
from cardpulse.operators import cards as cards_ops
from cardpulse.operators import current as cur
from cardpulse.operators import lookup as lk
from cardpulse.operators import periods as per
from cardpulse.plans import kpi_history, report_store, reports
from cardpulse.plans.context import DEFAULT_PERIOD, JobContext
from cardpulse.plans.dashboard import Selection, dashboard_views
from cardpulse.session import fresh_path, workspace
from cardpulse.sources.raw import CARDS, FEED, HOLDERS
from cardpulse.streaming import ingest_stream
from cardpulse.streaming.landing import stage_feed
from cardpulse.streaming.live_revenue import LiveRevenue


#: Session setting with the path of an ingested month table; analytics then read it instead of the raw feed.
MONTH_TABLE = "spark.cardpulse.monthTable"


def _ctx(spark: SparkSession, data_dir: str, anchor: str | None = None, mode: str | None = None) -> JobContext:
    period = DEFAULT_PERIOD
    if anchor or mode:
        period = per.Period(anchor or DEFAULT_PERIOD.anchor, mode or DEFAULT_PERIOD.mode)
    return JobContext(spark, data_dir, period, spark.conf.get(MONTH_TABLE, None))


# Scans and calendar -------------------------------------------------------


def with_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase time, year, month and year-month of every distinct feed line."""
    return cur.with_calendar(_ctx(spark, data_dir).raw.feed())


def available_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months holding current transactions, with their row counts."""
    return per.available_periods(_ctx(spark, data_dir).current(["year", "month"]))


def period_slice_job(spark: SparkSession, data_dir: str, anchor: str = "2020-11", mode: str = "last_3_months") -> DataFrame:
    """Current transactions of one analysis period."""
    return _ctx(spark, data_dir, anchor, mode).slice()


def load_mcc_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the category-code lookup."""
    return _ctx(spark, data_dir).lookup()


# Sales --------------------------------------------------------------------


def merchant_kpi_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table of merchants within every industry for the period."""
    return sales.merchant_kpi_table(_ctx(spark, data_dir).slice())


def state_kpi_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five sales measures per merchant and state."""
    return sales.state_kpi_table(_ctx(spark, data_dir).slice())


def revenue_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per industry and state."""
    return sales.revenue_by_state(_ctx(spark, data_dir).slice())


def revenue_by_merchant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per industry and merchant."""
    return sales.revenue_by_merchant(_ctx(spark, data_dir).slice())


def monthly_merchant_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per industry, month and merchant."""
    return sales.monthly_merchant_revenue(_ctx(spark, data_dir).slice())


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per industry."""
    return sales.monthly_revenue(_ctx(spark, data_dir).slice())


def monthly_active_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with sales per industry and month."""
    return sales.monthly_active_merchants(_ctx(spark, data_dir).slice())


def sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sales figures per industry."""
    return sales.sales_summary(_ctx(spark, data_dir).slice())


def online_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online share of each industry's revenue."""
    return sales.online_share(_ctx(spark, data_dir).slice())


def revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last-month revenue growth per industry."""
    return sales.revenue_growth(sales.monthly_revenue(_ctx(spark, data_dir).slice()))


def consumer_spend_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average buyer spend per industry relative to the period's average buyer."""
    return sales.consumer_spend_share(_ctx(spark, data_dir).shared_slice())


def customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average spend per buyer at every merchant."""
    return sales.customer_value(_ctx(spark, data_dir).slice())


def amount_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket-size band counts per merchant."""
    return sales.amount_bands(_ctx(spark, data_dir).slice())


def top_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry's five largest merchants."""
    return sales.top_merchants(sales.revenue_by_merchant(_ctx(spark, data_dir).slice()))


def bottom_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry's five smallest merchants."""
    return sales.bottom_merchants(sales.revenue_by_merchant(_ctx(spark, data_dir).slice()))


def top_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's ten highest-revenue states."""
    return sales.top_states(_ctx(spark, data_dir).slice())


def industry_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes with their transaction counts, plus unlisted codes that sell."""
    ctx = _ctx(spark, data_dir)
    return lk.industry_directory(ctx.lookup(), ctx.current(["mcc"]))


def with_industry_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period transactions with their industry description."""
    ctx = _ctx(spark, data_dir)
    return lk.with_industry_name(ctx.slice(), ctx.lookup())


# Slices and directories ---------------------------------------------------


MARKETPLACE_MERCHANT = 61407
GROCERY_MCC = 5411
CHAIN_MERCHANT = 20011


def merchant_transactions_job(spark: SparkSession, data_dir: str, merchant_id: int = MARKETPLACE_MERCHANT) -> DataFrame:
    """Period rows of one merchant (by default the largest online marketplace)."""
    return slices.merchant_transactions(_ctx(spark, data_dir).slice(), merchant_id)


def industry_transactions_job(spark: SparkSession, data_dir: str, mcc: int = GROCERY_MCC) -> DataFrame:
    """Period rows of one industry code."""
    return slices.industry_transactions(_ctx(spark, data_dir).slice(), mcc)


def online_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-commerce rows of the period."""
    return slices.online_transactions(_ctx(spark, data_dir).slice())


def merchant_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant of the history with row count and first and last purchase."""
    return slices.merchant_directory(_ctx(spark, data_dir).current(["merchant_id", "ts"]))


def merchant_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct selling locations of every merchant in the period."""
    return slices.merchant_locations(_ctx(spark, data_dir).slice())


# Market -------------------------------------------------------------------


def merchant_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One industry and description per merchant of the period."""
    ctx = _ctx(spark, data_dir)
    return market.merchant_industry(ctx.slice(), ctx.lookup())


def market_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's share of its industry's revenue."""
    ctx = _ctx(spark, data_dir)
    tx = ctx.shared_slice()
    return market.market_share(tx, market.merchant_industry(tx, ctx.lookup()))


def market_share_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant and industry pie slices of every merchant."""
    return market.market_share_slices(market_share_job(spark, data_dir))


def peer_transactions_job(spark: SparkSession, data_dir: str, merchant_id: int = CHAIN_MERCHANT) -> DataFrame:
    """Period rows of the industry a merchant belongs to."""
    ctx = _ctx(spark, data_dir)
    tx = ctx.shared_slice()
    return market.peer_transactions(tx, market.merchant_industry(tx, ctx.lookup()), merchant_id)


# Persona ------------------------------------------------------------------


def industry_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known buyers of every industry in the period."""
    ctx = _ctx(spark, data_dir)
    return persona.industry_customers(ctx.slice(), ctx.holders())


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return persona.buyer_profiles(persona.industry_customers(ctx.slice(), ctx.holders()), ctx.period.anchor)


def with_age_job(spark: SparkSession, data_dir: str, anchor: str = "2020-11") -> DataFrame:
    """Age of every card holder at the anchor month."""
    return persona.with_age(_ctx(spark, data_dir).holders(), anchor)


def with_income_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class of every card holder."""
    return persona.with_income_class(_ctx(spark, data_dir).holders())


def avg_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of each industry's known buyers."""
    return persona.avg_age(_profiles(spark, data_dir))


def age_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year age bins of each industry's known buyers."""
    return persona.age_histogram(_profiles(spark, data_dir))


def avg_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income of each industry's known buyers."""
    return persona.avg_income(_profiles(spark, data_dir))


def income_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-class distribution of each industry's known buyers."""
    return persona.income_distribution(_profiles(spark, data_dir))


def income_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each industry's mean income on its class bar."""
    ctx = _ctx(spark, data_dir)
    profiles = persona.buyer_profiles(
        persona.industry_customers(ctx.shared_slice(), ctx.holders()), ctx.period.anchor
    )
    return persona.income_position(persona.avg_income(profiles), persona.income_distribution(profiles))


def gender_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female and male shares of each industry's known buyers."""
    return persona.gender_split(_profiles(spark, data_dir))


def avg_credit_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean credit score and band of each industry's known buyers."""
    return persona.avg_credit_score(_profiles(spark, data_dir))


def avg_monthly_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly spend of each industry's buyers."""
    return persona.avg_monthly_spend(_ctx(spark, data_dir).slice())


# Cards --------------------------------------------------------------------


def normalize_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical type group and title-cased brand of every card."""
    return cards_ops.normalize_cards(_ctx(spark, data_dir).cards())


def with_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period rows with their card's brand and type."""
    ctx = _ctx(spark, data_dir)
    return cards_ops.with_cards(ctx.slice(), ctx.cards())


def card_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per industry, card brand and card type."""
    ctx = _ctx(spark, data_dir)
    return cards_ops.card_usage(ctx.slice(), ctx.cards())


def card_usage_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-type shares within each industry and brand."""
    return cards_ops.card_usage_share(card_usage_job(spark, data_dir))


# Wallet -------------------------------------------------------------------


def cohort_transactions_job(spark: SparkSession, data_dir: str, mcc: int = GROCERY_MCC) -> DataFrame:
    """Everything the buyers of one industry bought in the period."""
    return wallet.cohort_transactions(_ctx(spark, data_dir).shared_slice(), mcc)


def wallet_by_industry_job(spark: SparkSession, data_dir: str, mcc: int = GROCERY_MCC) -> DataFrame:
    """Where one industry's buyers spend, per industry."""
    ctx = _ctx(spark, data_dir)
    return wallet.wallet_by_industry(ctx.shared_slice(), ctx.lookup(), mcc)


def wallet_top_and_other_job(spark: SparkSession, data_dir: str, mcc: int = GROCERY_MCC) -> DataFrame:
    """One industry's wallet reduced to itself, its top four others and a remainder."""
    return wallet.wallet_top_and_other(wallet_by_industry_job(spark, data_dir, mcc), mcc)


def all_industry_wallet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet of every industry at once."""
    ctx = _ctx(spark, data_dir)
    return wallet.all_industry_wallet(ctx.shared_slice(), ctx.lookup())


# Reports ------------------------------------------------------------------


def merchant_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row of every merchant of the period."""
    ctx = _ctx(spark, data_dir)
    return reports.merchant_profile(ctx.shared_slice(), ctx.lookup(), ctx.period)


def industry_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI row of every industry of the period."""
    ctx = _ctx(spark, data_dir)
    return reports.industry_kpis(ctx.shared_slice(), ctx.period)


def merchant_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI row of every merchant of the period."""
    ctx = _ctx(spark, data_dir)
    return reports.merchant_kpis(ctx.shared_slice(), ctx.period)


def industry_persona_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-persona row of every industry of the period."""
    ctx = _ctx(spark, data_dir)
    return reports.industry_persona(ctx.shared_slice(), ctx.holders(), ctx.period)


def merchant_growth_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest-growing merchants of every industry."""
    ctx = _ctx(spark, data_dir)
    return reports.merchant_growth_leaders(ctx.shared_slice(), ctx.lookup())


def format_report_job(spark: SparkSession, data_dir: str, mcc: int = GROCERY_MCC, path: str | None = None) -> DataFrame:
    """Export one industry's league table as display text to CSV; returns the exported rows."""
    ctx = _ctx(spark, data_dir)
    formatted = reports.format_report(sales.merchant_kpi_table(ctx.slice()), mcc)
    target = path or fresh_path(spark, "league-export")
    reports.write_csv_export(formatted, target)
    schema = "rank int, merchant_id bigint, revenue string, txn_count string, avg_ticket string, buyers string, txn_per_buyer string"
    return spark.read.schema(schema).option("header", True).csv(target)


def industry_kpis_history_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Industry KPIs for every anchor month, written one partition per anchor."""
    columns = ["mcc", "client_id", "amt", "year", "month", "merchant_city"]
    history = reports.industry_kpis_history(_ctx(spark, data_dir).current(columns))
    target = path or fresh_path(spark, "kpi-history")
    reports.write_kpis_history(history, target)
    return spark.read.parquet(target).select(
        F.col("anchor").cast("string").alias("anchor"), "mcc", "revenue", "avg_ticket", "txn_per_buyer",
        "buyers", "growth_pct", "spend_share_pct", "online_pct",
    )


# Whole-history comparisons -------------------------------------------------


def closest_competitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants of its industry that share most of each merchant's customers."""
    return competitors.closest_competitors(_ctx(spark, data_dir).current(["mcc", "merchant_id", "client_id"]))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures per month, industry and state with all subtotals."""
    columns = ["ts", "mcc", "merchant_state", "merchant_city", "client_id", "merchant_id", "amt"]
    return cube.sales_cube(_ctx(spark, data_dir).current(columns))


def cohort_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and cumulative spend of each industry's buyers by the month of their first purchase."""
    return cohorts.cohort_lifetime_value(_ctx(spark, data_dir).current(["mcc", "client_id", "year", "month", "amt"]))


def refund_adjusted_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of every merchant with refunds taken off the purchases they reverse."""
    return payments.refund_adjusted_revenue(_ctx(spark, data_dir).current(["merchant_id", "client_id", "ts", "id", "amt"]))


def failed_payment_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What declined payments cost every merchant, by reason, with the buyers who never paid there again."""
    return payments.failed_payment_losses(_ctx(spark, data_dir).current(["merchant_id", "client_id", "ts", "amt", "errors"]))


def market_share_shift_job(spark: SparkSession, data_dir: str, anchor: str = "2020-11", month_table: str | None = None) -> DataFrame:
    """Market share and customers of every merchant against the same months a year earlier.

    Reads only the six months from ``month_table``, or the session's; without one, the feed is ingested first.
    """
    month_table = month_table or spark.conf.get(MONTH_TABLE, None)
    if month_table is None:
        workspace(spark)
        base = fresh_path(spark, "transactions")
        month_table = f"{base}/current"
        ingest.ingest_transactions(_ctx(spark, data_dir).raw.feed(), month_table, f"{base}/quarantine")
    year, month = anchor.split("-")
    periods = [per.Period(a, "last_3_months") for a in (anchor, f"{int(year) - 1:04d}-{month}")]
    now, before = (JobContext(spark, data_dir, period, month_table).slice() for period in periods)
    return market.market_share_shift(now, before)


# Ingest and validation ----------------------------------------------------


CORRECTION_CUT = "2021-06-01 00:00:00"


def ingest_transactions_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store one current row per transaction id by purchase month; quarantine undatable ids."""
    workspace(spark)
    base = path or fresh_path(spark, "transactions")
    ingest.ingest_transactions(_ctx(spark, data_dir).raw.feed(), f"{base}/current", f"{base}/quarantine")
    return ingest.read_month_table(spark, f"{base}/current")


def partition_by_month_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lay current rows out one folder per month and report each month."""
    target = path or fresh_path(spark, "months")
    ingest.write_month_table(_ctx(spark, data_dir).current(), target)
    return ingest.month_report(ingest.read_month_table(spark, target))


def merge_late_corrections_job(spark: SparkSession, data_dir: str, cut: str = CORRECTION_CUT) -> DataFrame:
    """Build the table from lines received before ``cut``, merge the rest, report changed ids."""
    workspace(spark)
    base = fresh_path(spark, "corrections")
    feed = _ctx(spark, data_dir).raw.feed()
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    ingest.ingest_transactions(feed.where(F.col("received_at") < cut_ts), f"{base}/current", f"{base}/quarantine")
    return ingest.merge_lines(
        spark, feed.where(F.col("received_at") >= cut_ts), f"{base}/current", f"{base}/quarantine"
    )


def refresh_kpi_history_job(spark: SparkSession, data_dir: str, cut: str = CORRECTION_CUT) -> DataFrame:
    """Store transactions and KPI history as of ``cut``, merge all later lines and renew only the periods they touch."""
    workspace(spark)
    base = fresh_path(spark, "nightly")
    table, quarantine, history = (f"{base}/{name}" for name in ("current", "quarantine", "history"))
    feed = _ctx(spark, data_dir).raw.feed()
    is_new = F.col("received_at") >= F.lit(cut).cast("timestamp_ntz")
    ingest.ingest_transactions(feed.where(~is_new), table, quarantine)
    reports.write_kpis_history(reports.industry_kpis_history(ingest.read_month_table(spark, table)), history)
    return kpi_history.merge_and_refresh(spark, feed.where(is_new), table, quarantine, history)


def rebuild_report_store_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild all tables behind the dashboard as one and report what every stored column holds."""
    workspace(spark)
    return report_store.rebuild_report_store(_ctx(spark, data_dir).raw, path or fresh_path(spark, "report-store"))


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the raw feed per purchase month."""
    return quality.feed_quality_report(_ctx(spark, data_dir).raw.feed())


def holder_export_quality_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Card-holder checks; failing ids are written to a quarantine table per check."""
    holders = _ctx(spark, data_dir).holders()
    target = path or fresh_path(spark, "holder-quarantine")
    quality.holder_failures(holders).write.mode("overwrite").partitionBy("check_name").parquet(target)
    return quality.holder_export_quality(holders)


def orphan_reference_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references between the feed, the holder export and the card export."""
    ctx = _ctx(spark, data_dir)
    return quality.orphan_reference_report(ctx.current(["client_id", "card_id"]), ctx.holders(), ctx.cards())


# Cleaning -----------------------------------------------------------------


EXPORTS = (FEED, HOLDERS, CARDS)


def profile_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units found in every column of the card-holder export, with the verdict."""
    return cleaning.profile_units(_ctx(spark, data_dir).holders())


def strip_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holder export's money columns as numbers, unparsable text kept aside."""
    holders = _ctx(spark, data_dir).holders()
    return cleaning.strip_units(holders, report_store.HOLDER_MONEY, key="id")


def clean_raw_tables_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Unit-clean the three exports, write the cleaned copies and report every column."""
    base = path or fresh_path(spark, "cleaned")
    raw = _ctx(spark, data_dir).raw
    results = [cleaning.clean_table(spark, name, raw.table(name), f"{base}/{name}") for name in EXPORTS]
    return cleaning.cleaning_report(spark, results)


def csv_to_parquet_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round-trip the three exports through header CSV into Parquet and report the schemas."""
    base = path or fresh_path(spark, "csv-round-trip")
    raw = _ctx(spark, data_dir).raw
    reports_ = []
    for name in EXPORTS:
        cleaning.write_header_csv(raw.table(name), f"{base}/csv/{name}")
        table = cleaning.csv_to_parquet(spark, f"{base}/csv/{name}", f"{base}/parquet/{name}")
        reports_.append(cleaning.column_report(name, table))
    out = reports_[0]
    for r in reports_[1:]:
        out = out.unionByName(r)
    return out


# Streaming ----------------------------------------------------------------


REPLAY_CHUNKS = 2


def _replay_in_two_runs(spark: SparkSession, data_dir: str, landing: str, run) -> None:
    """Replay the feed through a stream: the first arrivals, a stop, then the rest."""
    feed = _ctx(spark, data_dir).raw.feed()
    half = REPLAY_CHUNKS // 2
    stage_feed(feed, landing, REPLAY_CHUNKS, 0, half)
    run()
    stage_feed(feed, landing, REPLAY_CHUNKS, half, None)
    run()


def stream_ingest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed replayed through the continuous ingest, stopped and restarted once; final table."""
    workspace(spark)
    base = fresh_path(spark, "stream-ingest")
    table, quarantine = f"{base}/current", f"{base}/quarantine"

    def run() -> None:
        ingest_stream.run_ingest_stream(spark, f"{base}/landing", table, quarantine, f"{base}/_checkpoint")

    _replay_in_two_runs(spark, data_dir, f"{base}/landing", run)
    return ingest_stream.current_table(spark, table)


def _live_revenue(spark: SparkSession, data_dir: str) -> tuple[LiveRevenue, SparkSession]:
    workspace(spark)
    live = LiveRevenue(fresh_path(spark, "live-revenue"))
    landing = f"{live.base}/landing"
    _replay_in_two_runs(spark, data_dir, landing, lambda: live.run(spark, landing))
    return live, spark


def stream_monthly_merchant_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live revenue per merchant and purchase month, lines up to 30 days late accepted."""
    live, _ = _live_revenue(spark, data_dir)
    return live.monthly_result(spark)


def stream_late_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived more than 30 days after their purchase."""
    live, _ = _live_revenue(spark, data_dir)
    return live.late_result(spark)


def stream_daily_industry_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily revenue, transactions and online transactions per industry."""
    live, _ = _live_revenue(spark, data_dir)
    return live.daily_result(spark)


# Whole-history analytics and the dashboard --------------------------------


def approx_distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per merchant and month over all history."""
    return approx.approx_distinct_buyers(_ctx(spark, data_dir).current(["merchant_id", "ts", "client_id"]))


def approx_ticket_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ticket-size quantiles per industry over all history."""
    return approx.approx_ticket_quantiles(_ctx(spark, data_dir).current(["mcc", "amt"]))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer personas from k-means over each holder's spending mix."""
    ctx = _ctx(spark, data_dir)
    return segments.customer_segments(ctx.current(["client_id", "mcc", "amt"]), ctx.holders())


def industry_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue per industry, with the last month as a test."""
    return forecast.industry_revenue_forecast(_ctx(spark, data_dir).current(["mcc", "year", "month", "ts", "amt"]))


def customer_value_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer will spend in the next three months, with the last three as a test of the method."""
    return forecast.customer_value_forecast(_ctx(spark, data_dir).current(["client_id", "year", "month", "amt"]))


def dashboard_refresh_job(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every dashboard view of one selection (default: 2020-11, three months, 5411, merchant 61407)."""
    sel = selection or Selection()
    workspace(spark)
    ctx = _ctx(spark, data_dir, sel.anchor, sel.mode)
    # Every view starts from the same period slice: materialise it once in the
    # shared checkpoint folder so the views read it instead of the raw feed.
    period_rows = ctx.slice().checkpoint(eager=True)
    return dashboard_views(period_rows, ctx.holders(), ctx.cards(), ctx.lookup(), sel)
