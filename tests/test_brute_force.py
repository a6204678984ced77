"""Jobs checked against straightforward Python versions of their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cardpulse.operators.current import current_transactions
from cardpulse.plans import jobs
from cardpulse.plans.context import JobContext
from cardpulse.sources.raw import RawTables

TYPE_GROUPS = {"debit": "Debit", "credit": "Credit", "prepaid": "Prepaid", "debit (prepaid)": "Prepaid"}


def _python_norm(brand, card_type):
    norm_type = TYPE_GROUPS.get(card_type.lower(), "Other") if card_type is not None else "Other"
    return (brand.title() if brand is not None else None), norm_type


def test_normalize_cards_matches_python_title(spark, odd):
    cards = RawTables(spark, odd).cards().collect()
    got = {r["id"]: (r["card_brand_norm"], r["card_type_norm"]) for r in jobs.normalize_cards_job(spark, odd).collect()}
    assert got == {c["id"]: _python_norm(c["card_brand"], c["card_type"]) for c in cards}


def test_card_usage_matches_python(spark, odd):
    cards = {c["id"]: _python_norm(c["card_brand"], c["card_type"]) for c in RawTables(spark, odd).cards().collect()}
    period = jobs.period_slice_job(spark, odd).select("mcc", "card_id").collect()
    expected = Counter()
    for r in period:
        if r["card_id"] in cards and cards[r["card_id"]][0] is not None:
            expected[(r["mcc"], *cards[r["card_id"]])] += 1
    usage = jobs.card_usage_share_job(spark, odd).collect()
    assert {(r["mcc"], r["card_brand"], r["card_type"]): r["txn_count"] for r in usage} == dict(expected)
    brand_totals = Counter()
    for (mcc, brand, _), n in expected.items():
        brand_totals[(mcc, brand)] += n
    for r in usage:
        pct = int(r["txn_count"] * 100 / brand_totals[(r["mcc"], r["card_brand"])] * 100) / 100
        assert r["pct"] == pct


UNIT = r"[$€a-zA-Z%]+"
DATE_LIKE = re.compile(r"\d{1,2}\.\d{1,2}\.\d{2,4}|\d{4}-\d{1,2}-\d{1,2}|\d{1,2}:\d{2}(:\d{2})?|\d{1,2}/\d{4}")
UNIT_CELL = re.compile(rf"[-+]?\s*({UNIT})?\s*[\d.,]+\s*({UNIT})?")


def _python_unit(cell):
    if cell is None:
        return None
    text = cell.strip()
    if DATE_LIKE.fullmatch(text) or not re.search(r"\d", text):
        return None
    m = UNIT_CELL.fullmatch(text)
    if not m:
        return None
    return m.group(1) or m.group(2)


def _python_strip(cell):
    if cell is None:
        return None
    text = cell.strip()
    if DATE_LIKE.fullmatch(text):
        return None
    text = re.sub(rf"^\s*([-+]?){UNIT}\s*", r"\1", text)
    text = re.sub(rf"\s*{UNIT}\s*$", "", text)
    text = re.sub(r"^\+", "", text).replace(",", ".")
    return float(text) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text) else None


def test_profile_units_matches_python(spark, odd):
    holders = RawTables(spark, odd).holders()
    text = holders.select(*[F.col(c).cast("string").alias(c) for c in holders.columns]).collect()
    expected = {}
    for c in holders.columns:
        units = sorted({u for r in text if (u := _python_unit(r[c])) is not None})
        expected[c] = (",".join(units), len(units), {0: "none", 1: "single"}.get(len(units), "mixed"))
    got = {r["column_name"]: (r["units"], r["n_units"], r["verdict"]) for r in jobs.profile_units_job(spark, odd).collect()}
    assert got == expected


def test_strip_units_matches_python(spark, odd):
    raw = {r["id"]: r for r in RawTables(spark, odd).holders().collect()}
    for r in jobs.strip_units_job(spark, odd).collect():
        for c in ("per_capita_income", "yearly_income", "total_debt"):
            cell = raw[r["id"]][c]
            assert r[c] == _python_strip(cell)
            assert r[f"{c}_unparsed"] == (cell if cell is not None and _python_strip(cell) is None else None)


def test_merge_reports_exactly_the_changed_ids(spark, sf0001):
    feed = RawTables(spark, sf0001).feed()
    cut = F.lit("2021-06-01 00:00:00").cast("timestamp_ntz")
    before = {r["id"]: r for r in current_transactions(feed.where(F.col("received_at") < cut)).collect()}
    after = {r["id"]: r for r in current_transactions(feed).collect()}
    expected = {}
    for id_, row in after.items():
        old = before.get(id_)
        if old is None or tuple(old) != tuple(row):
            moved = old is not None and (old["year"], old["month"]) != (row["year"], row["month"])
            expected[id_] = (old is None, old["ts"] if old else None, row["ts"], old["amt"] if old else None, row["amt"], moved)
    got = {
        r["id"]: (r["is_new"], r["old_ts"], r["new_ts"], r["old_amt"], r["new_amt"], r["moved"])
        for r in jobs.merge_late_corrections_job(spark, sf0001).collect()
    }
    assert got == expected


def test_income_position_equals_a_plain_count(spark, sf001):
    """Places each mean income on the bar of its buyers' classes, from the buyers' incomes alone."""
    ctx = JobContext(spark, sf001)
    text = {r["id"]: r["per_capita_income"] for r in ctx.holders().collect()}
    incomes = {i: None if t is None else int(re.sub(r"[^\d-]", "", t)) for i, t in text.items()}
    buyers = defaultdict(set)
    for r in ctx.slice().select("mcc", "client_id").collect():
        if r["client_id"] in incomes:
            buyers[r["mcc"]].add(r["client_id"])
    tops = [14_999, 29_999, 49_999, 84_999, 149_999, 499_999, 99_999_999]
    bottoms = [0] + [top + 1 for top in tops[:-1]]
    got = {r["mcc"]: r for r in jobs.income_position_job(spark, sf001).collect()}
    assert got.keys() == buyers.keys()
    for mcc, clients in buyers.items():
        known = [incomes[c] for c in clients if incomes[c] is not None]
        mean = sum(known) * 100 // len(known) / 100 if known else None
        place = lambda v: next((i for i in range(7) if v is not None and bottoms[i] <= v <= tops[i]), None)
        classes = [place(v) for v in known]
        own, position = place(mean), 0.0
        if own is not None:
            classified = sum(c is not None for c in classes)
            share = lambda i: 100 * classes.count(i) / classified
            position = sum(share(i) for i in range(own)) + (mean - bottoms[own]) / (tops[own] - bottoms[own]) * share(own)
        assert (got[mcc]["avg_income"], got[mcc]["class_idx"]) == (mean, own), mcc
        assert abs(got[mcc]["position_pct"] - position) < 1e-6, mcc
