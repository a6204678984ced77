"""Fixed classifications used by the persona and card reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income classes: (class_idx, label, min, max), both bounds included.
INCOME_CLASSES = [
    (0, "Extreme poverty", 0, 14_999),
    (1, "Lower", 15_000, 29_999),
    (2, "Lower middle", 30_000, 49_999),
    (3, "Middle", 50_000, 84_999),
    (4, "Upper middle", 85_000, 149_999),
    (5, "Upper", 150_000, 499_999),
    (6, "Elite", 500_000, 99_999_999),
]

# Credit-score band edges: band i covers [edge i, edge i+1); 850 is in the last band.
SCORE_EDGES = [300, 580, 670, 740, 800, 850]

# Lower-cased card type -> canonical group; anything else (or NULL) is 'Other'.
CARD_TYPE_GROUPS = {
    "debit": "Debit",
    "credit": "Credit",
    "prepaid": "Prepaid",
    "debit (prepaid)": "Prepaid",
}
OTHER_CARD_TYPE = "Other"


def income_class(income: Column) -> Column:
    """Index of the first class containing ``income``; NULL for gaps, negatives and NULL."""
    branches = [
        (income.between(F.lit(lo), F.lit(hi)), F.lit(idx)) for idx, _, lo, hi in INCOME_CLASSES
    ]
    expr = F.when(*branches[0])
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr


def income_label(class_idx: Column) -> Column:
    labels = F.create_map(*[x for idx, label, _, _ in INCOME_CLASSES for x in (F.lit(idx), F.lit(label))])
    return F.element_at(labels, class_idx)


def class_bound(class_idx: Column, which: str) -> Column:
    pos = 2 if which == "min" else 3
    bounds = F.create_map(*[x for c in INCOME_CLASSES for x in (F.lit(c[0]), F.lit(c[pos]))])
    return F.element_at(bounds, class_idx)


def score_band(score: Column) -> Column:
    """Band 0-4 of a credit score; NULL outside 300-850 or for NULL."""
    last = len(SCORE_EDGES) - 2
    expr = F.when(score.isNull() | (score < SCORE_EDGES[0]) | (score > SCORE_EDGES[-1]), F.lit(None))
    for band in range(last):
        expr = expr.when(score < SCORE_EDGES[band + 1], F.lit(band))
    return expr.otherwise(F.lit(last)).cast("int")


def card_type_group(card_type: Column) -> Column:
    groups = F.create_map(*[F.lit(x) for pair in CARD_TYPE_GROUPS.items() for x in pair])
    return F.coalesce(F.try_element_at(groups, F.lower(card_type)), F.lit(OTHER_CARD_TYPE))


def title_case(text: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower the rest.

    ``v-pay`` becomes ``V-Pay``. The text is split after every non-letter, so
    each piece starts where a capital belongs, and ``initcap`` fixes each piece.
    """
    pieces = F.split(text, r"(?<=\P{L})")
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def add_all(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)
