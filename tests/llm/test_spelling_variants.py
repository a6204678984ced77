"""Spelling variants against a comparison of all word pairs; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardpulse.llm.spelling_variants import group_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts() -> list[str | None]:
    dice = random.Random(3)
    texts = [None, "", "42 !", "Straße straße STRASSE Straße Strase Strase strase", "École école École École ecole ecole ecole " * 2]
    for _ in range(150):
        w = "".join(dice.choices("abc", k=dice.randint(4, 7)))
        texts.append(", ".join([w] * dice.randint(1, 9) + [w.upper()] * dice.randint(0, 9)))
    # a chain in which every spelling is twice as frequent as the one before
    chain = ["aaaaaaaaa"[:k] + "zzzzzzzzz"[k:] for k in range(10)]
    return texts + [" ".join([w] * (3 << k)) for k, w in enumerate(chain)]


def test_variants_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id long, text string, word string")
    expected = plain_variants(texts)
    rows = group_variants(docs).collect()
    assert len(rows) == len(expected)
    assert {tuple(r) for r in rows} == expected
    assert len({r.root for r in rows}) < len(rows)


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
