"""Back-to-back repeats against a plain search; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

from cardpulse.llm.periodic_runs import collapse_runs, summarise_runs


def plain_runs(w: list[str], least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a period, found by trying all periods; the least period of a stretch counts."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(q, len(w) + 1):
            if i == len(w) or w[i] != w[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_kept(w: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def made_up_texts() -> list[str | None]:
    dice = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "a " * 5000, "ab " * 6 + "é" + " ab" * 6, "a b " * 6, "a b c d e f " * 2 + "a"]
    for n in (5, 30, 100, 400):
        for letters in (1, 2, 3, 20):
            texts += [" ".join(dice.choices("abcdefghijklmnopqrst"[:letters], k=n)) for _ in range(4)]
    for _ in range(40):  # repeats of repeats, with a word changed now and then
        unit = dice.choices("abcde", k=dice.randint(1, 30)) * dice.randint(1, 4)
        w = dice.choices("xyz", k=dice.randint(0, 9)) + unit * dice.randint(2, 9) + dice.choices("abc", k=dice.randint(0, 9))
        if dice.random() < 0.5:
            w[dice.randrange(len(w))] = "new"
        texts.append("  ".join(w))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    sums = {r.doc_id: r for r in summarise_runs(collapse_runs(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w = (text or "").split()
        runs = plain_runs(w, 12)
        kept = plain_kept(w, runs)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert (found[i].n_words, found[i].kept) == (len(w), kept)
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)]
        assert tuple(sums[i]) == (i, len(runs), s, n, q, n and 1000 * n // q, *digests)


def test_odd_rows(spark):
    rows = [(None, "a " * 20), (None, "a " * 20), (1, "b"), (1, "b")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept, len(r.runs)) for r in got) == [(0, "a", 1), (0, "a", 1), (1, "b", 0), (1, "b", 0)]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
