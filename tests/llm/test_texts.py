"""Operators on texts against plain Python versions, over small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardpulse.llm import benchmark_overlap, near_duplicates, repeated_bytes
from cardpulse.llm.benchmark_overlap import find_benchmark_passages
from cardpulse.llm.near_duplicates import group_near_duplicates
from cardpulse.llm.ngram_model import score_texts
from cardpulse.llm.repeated_bytes import remove_repeated_bytes
from cardpulse.llm.repeated_words import remove_repeated_windows

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts from few words, so that passages of all lengths repeat; made up for the test."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["aa", "Bé", "cc,", "d", "eee", "F1"]) for _ in range(n))
    shared = say(60)
    texts: list[str | None] = [say(rng.randrange(80)) for _ in range(30)]
    texts += [say(rng.randrange(9)) + " " + shared[: rng.randrange(40, len(shared))] + "\n" + say(rng.randrange(9)) for _ in range(40)]
    texts += [shared, shared, shared + " x", None, "", " \t\n", "a", "A", "z" * 700, "\0" * 300 + "x", "y " * 900, say(4000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, part int")


def first_windows(items: list, length: int, seen: set) -> set[int]:
    """Places of the items that lie in a window seen before."""
    gone: set[int] = set()
    for i in range(len(items) - length + 1):
        key = tuple(items[i : i + length])
        if key in seen:
            gone.update(range(i, i + length))
        seen.add(key)
    return gone


def test_repeated_words(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_windows(docs, 20).collect()}
    seen: set = set()
    for i, text in made_up_texts():
        own = SPACED.findall(text or "")
        gone = first_windows(own, 20, seen)
        assert got[i] == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


@pytest.mark.parametrize("hot", [2, 4000])
def test_repeated_bytes(docs, monkeypatch, hot):
    monkeypatch.setattr(repeated_bytes, "HOT_ANCHOR", hot)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_bytes(docs, 100).collect()}
    seen: set = set()
    for i, text in made_up_texts():
        own = list((text or "").encode())
        gone = first_windows(own, 100, seen)
        assert got[i] == (len(own), bytes(b for k, b in enumerate(own) if k not in gone))


def test_interval_tree_names_all_holders():
    # banana's suffixes in order: a, ana, anana, banana, na, nana
    assert set(repeated_bytes.intervals([0, 1, 3, 0, 0, 2])) == {(3, 1, 3), (1, 0, 3), (2, 4, 6)}


@pytest.mark.parametrize("tile", [3, 2000])
def test_near_duplicates(docs, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", tile)
    sets, group = {}, {}
    for i, text in made_up_texts():
        own = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}
        group[i] = i
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("index_bytes", [200, 1 << 20])
def test_benchmark_passages(spark, docs, monkeypatch, index_bytes):
    monkeypatch.setattr(benchmark_overlap, "INDEX_BYTES", index_bytes)
    rng = random.Random(4)
    texts = [t for _, t in made_up_texts() if t and len(t.split()) > 20]
    items = [(k, " ".join(rng.choice(texts).split()[3 : 3 + n])) for k, n in enumerate([1, 3, 9, 10, 11, 15, 17])] + [(7, None), (8, "")]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, {k for h in r.hits for k in range(h.start, h.end)}, r["items"]) for r in found}
    for i, text in made_up_texts():
        own, hit, names = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for name, item in items:
            item = LETTERS.findall((item or "").translate(LOWER))
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(str(name))
        assert got[i] == (len(own), hit, sorted(names))


def test_ngram_scores(docs):
    scored = score_texts(docs.withColumn("trains", F.col("doc_id") % 3 != 0)).collect()
    tokens = {i: SPACED.findall((t or "").translate(LOWER)) + [None] for i, t in made_up_texts()}
    count = Counter(t for i, own in tokens.items() if i % 3 for t in own)
    n, total = sum(count.values()), defaultdict(float)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (n + len(count) + 1)) for t in own))
        total["base"], total["score"] = total["base"] + r.base_score, total["score"] + r.score
    assert len(scored) == len(tokens)
    assert total["score"] > total["base"]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_windows(none), remove_repeated_bytes(none), group_near_duplicates(none), find_benchmark_passages(none, items), score_texts(none.withColumn("trains", F.lit(True)))):
        assert found.count() == 0

