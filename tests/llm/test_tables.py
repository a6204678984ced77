"""URL rules, quality models, source mix and shards, over small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import isolation_forest
from cardpulse.llm.hilbert_shards import curve_cells, shard_by_metadata
from cardpulse.llm.isolation_forest import IsolationForest, best_threshold, fit_forest, judge_by_rules
from cardpulse.llm.quality_model import score_quality
from cardpulse.llm.source_mix import mix_sources
from cardpulse.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("org", "", "block"),
    ("org", "", "allow"),
    (None, "/", "block"),
]
URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com/en/a",
    "http://EXAMPLE.com/en/a?x=/es/",
    "http://a.b.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com",
    "http://example.com?/en/",
    "http://net/es/#top",
    "http://a.net/es",
    "http://a.net/ES/",
    "x://y://z.net/es/",
    "://org",
    "http://é.org/\nline",
    "http://.com/",
    "http:///en/",
]


def expected_verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate(LOWER)
    fits = []
    for of, start, verdict in RULES:
        if of is not None and ("." + host).endswith("." + of.translate(LOWER)) and path.startswith(start):
            rule = of.translate(LOWER) + start
            fits.append((len(rule), verdict == "block", rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    rows = [(i % 20, url, "x") for i, url in enumerate(URLS * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = Counter(tuple(r) for r in judge_urls(pages, rules).collect())
    assert got == Counter((i, *expected_verdict(url)) for i, url, _ in rows)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def labelled_texts() -> list[tuple[int, str | None, int | None]]:
    """Plain sentences (1) and noisy lines (0), with odd texts among them; made up for the test."""
    rng = random.Random(5)
    known = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    rows: list[tuple[int, str | None, int | None]] = []
    for i in range(600):
        own = [rng.choice(known) for _ in range(rng.randrange(40, 200))]
        if i % 3 == 0:
            own = [rng.choice([w.upper() + "!!!", "$$$", "#" + w, "<" + w + ">", "***", w]) for w in own]
        rows.append((i, " ".join(own) + ".", int(i % 3 != 0)))
    odd = [None, "", " \n\t", "word", "a b c d e f g h " * 40, "line one\n\nline one\nline  one\n \nline one", "é" * 50_000]
    return rows + [(600 + i, text, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame([(i, t, 0, 0.0) for i, t, _ in rows], "doc_id long, text string, quality int, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    return docs, labels


def test_rule_counts_and_verdicts(labelled):
    docs, labels = labelled
    got = {r.doc_id: r for r in judge_by_rules(docs, labels.where("doc_id % 5 <> 0"), lost=0.02).collect()}
    held_out = defaultdict(list)
    for i, text, quality in labelled_texts():
        text = text or ""
        own = WORD.findall(text)
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        r = got[i]
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (r.base_failed and r.kept)
        if quality is not None and i % 5 == 0:
            held_out[quality].append(r.kept)
    assert np.mean(held_out[1]) > 0.9
    assert np.mean(held_out[0]) < 0.1


def test_rules_without_labels_only_apply_the_base_rules(labelled):
    docs, labels = labelled
    judged = judge_by_rules(docs, labels.limit(0))
    assert judged.where("kept = base_failed").count() == 0
    assert judge_by_rules(docs.limit(0), labels).count() == 0


def test_every_label_counts_for_forest_and_threshold(spark):
    """Of 30,000 rows the threshold loses no more good ones than allowed; numbers made up for the test."""
    rng = np.random.default_rng(4)
    good = np.arange(30_000) % 10 > 0
    rows = np.where(good[:, None], rng.normal(size=(30_000, 6)), rng.normal(7, 1, size=(30_000, 6)))
    names = [f"x{c}" for c in isolation_forest._COLUMNS]
    table = pa.table({"doc_id": np.arange(30_000), "good": good} | dict(zip(names, rows.T.copy())))
    forest, threshold = isolation_forest.fit_on_all(spark.createDataFrame(table), lost=0.002)
    dropped = forest.scores(rows) >= threshold
    assert dropped[good].sum() <= 0.002 * good.sum()
    assert dropped[~good].mean() > 0.95


def test_forest_isolates_what_stands_apart():
    rng = np.random.default_rng(1)
    usual, apart = rng.normal(size=(500, 3)), np.full((3, 3), 9.0)
    scores = IsolationForest(np.concatenate([usual, apart])).scores(np.concatenate([usual, apart]))
    assert scores[500:].min() > np.quantile(scores[:500], 0.99)


@pytest.mark.parametrize("seed", range(4))
def test_forest_knows_many_rare_kinds(seed):
    """Bad rows stand apart in one or two of six columns, so few of each kind are in the fitting sample."""
    rng = np.random.default_rng(seed)

    def bad(many: int) -> np.ndarray:
        rows = rng.normal(size=(many, 6))
        for _ in range(2):
            rows[np.arange(many), rng.integers(0, 6, many)] += 7
        return rows

    rows = np.concatenate([rng.normal(size=(6000, 6)), bad(600)])
    forest, threshold = fit_forest(rows, np.arange(6600) < 6000, lost=0.005, seed=seed)
    assert np.mean(forest.scores(bad(1000)) >= threshold) > 0.95
    assert np.mean(forest.scores(rng.normal(size=(4000, 6))) >= threshold) < 0.015


def test_threshold_loses_no_more_good_rows_than_allowed():
    scores, good = np.array([0.9, 0.8, 0.8, 0.7, 0.6, 0.5]), np.array([False, False, True, False, True, True])
    assert best_threshold(scores, good, lost=0.0) == pytest.approx(0.85)
    assert best_threshold(scores, good, lost=0.4) == pytest.approx(0.65)
    assert best_threshold(scores, np.ones(6, bool), lost=0.1) == np.inf


def test_quality_scores_tell_held_out_texts_apart(labelled):
    docs, labels = labelled
    got = {r.doc_id: r.score for r in score_quality(docs, labels.where("doc_id % 5 <> 0")).collect()}
    assert len(got) == len(labelled_texts())
    assert all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.3) == (quality == 1) for i, _, quality in labelled_texts() if quality is not None and i % 5 == 0]
    assert np.mean(right) > 0.9
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_quality_scores_ignore_held_out_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(10)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(10)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels, held_out=F.col("doc_id") < 5).collect()} == {0.0}


def test_quality_scores_need_no_bad_labels(labelled):
    docs, labels = labelled
    held_out = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r.score for r in score_quality(docs, labels.where("quality = 1"), held_out=held_out).collect()}
    kept = {q: np.mean([got[i] >= 0.3 for i, _, quality in labelled_texts() if quality == q and i % 5 == 0]) for q in (0, 1)}
    assert kept[1] > 0.9
    assert kept[0] < 0.1


@pytest.fixture(scope="module")
def sourced(spark):
    """One source with a third of the rows, some tiny ones, NULLs, repeated rows and columns named like new ones."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "é", None, "few"] if i < 30 else ["a", "b", "é", None])
        text = rng.choice([None, ""]) if i % 50 == 0 else "w " * rng.randrange(1, 60)
        rows.append((i, text, source, rng.choice(["en", "de", None]), i, "x"))
    return spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string, lang string, n long, __cell string")


def test_source_mix_meets_its_targets(sourced):
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix_sources(sourced, size, [3, 1, 2])
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(sourced.repartition(3), size, [3, 1, 2]).collect()))
    assert len(rows) == sourced.count()
    own = defaultdict(int)
    for r in rows:
        own[r.source] += r["size"]
        assert r["size"] == len(WORD.findall(r.text or ""))
        assert 0 <= r.taken <= 2 * r["size"]
        assert all(0 <= shard < 16 for shard in r.shards)
    weight = {s: [3, 1, 2][k % 3] for k, s in enumerate(sorted(own, key=lambda s: (s is None, s or "")))}
    target, left = {}, set(own)
    while left:
        share = (1.5 * sum(own.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if share * weight[s] > 2 * own[s]}
        target |= {s: 2.0 * own[s] for s in full} if full else {s: share * weight[s] for s in left}
        left -= full or left
    for source, words in own.items():
        of = [r for r in rows if r.source == source]
        assert {r.source_size for r in of} == {words}
        assert of[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in of) == pytest.approx(target[source], abs=1)
    assert mix_sources(sourced.limit(0), size, [3, 1, 2]).count() == 0


def test_curve_takes_single_steps(spark):
    cells = [r.cell for r in curve_cells(spark, 3).orderBy("curve").collect()]
    at = np.array([[c >> 4 * i & 15 for i in range(3)] for c in cells])
    assert len(set(cells)) == 4096
    assert (np.abs(np.diff(at, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(sourced):
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = shard_by_metadata(sourced, 7, size).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert len(rows) == sourced.count()
    # most shards hold few of the sources
    assert np.mean([len({r.source for r in rows if r.shard == s}) for s in slots]) < 4
    assert shard_by_metadata(sourced.limit(0), 7, size).count() == 0
    assert sorted(r.shard for r in shard_by_metadata(sourced.where("doc_id in (7, 8)"), 7, size).collect()) == [0, 3]


def test_shards_do_not_depend_on_where_large_cells_are_cut(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id doc_id", "'text ' || id % 900 text", "if(id % 3 = 0, null, 'en') lang", "'web' source")
    dealt = lambda: {(r.doc_id, r.shard, r.slot) for r in shard_by_metadata(docs, 7, F.octet_length("text")).collect()}
    whole = dealt()
    monkeypatch.setattr("cardpulse.llm.hilbert_shards.CELL_ROWS", 37)
    assert dealt() == whole
