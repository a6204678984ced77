"""The pipeline's filtering stages on documents with missing and repeated ids; all texts are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from test_tables import labelled_texts

import corpus_pipeline

SCHEMA = "doc_id long, text string"
#: Columns that the stages use names like, and one with a name that needs quotes.
EXTRA = "size string, copy string, shards string, __x string, __row string, row long, n_words string, row_no string, doc string, part string, `a b` string"


def words(start: int, many: int = 30) -> str:
    return " ".join(f"w{start + i}" for i in range(many))


def kept(spark, stage, rows, data_dir="") -> Counter:
    return Counter((r.doc_id, r.text) for r in stage(spark, spark.createDataFrame(rows, SCHEMA), str(data_dir)).collect())


def test_quality_stage_judges_each_text(spark, tmp_path):
    rows = labelled_texts()
    spark.createDataFrame([(i, q) for i, _, q in rows if i >= 30], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good, bad = ([text for i, text, q in rows if i < 30 and q == of] for of in (1, 0))
    odd = [(None, good[0]), (None, bad[0]), (1000, good[1]), (1000, bad[1])]
    found = kept(spark, corpus_pipeline.drop_low_quality, odd + [(i, text) for i, text, _ in rows if i >= 30], tmp_path)
    assert [found[row] for row in odd] == [1, 0, 1, 0]


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark):
    a, b, c, d = (words(100 * k) for k in range(4))
    rows = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (3, d), (5, ""), (5, ""), (6, None), (6, None), (6, "")]
    expected = [(1, a), (None, b), (3, c), (3, d), (5, ""), (6, None), (6, "")]
    assert kept(spark, corpus_pipeline.drop_near_duplicates, rows) == Counter(expected)


def test_benchmark_stage_judges_each_text(spark, tmp_path):
    spark.createDataFrame([("item", words(0, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, leak = words(500), words(900) + " " + words(0, 12)
    rows = [(None, clean), (None, leak), (7, clean), (7, leak)]
    assert kept(spark, corpus_pipeline.drop_benchmark_leaks, rows, tmp_path) == Counter([(None, clean), (7, clean)])


def documents(spark, many: int = 400):
    """Made-up documents of three sources, with extra columns that say which document they belong to."""
    rows = []
    for i in range(many):
        source = (None, "a", "b", "b")[i % 4]
        rows.append((i if i % 50 else None, words(40 * i, 5 + i % 30), "en", source, *[f"{i}"] * 5, i, *[f"{i}"] * 5))
    return spark.createDataFrame(rows, f"{SCHEMA}, lang string, source string, {EXTRA}")


def whole_rows(docs, columns) -> Counter:
    return Counter(tuple(r) for r in docs.select(*(f"`{c}`" for c in columns)).collect())


def test_mix_takes_whole_documents_with_all_columns(spark):
    docs = documents(spark)
    given = whole_rows(docs, docs.columns)
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_to_weights(spark, docs, ""), "mixed")
    taken = whole_rows(mixed, docs.columns)
    assert taken.keys() <= given.keys() and max(taken.values()) <= corpus_pipeline.MOST_COPIES
    sizes = Counter()
    for (_, text, _, source, *_), n in taken.items():
        sizes[source] += n * len(text.split())
    total = sum(len(row[1].split()) for row in given)
    own = {s: sum(len(row[1].split()) for row in given if row[3] == s) for s in ("a", "b", None)}
    # weights 3, 1, 2 of one and a half times all words, and no source over twice its own
    a = min(2 * own["a"], total * 1.5 * 3 / 6)
    rest = total * 1.5 - a
    none = min(2 * own[None], rest * 2 / 3)
    for source, target in {"a": a, None: none, "b": rest - none}.items():
        assert abs(sizes[source] - target) <= 40
    (_, row) = corpus_pipeline._numbered(mixed)
    assert mixed.select(row).distinct().count() == mixed.count()


def test_shards_hold_all_documents_in_order(spark):
    docs = documents(spark)
    placed = corpus_pipeline.cut_into_shards(spark, docs, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert whole_rows(placed, docs.columns) == whole_rows(docs, docs.columns)
    slots = Counter((r.shard, r.slot) for r in placed.select("shard", "slot").collect())
    sizes = Counter(shard for shard, _ in slots)
    assert set(slots) == {(s, k) for s in range(24) for k in range(sizes[s])} and max(sizes.values()) - min(sizes.values()) <= 1


def test_all_stages_keep_clean_documents_whole(spark, tmp_path):
    docs = documents(spark)
    copies = docs.where("size IN ('7', '9')").withColumn("doc_id", F.col("doc_id") + 10_000)
    docs.union(copies).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", words(40 * 55, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(1, 400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"]
    found, given = whole_rows(result, docs.columns), whole_rows(docs, docs.columns)
    assert found.keys() <= given.keys()
    leaks = {row for row in given if words(40 * 55, 12) in row[1]}
    assert leaks and not leaks & found.keys()
    assert len(found) > 0.5 * len(given)
