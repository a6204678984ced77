"""Ranks over groups that span many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.operators.ranking import with_full_rank


def test_a_hot_group_spans_tasks_and_keeps_exact_ranks(spark):
    # half of the rows in one group, few values with many ties, and a group without a name
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 != 0, F.col("id") % 7).cast("int").alias("grp"),
        (F.col("id") * 7919 % 13).alias("size"),
        "id",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_full_rank(rows, "grp", [F.col("size").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.grp, []).append((-r["size"], r.id))
    expected = {(g, i, n) for g, members in groups.items() for n, (_, i) in enumerate(sorted(members), 1)}
    assert {(r.grp, r.id, r["rank"]) for r in got} == expected and len(got) == 20_000


def test_no_rows_give_no_ranks(spark):
    rows = spark.range(0).withColumn("grp", F.lit(1))
    assert with_full_rank(rows, "grp", [F.col("id").asc()]).columns == ["id", "grp", "rank"]
