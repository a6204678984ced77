"""Mixes sources to target weights and deals the mix evenly to output shards.

Every source is cut into blocks of documents. A splitting tree decides how many
blocks of each source go to each output shard: at every node the blocks are drawn
without putting back, so each shard is a fair sample of the mix and all numbers
add up exactly. Then each shard takes the next blocks of the source's permuted list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 53)
#: Documents that one task puts in order at a time, and the blocks that a small source gets.
BLOCK_DOCS, LEAST_BLOCKS = 4096, 64


def _uniform(*seeds: Column) -> Column:
    """An even number from 0 to 1 that depends on the seeds alone."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(_UNIT)


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``words``: words to take by weight, ``most`` times its own at most.

    What a source can't give is shared by weight among the rest. In order of how
    soon a source runs out, the level at which it does is a running sum.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("words") * most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    given = F.sum("limit").over(order) - F.col("limit")
    left = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    rows = rows.withColumn("level", (F.sum("words").over(everything) * share - given) / left)
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least("limit", F.col("weight") * level)).drop("level", "limit", "weight")


def shard_quotas(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """For each ``source_no`` with ``n`` blocks, how many go to each of 2**depth shards, as an array.

    Each node of the tree sends half of its blocks to the left. Block after block,
    the chance to go left is the share of places that are still free there, which
    draws from the multivariate hypergeometric distribution.
    """
    tree = blocks.agg(F.array_sort(F.collect_list(F.struct("source_no", "n"))).alias("held")).withColumn("node", F.lit(1))
    u = f"shiftrightunsigned(xxhash64({seed}, node, h.source_no, i), 11) / {_UNIT}D"
    draw = f"""aggregate(if(h.n > 0, sequence(1L, h.n), array()),
        named_struct('free', s.free, 'all', s.all, 'k', 0L),
        (d, i) -> if({u} * d.all < d.free,
            named_struct('free', d.free - 1, 'all', d.all - 1, 'k', d.k + 1),
            named_struct('free', d.free, 'all', d.all - 1, 'k', d.k)))"""
    total = "aggregate(held, 0L, (a, h) -> a + h.n)"
    left = f"""aggregate(held, named_struct('free', {total} div 2, 'all', {total}, 'left', cast(array() as array<bigint>)),
        (s, h) -> transform(array({draw}), d -> named_struct('free', d.free, 'all', d.all, 'left', array_append(s.left, d.k)))[0]).left"""
    for _ in range(depth):
        tree = tree.withColumn("left", F.expr(left)).select(
            F.explode(
                F.expr(
                    """array(
                    named_struct('node', node * 2, 'held', transform(held, (h, j) -> named_struct('source_no', h.source_no, 'n', left[j]))),
                    named_struct('node', node * 2 + 1, 'held', transform(held, (h, j) -> named_struct('source_no', h.source_no, 'n', h.n - left[j]))))"""
                )
            ).alias("t")
        ).select("t.node", "t.held")
    quotas = tree.select("node", F.inline("held"))
    ordered = F.array_sort(F.collect_list(F.struct("node", "n")))
    return quotas.groupBy("source_no").agg(F.transform(ordered, lambda x: x["n"]).alias("quotas"))


def mix_sources(
    docs: DataFrame, size: Column, weights: list[int], share: float = 1.5, most: float = 2.0, depth: int = 4, seed: int = 7
) -> DataFrame:
    """Take each source's documents so often that its words come to its target.

    Sources in code-point order, NULL last, get ``weights`` in turn and together
    ``share`` times all words; no source gives over ``most`` times its own. A source
    is taken whole as often as it fits. The rest comes from the first documents of
    a permuted order, the last one cut to the missing words.

    Takes ``doc_id``, ``text`` and ``source``; ``size`` counts a document's words.
    Returns the columns of ``docs`` with ``size``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``shards``, the output shard (of
    2**depth) of every copy. Order within a shard by ``shuffle``. The result
    depends on the rows and ``seed`` alone. Empty texts are taken with no words;
    an empty table gives an empty result.
    """
    new = ("size", "source_size", "target", "taken", "shards", "shuffle")
    docs = docs.drop(*new, *(c for c in docs.columns if c.startswith("__")))
    own = [F.col(c) for c in docs.columns]
    rows = docs.withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), "shuffle": F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))})

    sizes = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    cuts = F.greatest(F.least("docs", F.lit(LEAST_BLOCKS)), F.ceil(F.col("docs") / BLOCK_DOCS))
    sources = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("__source"),
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).alias("source_no"),
        F.col("words").alias("source_size"),
        "target",
        cuts.alias("cuts"),
        F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).alias("whole"),
    )
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["__source"])).withColumn("block", F.floor(_uniform(F.lit(seed), "shuffle") * F.col("cuts")))

    # where each block starts in its source's permuted list, and how many words the part that is not taken whole needs
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = rows.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("whole").alias("whole"), F.first("target").alias("target"), F.first("source_size").alias("all"))
    rest = F.floor(F.col("target")) - F.col("whole") * F.col("all") - F.sum("words").over(permuted) + F.col("words")
    blocks = blocks.select("source_no", "block", "whole", (F.row_number().over(permuted) - 1).alias("rank"), F.greatest(rest, F.lit(0)).cast("long").alias("rest"))
    copies = blocks.withColumn("copies", F.col("whole") + (F.col("rest") > 0).cast("long"))
    first = F.sum("copies").over(Window.partitionBy("source_no").orderBy("rank")) - F.col("copies")
    quotas = shard_quotas(copies.groupBy("source_no").agg(F.sum("copies").alias("n")), depth, seed)
    dealt = copies.withColumn("first", first).join(quotas, "source_no")
    dealt = dealt.withColumn("ends", F.expr("transform(quotas, (q, j) -> aggregate(slice(quotas, 1, j + 1), 0L, (a, b) -> a + b))"))
    shards = F.expr("transform(if(copies > 0, sequence(first, first + copies - 1), array()), c -> size(filter(ends, e -> e <= c)))")
    dealt = dealt.select(F.col("source_no").alias("__no"), F.col("block").alias("__block"), "rest", shards.alias("block_shards"))

    rows = rows.join(dealt, (F.col("source_no") == F.col("__no")) & (F.col("block") == F.col("__block")))
    before = F.sum("size").over(Window.partitionBy("source_no", "block").orderBy("shuffle", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.withColumn("extra", F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), F.col("rest") - before)))
    times = (F.col("whole") + (F.col("extra") > 0).cast("long")).cast("int")
    return rows.select(
        *own, "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("extra")).alias("taken"), F.slice("block_shards", F.lit(1), times).alias("shards"), "shuffle"
    )
