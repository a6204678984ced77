"""Cuts documents into shards along a Hilbert curve through their metadata.

Rows that are near in all of several dimensions are near on the curve, so each
shard, and each file in it, covers a small box of metadata. Readers that filter
on any of the dimensions can then skip most files by their column statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 4
#: Rows that one task puts in order at a time. A cell of the curve with more, such as one large source, is cut by a hash.
CELL_ROWS = 50_000


def curve_cells(spark, dims: int, bits: int = _BITS) -> DataFrame:
    """(cell, curve): the place on the Hilbert curve of each of the 2**(dims*bits) cells; ``cell`` joins the coordinates' bits."""
    every = spark.range(1 << dims * bits).withColumn(
        "x", F.expr(f"transform(sequence(0, {dims - 1}), i -> cast(shiftright(id, i * {bits}) & {(1 << bits) - 1} as int))")
    )
    turns = ", ".join(f"named_struct('q', {1 << b}, 'i', {i})" for b in range(bits - 1, 0, -1) for i in range(dims))
    turned = f"""aggregate(array({turns}), x, (x, s) -> transform(x, (v, k) -> v ^ if(x[s.i] & s.q != 0,
        if(k = 0, s.q - 1, 0),
        if(k = 0 or k = s.i, if(s.i = 0, 0, (x[0] ^ x[s.i]) & (s.q - 1)), 0))))"""
    gray = "transform(x, (v, k) -> aggregate(slice(x, 1, k + 1), 0, (a, b) -> a ^ b))"
    flip = f"aggregate(sequence(1, {bits - 1}), 0, (t, b) -> t ^ if(x[{dims - 1}] & shiftleft(1, b) != 0, shiftleft(1, b) - 1, 0))"
    places = ", ".join(f"struct({b} as b, {i} as i)" for b in range(bits - 1, -1, -1) for i in range(dims))
    joined = f"aggregate(array({places}), 0, (h, p) -> h * 2 + (shiftright(x[p.i], p.b) & 1))"
    return (
        every.withColumn("x", F.expr(turned))
        .withColumn("x", F.expr(gray))
        .withColumn("x", F.expr(f"transform(x, v -> v ^ {flip})"))
        .select(F.col("id").cast("int").alias("cell"), F.expr(joined).alias("curve"))
    )


def _levels(docs: DataFrame, name: str) -> DataFrame:
    """Each value of a column with a level from 0 to 15, in order, so that levels hold similar numbers of rows."""
    share = F.sum("n").over(Window.orderBy(F.asc_nulls_first(name))) - F.col("n")
    every = F.sum("n").over(Window.partitionBy())
    return docs.groupBy(name).agg(F.count("*").alias("n")).select(name, F.floor(share * (1 << _BITS) / every).cast("int").alias(f"{name}_level"))


def shard_by_metadata(docs: DataFrame, shards: int, size: Column) -> DataFrame:
    """Deal documents into ``shards`` runs of the curve through source, language and size.

    All shards get the same number of rows, at most one apart. ``size`` is the
    number to be laid on the third dimension, by powers of two.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``. Returns all columns of
    ``docs`` that are not among the new ones, with ``shard`` and ``slot``, the
    place in the shard from 0 on. Documents of one cell are ordered by a hash, so
    equal inputs give equal shards. NULLs count as the lowest value. Repeated rows
    get a slot each; with fewer rows than shards some shards stay empty.
    """
    docs = docs.drop("shard", "slot", *(c for c in docs.columns if c.startswith("__")))
    own, spark = docs.columns, docs.sparkSession
    magnitude = F.least(F.lit((1 << _BITS) - 1), F.greatest(F.lit(0), F.floor(F.log2(size + 1)) - 3)).cast("int")
    rows = docs.withColumns({"__hash": F.xxhash64("doc_id", "text"), "__size_level": F.coalesce(magnitude, F.lit(0))})
    for name in ("source", "lang"):
        levels = _levels(docs, name).withColumnsRenamed({name: "__value", f"{name}_level": f"__{name}"})
        rows = rows.join(levels, rows[name].eqNullSafe(levels["__value"]), "left").drop("__value")
    cell = F.col("__source") + F.col("__lang") * (1 << _BITS) + F.col("__size_level") * (1 << 2 * _BITS)
    rows = rows.withColumn("__cell", cell)

    # where each cell starts; there are 4096 at most, so they fit one task and a broadcast
    along = Window.orderBy("curve")
    cells = rows.groupBy(F.col("__cell").alias("cell")).agg(F.count("*").alias("n")).join(F.broadcast(curve_cells(spark, 3)), "cell")
    cells = cells.select("cell", (F.sum("n").over(along) - F.col("n")).alias("__start"), F.ceil(F.col("n") / CELL_ROWS).alias("__cuts"), F.sum("n").over(Window.partitionBy()).alias("__all"))
    rows = rows.join(F.broadcast(cells), F.col("__cell") == F.col("cell")).drop("cell")
    part = F.floor(F.shiftrightunsigned("__hash", 11) / F.lit(float(1 << 53)) * F.col("__cuts"))
    rows = rows.withColumn("__part", part)
    parts = rows.groupBy(F.col("__cell").alias("c"), F.col("__part").alias("p")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("c").orderBy("p")) - F.col("n")
    rows = rows.join(parts.select("c", "p", before.alias("__before")), (F.col("__cell") == F.col("c")) & (F.col("__part") == F.col("p")))
    # parts are runs of the unsigned hash, so within them that order holds too and cuts change nothing
    place = F.row_number().over(Window.partitionBy("__cell", "__part").orderBy(F.col("__hash") < 0, "__hash", "doc_id")) - 1
    place = F.col("__start") + F.col("__before") + place
    rows = rows.withColumn("__place", place)
    shard = F.expr(f"cast(__place * {shards} div __all as int)")
    first = F.expr(f"(shard * __all + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).withColumn("slot", F.col("__place") - first).select(*own, "shard", "slot")
