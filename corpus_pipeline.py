"""Turns the raw document table into sharded training data, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder with the input tables, and returns the documents it keeps. Results are
written as Parquet in between, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.benchmark_overlap import find_benchmark_passages
from cardpulse.llm.components import stored
from cardpulse.llm.hilbert_shards import shard_by_metadata
from cardpulse.llm.jobs import QUALITY_THRESHOLD, WORD_PATTERN
from cardpulse.llm.near_duplicates import group_near_duplicates
from cardpulse.llm.quality_model import score_quality
from cardpulse.llm.source_mix import mix_sources
from cardpulse.session import fresh_path

SHARDS = 24
SOURCE_WEIGHTS = [3, 1, 2]
#: Copies of a document that the mix takes at most; they get numbers of their own.
MOST_COPIES = 3
#: Rows of a shard that one task writes.
FILE_ROWS = 100_000
_MARK = {"numbers_rows": True}


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a filled number that no other row has, since ids may be missing or repeated, and its column.

    They are written once, so that each row keeps its number. Later stages find the
    column by a mark in its metadata. Its name is one that no input column has.
    """
    for field in docs.schema:
        if field.metadata == _MARK:
            return docs, field.name
    name = "row"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=_MARK)), "numbered"), name


def _by_number(docs: DataFrame, row: str) -> DataFrame:
    """The texts, with the row's number as their id."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _only(docs: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows whose number is a ``doc_id`` of ``kept``, with all their columns."""
    return docs.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def _joined(docs: DataFrame, row: str, found: DataFrame) -> DataFrame:
    """Whole documents, as the struct ``doc``, beside the columns that ``found`` has for their number, ``row_no``.

    Placing documents needs only a few short columns, so texts move once, at the end.
    """
    return docs.select(F.col(row).alias("row_no"), F.struct("*").alias("doc")).join(found, "row_no")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is good enough. Each text is judged by itself; a label counts for all texts with its id."""
    docs, row = _numbered(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    labels = docs.select("doc_id", F.col(row).alias("row_no")).join(labels, "doc_id").select(F.col("row_no").alias("doc_id"), "quality")
    return _only(docs, row, score_quality(_by_number(docs, row), labels).where(F.col("score") >= QUALITY_THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group one row stays, that with the smallest id; rows without an id come last.

    Texts without words are in no group. Of those, only repeated rows are dropped.
    """
    docs, row = _numbered(docs)
    groups = group_near_duplicates(_by_number(docs, row)).withColumnRenamed("doc_id", "row_no")
    wordless = F.when(~F.col("text").rlike(WORD_PATTERN), F.col("text")).alias("wordless")
    rows = docs.select(F.col(row).alias("row_no"), F.col("doc_id").alias("own_id"), wordless).join(groups, "row_no")
    alone = F.col("n_shingles") == 0
    group = (F.when(~alone, F.col("component_id")).alias("group"), F.when(alone, F.col("own_id")).alias("alone"), "wordless")
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", F.col("row_no").alias("doc_id"))).alias("first")
    return _only(docs, row, rows.groupBy(*group).agg(first).select("first.doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    docs, row = _numbered(docs)
    found = find_benchmark_passages(_by_number(docs, row), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _only(docs, row, found.where(F.size("hits") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document comes as often as the mix takes it; one that is taken in part stays whole."""
    docs, row = _numbered(docs)
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words")
    short = docs.select(F.col(row).alias("row_no"), "doc_id", F.xxhash64("text").cast("string").alias("text"), "source", n_words)
    copies = mix_sources(stored(short, "sizes"), F.col("n_words"), SOURCE_WEIGHTS).select("row_no", F.posexplode("shards").alias("copy_no", "part"))
    number = (F.col("row_no") * MOST_COPIES + F.col("copy_no")).alias(row, metadata=_MARK)
    return _joined(docs, row, copies).select(*(number if c == row else F.col("doc")[c].alias(c) for c in docs.columns))


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``, in place of input columns of that name. Files hold runs of a shard, in order."""
    docs, row = _numbered(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")
    short = docs.select(F.col(row).alias("row_no"), "doc_id", F.xxhash64("text").cast("string").alias("text"), "lang", "source", size)
    places = shard_by_metadata(stored(short, "sizes"), SHARDS, F.col("n_bytes")).select("row_no", "shard", "slot")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c != row and c.lower() not in ("shard", "slot")]
    placed = _joined(docs, row, places).select(*own, "shard", "slot")
    return placed.repartition("shard", F.floor(F.col("slot") / FILE_ROWS)).sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``; returns them with their shard and slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
