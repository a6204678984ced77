"""Jobs over whole tables: each reads its tables below ``data_dir`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.benchmark_overlap import find_benchmark_passages
from cardpulse.llm.hilbert_shards import shard_by_metadata
from cardpulse.llm.isolation_forest import judge_by_rules
from cardpulse.llm.near_duplicates import group_near_duplicates
from cardpulse.llm.ngram_model import score_texts
from cardpulse.llm.quality_model import score_quality
from cardpulse.llm.repeated_bytes import remove_repeated_bytes
from cardpulse.llm.repeated_words import remove_repeated_windows
from cardpulse.llm.source_mix import mix_sources
from cardpulse.llm.url_rules import judge_urls
from cardpulse.llm.web_archives import read_archives, write_archives
from cardpulse.session import fresh_path

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Score from which a document counts as good.
QUALITY_THRESHOLD = 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 100 that the corpus holds before."""
    found = remove_repeated_bytes(_read(spark, data_dir, "documents"), length=100)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without windows of 20 words that the corpus holds before."""
    found = remove_repeated_windows(_read(spark, data_dir, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _remainder(of: int) -> F.Column:
    """The fold of a document: a checksum of its id, so that it never depends on other rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and which items they come from."""
    found = find_benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), length=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def ngram_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a word model of the corpus; one document in seven is held out."""
    docs = _read(spark, data_dir, "documents").withColumn("trains", _remainder(7) != 2)
    scored = score_texts(docs)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


_URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may stay, by lists of allowed and blocked hosts and paths."""
    listed = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in _URL_RULES))
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(_read(spark, data_dir, "pages"), rules)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with source weights 3, 1, 2 of one and a half times all words."""
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    mixed = mix_sources(_read(spark, data_dir, "documents").select("doc_id", "text", "source"), size, weights=[3, 1, 2])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")


def hilbert_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 24 shards that each cover little metadata."""
    docs = _read(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_by_metadata(docs, 24, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def rule_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with what the rules count."""
    judged = judge_by_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; one in five is held out, and nothing is learned from it."""
    held_out = _remainder(5) == 0
    scored = score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), held_out=held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four fifths of all five-word runs in common."""
    return group_near_duplicates(_read(spark, data_dir, "documents"), percent=80, length=5)


def web_archives_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store all pages as web archives, each payload once, and list what the archives hold. A damaged record ends the job."""
    archives = write_archives(_read(spark, data_dir, "pages"), folder or fresh_path(spark, "web-archives"))
    found = read_archives(archives, payloads=False)
    number = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return found.select(
        F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(": ", "archive", "problem"))).otherwise(number("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
