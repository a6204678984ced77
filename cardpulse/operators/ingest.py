"""Month-partitioned storage of current transactions, and merges into it.

The stored table holds one current row per id, partitioned by the ``year`` and
``month`` of its purchase time and sorted by id within each month (so Parquet
row-group statistics skip most files when looking up ids). Ids whose latest
line cannot be dated live in a separate quarantine table, raw text included.

Writes go through Spark's ``rebalance`` hint: adaptive execution splits a
month that is too large for one task and merges small ones, so file sizes stay
even however skewed the months are.

A merge leaves the month folders alone. It writes its rows to a folder of
corrections, also by month, with a void for each stored row that they replace.
``read_month_table`` puts both together, and ``compact_months`` folds the corrections
into the months from time to time. A merge notes in the table when its rows are
ready. The next merge into a table first finishes one that was stopped half-way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.functions.parsing import parse_amount, purchase_time
from cardpulse.operators.current import current_transactions, latest_versions, quarantined_transactions
from cardpulse.schema import CURRENT_COLUMNS, FEED_SCHEMA
from cardpulse.session import fresh_path

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amt", T.DecimalType(18, 2)),
        T.StructField("amount_unparsed", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.DoubleType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("errors", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def typed_with_raw(lines: DataFrame) -> DataFrame:
    """Raw feed lines plus the typed columns of the current table."""
    parsed = lines.withColumns({"ts": purchase_time(F.col("date")), "amt": parse_amount(F.col("amount"))})
    return parsed.withColumns(
        {
            "amount_unparsed": F.when(F.col("amt").isNull(), F.col("amount")),
            "year": F.year("ts"),
            "month": F.month("ts"),
        }
    )


def write_month_table(current: DataFrame, path: str) -> None:
    """Write current rows partitioned by year and month; only the months present are replaced."""
    (
        current.select(*CURRENT_COLUMNS)
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


# A void names a stored row by its id, arrival and month; its other columns are NULL.
CORRECTION_SCHEMA = T.StructType([*CURRENT_SCHEMA.fields, T.StructField("is_void", T.BooleanType())])


def corrections_path(table_path: str) -> str:
    """Folder of the rows that merges added; the leading underscore hides it from scans of the months."""
    return f"{table_path}/_corrections"


def write_corrections(rows: DataFrame, path: str) -> None:
    """Write one merge's rows and voids by month; doing so again replaces them."""
    (
        rows.hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_month_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored current rows; filters on ``year``/``month`` prune folders.

    Rows that merges added are among them, and rows that merges replaced are not.
    The frame shows the merges that were complete when it was made.
    """
    rows = spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_COLUMNS)
    if not path_exists(spark, corrections_path(path)):
        return rows
    corrections = spark.read.schema(CORRECTION_SCHEMA).parquet(corrections_path(path))
    key = ["id", "year", "month", "received_at"]
    voids = corrections.where("is_void").select(*[F.col(c).alias(f"void_{c}") for c in key])
    replaced = F.col("received_at").eqNullSafe(F.col("void_received_at"))
    for c in key[:3]:
        replaced &= F.col(c) == F.col(f"void_{c}")
    return rows.unionByName(corrections.where("NOT is_void").select(*CURRENT_COLUMNS)).join(voids, replaced, "left_anti")


QUARANTINE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("id_range", T.LongType())])


def read_quarantine(spark: SparkSession, path: str, ranges: list[int] | None = None) -> DataFrame:
    """Quarantined raw lines, optionally only those of some id ranges (a pruned read)."""
    table = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    if ranges is not None:
        table = table.where(F.col("id_range").isin(ranges))
    return table.select(*RAW_COLUMNS)


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write quarantined lines by id range; only the ranges present are replaced, at commit."""
    (
        lines.select(*RAW_COLUMNS)
        .withColumn("id_range", id_range())
        .repartition("id_range")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_range")
        .parquet(path)
    )


# Ids per quarantine partition, as a power of two. Ids rise with time, so a
# batch of new lines touches few ranges.
ID_RANGE_BITS = 22


def id_range(col="id"):
    return F.shiftright(F.col(col) if isinstance(col, str) else col, ID_RANGE_BITS)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run (never an input path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def month_filter(months: list[tuple[int, int]]):
    """Static partition filter for a list of (year, month)."""
    idx = sorted({y * 12 + m - 1 for y, m in months})
    return (F.col("year") * 12 + F.col("month") - 1).isin(idx) if idx else F.lit(False)


def _empty_month_table(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], CURRENT_SCHEMA).write.mode("overwrite").partitionBy("year", "month").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _stored_files(spark: SparkSession, path: str, schema: T.StructType) -> set[str]:
    return set(spark.read.schema(schema).parquet(path).inputFiles()) if path_exists(spark, path) else set()


def _replace_all(write: Callable[[DataFrame, str], None], rows: DataFrame, path: str, schema: T.StructType, by: tuple[str, ...]) -> None:
    """Write a partitioned table; earlier parts that the new rows lack become empty."""
    spark = rows.sparkSession
    before = _stored_files(spark, path, schema)
    write(rows, path)
    left = {unquote(file.rpartition("/")[0]) for file in before & _stored_files(spark, path, schema)}
    for part in sorted(left):
        spark.createDataFrame([], schema).drop(*by).write.mode("overwrite").parquet(part)


def _clear_corrections(spark: SparkSession, table_path: str) -> None:
    if path_exists(spark, corrections_path(table_path)):
        write_corrections(spark.createDataFrame([], CORRECTION_SCHEMA), corrections_path(table_path))


def ingest_transactions(feed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Deduplicate the feed to one latest line per id and store it.

    Datable current rows go to the month table (one wide exchange on ``id``).
    Ids whose latest line cannot be dated go, as raw lines, to the quarantine
    table; finding them needs only a narrow latest-arrival aggregate, so the
    feed is never copied whole a second time. What the folders held before is
    replaced, and a merge into it that was stopped half-way is given up.
    """
    spark = feed.sparkSession
    if path_exists(spark, f"{table_path}/_merge"):
        _note_ready(spark, table_path, [])
    _replace_all(write_month_table, current_transactions(feed), table_path, CURRENT_SCHEMA, ("year", "month"))
    _clear_corrections(spark, table_path)
    _replace_all(write_quarantine, quarantined_transactions(feed), quarantine_path, QUARANTINE_SCHEMA, ("id_range",))


def month_report(table: DataFrame) -> DataFrame:
    """Rows, revenue and first and last purchase of every stored month."""
    return table.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amt"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


READY_SCHEMA = "stage string, months array<struct<year: int, month: int>>, ranges array<bigint>"


def _note_ready(spark: SparkSession, table_path: str, rows: list[tuple]) -> None:
    """Note the merge or compaction whose staged copy is complete; with no rows, that none is open."""
    spark.createDataFrame(rows, READY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/_merge")


def _noted(spark: SparkSession, table_path: str) -> list[tuple]:
    if not path_exists(spark, f"{table_path}/_merge"):
        return []
    return [tuple(r) for r in spark.read.schema(READY_SCHEMA).parquet(f"{table_path}/_merge").collect()]


def _change_report(changed: DataFrame) -> DataFrame:
    same_month = F.col("old.year").eqNullSafe(F.col("year")) & F.col("old.month").eqNullSafe(F.col("month"))
    return changed.select(
        "id",
        F.col("old").isNull().alias("is_new"),
        F.col("old.ts").alias("old_ts"),
        F.col("ts").alias("new_ts"),
        F.col("old.amt").alias("old_amt"),
        F.col("amt").alias("new_amt"),
        (F.col("old").isNotNull() & ~same_month).alias("moved"),
    )


def _apply_merge(
    spark: SparkSession,
    stage: str,
    ranges: list[int],
    table_path: str,
    quarantine_path: str,
    after: Callable[[DataFrame, str], None] | None,
) -> DataFrame:
    """Add a staged merge to the tables and return its report; doing so twice gives the same tables."""
    changed = spark.read.parquet(f"{stage}/changed")
    added = changed.where(F.col("ts").isNotNull()).select(*CURRENT_COLUMNS, F.lit(False).alias("is_void"))
    voids = changed.where(F.col("old").isNotNull()).select("id", "old.received_at", "old.year", "old.month", F.lit(True).alias("is_void"))
    name = stage.rpartition("/")[2]
    write_corrections(added.unionByName(voids, allowMissingColumns=True), f"{corrections_path(table_path)}/merge={name}")
    staged_quarantine = read_quarantine(spark, f"{stage}/quarantine")
    write_quarantine(staged_quarantine, quarantine_path)
    kept_ranges = {r[0] for r in staged_quarantine.select(id_range().alias("r")).distinct().collect()}
    for rng in ranges:
        if rng not in kept_ranges and path_exists(spark, f"{quarantine_path}/id_range={rng}"):
            # Every quarantined id of this range was resolved: leave the range empty.
            spark.createDataFrame([], FEED_SCHEMA).write.mode("overwrite").parquet(
                f"{quarantine_path}/id_range={rng}"
            )
    changes = _change_report(changed)
    if after:
        after(changes, stage)
    _note_ready(spark, table_path, [])
    return changes.where(F.col("new_ts").isNotNull())


def _replace_months(spark: SparkSession, stage: str, months: list[tuple[int, int]], table_path: str) -> None:
    """Put staged months in place of the stored ones and their corrections; doing so twice gives the same table."""
    staged = read_month_table(spark, f"{stage}/months")
    write_month_table(staged, table_path)
    present = {(r["year"], r["month"]) for r in staged.select("year", "month").distinct().collect()}
    for year, month in months:
        if (year, month) not in present:
            spark.createDataFrame([], CURRENT_SCHEMA).drop("year", "month").write.mode("overwrite").parquet(
                f"{table_path}/year={year}/month={month}"
            )
    _clear_corrections(spark, table_path)
    _note_ready(spark, table_path, [])


def compact_months(spark: SparkSession, table_path: str) -> None:
    """Fold the corrections into the months that they belong to; the table's rows stay the same.

    A maintenance job for when many merges have slowed down reading. It rewrites only
    months with corrections, and nothing should read the table meanwhile. If it is
    stopped half-way, the next merge or compaction finishes it. While a stopped merge
    waits to be finished, it does nothing.
    """
    for stage, months, _ in _noted(spark, table_path):
        if not months:
            return
        _replace_months(spark, stage, months, table_path)
    if not path_exists(spark, corrections_path(table_path)):
        return
    corrections = spark.read.schema(CORRECTION_SCHEMA).parquet(corrections_path(table_path))
    months = [tuple(r) for r in corrections.select("year", "month").distinct().collect()]
    if months:
        stage = fresh_path(spark, "compaction")
        read_month_table(spark, table_path).where(month_filter(months)).write.partitionBy("year", "month").parquet(f"{stage}/months")
        _note_ready(spark, table_path, [(stage, months, [])])
        _replace_months(spark, stage, months, table_path)
        remove_own_folder(spark, stage)


def finish_merge(
    spark: SparkSession, table_path: str, quarantine_path: str, after: Callable[[DataFrame, str], None] | None = None
) -> None:
    """Complete a merge or compaction that was stopped after its staged copy was ready; otherwise do nothing."""
    for stage, months, ranges in _noted(spark, table_path):
        if months:
            _replace_months(spark, stage, months, table_path)
        else:
            _apply_merge(spark, stage, ranges, table_path, quarantine_path, after)


#: Intervals of ids, at most, in which a merge looks for stored versions.
LOOKUP_INTERVALS = 256


def _around(lines: DataFrame, low: int | None, high: int | None) -> Column:
    """A condition that holds for all ids of ``lines``, from ``low`` to ``high``, and lets Parquet skip row groups far from any."""
    if low is None:
        return F.lit(False)
    width = (high - low) // LOOKUP_INTERVALS + 1
    found = lines.groupBy(F.floor((F.col("id") - low) / width)).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    intervals: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in found.where("first is not null").collect()):
        if intervals and first - intervals[-1][1] <= width:
            intervals[-1][1] = last  # too near for a row group to lie between
        else:
            intervals.append([first, last])
    return reduce(Column.__or__, [F.col("id").between(first, last) for first, last in intervals])


def merge_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    after: Callable[[DataFrame, str], None] | None = None,
) -> DataFrame:
    """Upsert raw feed lines into the stored table by id; return the changed ids.

    For every id in ``lines`` the version with the latest ``received_at``
    among the stored row, the quarantined line and the new lines wins.
    New versions are written beside the months, so one very late line costs one
    small file; rows that change month move between partitions. Ids whose winning
    version cannot be dated go to quarantine. Repeated lines change nothing.

    The result has one row per id whose stored row changed and that is dated
    after the merge: ``is_new``, old and new ``ts`` and ``amt``, and whether
    it ``moved`` to another month.

    ``after`` gets the same report once the tables are replaced, with the ids that
    can't be dated any more, and a folder of this merge for notes of its own. It
    counts as part of the merge: if either is stopped, the next merge into the table
    does both again first. Use it for results that are derived from the table.
    """
    finish_merge(spark, table_path, quarantine_path, after)
    # Several steps read the new lines: find them once in their source.
    lines = lines.select(*RAW_COLUMNS).persist()
    try:
        return _merge(spark, lines, table_path, quarantine_path, after)
    finally:
        lines.unpersist()


def _merge(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    after: Callable[[DataFrame, str], None] | None,
) -> DataFrame:
    if not path_exists(spark, table_path):
        _empty_month_table(spark, table_path)
    if not path_exists(spark, quarantine_path):
        write_quarantine(spark.createDataFrame([], FEED_SCHEMA), quarantine_path)

    incoming = typed_with_raw(lines)
    touched = incoming.select("id").distinct()
    found = lines.groupBy(id_range().alias("r")).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("r is not null").collect()
    ranges = sorted(r["r"] for r in found)
    low, high = min((r["low"] for r in found), default=None), max((r["high"] for r in found), default=None)
    quarantined = read_quarantine(spark, quarantine_path, ranges)
    old = read_month_table(spark, table_path).where(_around(lines, low, high)).join(touched, "id", "left_semi")
    old_raw = typed_with_raw(quarantined.join(touched, "id", "left_semi"))
    # Stored rows carry no raw text; they are datable, so they never end up
    # in quarantine, where the raw text is needed.
    candidates = (
        old.withColumns({c: F.lit(None).cast(FEED_SCHEMA[c].dataType) for c in ("date", "amount")})
        .select(*CURRENT_COLUMNS, "date", "amount")
        .unionByName(old_raw.select(*CURRENT_COLUMNS, "date", "amount"))
        .unionByName(incoming.select(*CURRENT_COLUMNS, "date", "amount"))
    )
    # Lines of one id with the same arrival are copies, so another arrival is a change.
    before = old.select("id", F.struct("ts", "amt", "received_at", "year", "month").alias("old"))
    is_change = F.col("old").isNull() | ~F.col("old.received_at").eqNullSafe(F.col("received_at"))
    stage = fresh_path(spark, "merge-stage")
    latest_versions(candidates).join(before, "id", "left").where(is_change).write.parquet(f"{stage}/changed")

    now_quarantined = spark.read.parquet(f"{stage}/changed").where(F.col("ts").isNull()).select(*RAW_COLUMNS)
    still_quarantined = quarantined.join(touched, "id", "left_anti")
    write_quarantine(still_quarantined.unionByName(now_quarantined), f"{stage}/quarantine")
    _note_ready(spark, table_path, [(stage, [], ranges)])
    changes = _apply_merge(spark, stage, ranges, table_path, quarantine_path, after)
    # The change report stays, as the returned frame reads it.
    remove_own_folder(spark, f"{stage}/quarantine")
    return changes


def changed_months(changes: DataFrame) -> list[tuple[int, int]]:
    """Months holding an old or a new version of an id a merge changed (a short list)."""
    months = changes.select(F.year("old_ts").alias("y"), F.month("old_ts").alias("m")).unionByName(
        changes.select(F.year("new_ts").alias("y"), F.month("new_ts").alias("m"))
    )
    return sorted((r["y"], r["m"]) for r in months.where(F.col("y").isNotNull()).distinct().collect())
