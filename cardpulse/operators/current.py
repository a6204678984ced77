"""From raw feed lines to one typed, current row per transaction id.

The feed repeats lines, re-delivers ids with corrected amounts and delivers
some lines months late. The current version of an id is its line with the
latest ``received_at``; lines equal in ``(id, received_at)`` are copies.

Deduplication is one hash exchange on ``id`` followed by a sort within each
partition. Ids are close to unique, so the exchange is free of skew whatever
merchant or client dominates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.functions.parsing import parse_amount, purchase_time, year_month
from cardpulse.schema import CURRENT_COLUMNS

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def with_calendar(feed: DataFrame) -> DataFrame:
    """Purchase time and calendar parts of every distinct feed line.

    One row per distinct ``(id, received_at)``: ``ts`` (NULL when the text fits
    no accepted layout), ``year``, ``month`` and the ``yyyy-MM`` key.
    """
    # copies agree in every column, so the whole row can be the key of a hash aggregate
    lines = feed.select("id", "received_at", purchase_time(F.col("date")).alias("ts")).distinct()
    ts = F.col("ts")
    return lines.select(
        "id",
        "received_at",
        ts,
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        year_month(ts).alias("year_month"),
    )


def typed_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with ``ts``, ``amt``, ``amount_unparsed``, ``year`` and ``month``.

    Columns follow the current-table layout, so later steps can union or merge
    typed lines with stored rows directly.
    """
    parsed = feed.withColumns({"ts": purchase_time(F.col("date")), "amt": parse_amount(F.col("amount"))})
    typed = parsed.withColumns(
        {
            "amount_unparsed": F.when(F.col("amt").isNull(), F.col("amount")),
            "year": F.year("ts"),
            "month": F.month("ts"),
        }
    )
    return typed.select(*CURRENT_COLUMNS)


def latest_versions(lines: DataFrame) -> DataFrame:
    """Keep each id's line with the latest ``received_at`` (copies count once).

    An aggregate on ``id`` whose partial step runs before the shuffle, so even
    a group of copies holding a large share of the feed is collapsed inside
    each map task and never reaches one reducer whole. Works on raw or typed
    lines; the output keeps the input's columns, and callers should project
    to the columns they need first (the struct is opaque to column pruning).

    Columns of fixed width are aggregated one by one, which Spark does in a hash
    table; with text among them it has to sort the lines by id.
    """
    others = [c for c in lines.columns if c != "id"]
    if all(isinstance(lines.schema[c].dataType, _FIXED_WIDTH) for c in others):
        return lines.groupBy("id").agg(*[F.max_by(c, "received_at").alias(c) for c in others]).select(*lines.columns)
    # The arrival is the order of the versions anyway: inside them it would be sorted and shuffled twice.
    others.remove("received_at")
    latest = lines.groupBy("id").agg(F.max_by(F.struct(*others), "received_at").alias("_v"), F.max("received_at").alias("received_at"))
    return latest.select("id", "received_at", *[F.col(f"_v.{c}").alias(c) for c in others]).select(*lines.columns)


def latest_typed_rows(feed: DataFrame) -> DataFrame:
    """Latest version of every id, typed, datable or not."""
    return latest_versions(typed_lines(feed))


def current_transactions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current rows C: latest version per id with a parsable purchase time.

    ``columns`` limits the output (and what is read and shuffled); the
    latest version of an id does not depend on the other columns.
    """
    keep = list(columns) if columns else list(CURRENT_COLUMNS)
    # the calendar parts follow from the time, so they need not be shuffled
    calendar = {"year": F.year("ts"), "month": F.month("ts")}
    needed = [c for c in dict.fromkeys(["id", "received_at", "ts", *keep]) if c not in calendar]
    latest = latest_versions(typed_lines(feed).select(*needed))
    return latest.where(F.col("ts").isNotNull()).withColumns(calendar).select(*keep)


def quarantined_transactions(feed: DataFrame) -> DataFrame:
    """Ids whose latest version cannot be dated, as their raw feed line.

    Only undatable lines travel whole; the latest arrival per id is the same
    narrow aggregate as in ``current_rows_where``.
    """
    latest_arrival = feed.groupBy("id").agg(F.max("received_at").alias("_latest"))
    # Copies collapse map-side before any exchange.
    undatable = feed.where(purchase_time(F.col("date")).isNull()).distinct()
    joined = undatable.join(latest_arrival, "id").where(F.col("received_at") == F.col("_latest"))
    return joined.select(*feed.columns)


def current_rows_where(feed: DataFrame, condition, prefilter=None, columns: list[str] | None = None) -> DataFrame:
    """Current rows satisfying ``condition`` on typed columns, without deduplicating everything.

    A line is current when its ``received_at`` is the latest of its id. The
    latest arrival per id needs only ``(id, received_at)``, a narrow
    aggregate with a map-side partial step; only lines that satisfy the
    condition travel whole to the join with it. For a three-month period over
    ten years of history this shrinks the wide shuffle to the period's lines,
    and Spark may add a runtime Bloom filter on ``id`` from the small side.
    ``prefilter``, a cheap test on the raw columns that never rejects a line
    meeting ``condition``, spares the parse of all other lines. ``columns``
    (which must include ``id``) limits the output, so the scan reads only
    what the caller needs.
    """
    raw = feed if prefilter is None else feed.where(prefilter)
    # All versions of an id share the id, and ids rise with time: outside the range of
    # the ids that may match, neither side has anything to read.
    may_match = typed_lines(feed).where(condition) if prefilter is None else raw
    bounds = may_match.agg(F.min("id").alias("low"), F.max("id").alias("high"))
    in_range = F.col("id").between(bounds.select("low").scalar(), bounds.select("high").scalar())
    latest_arrival = feed.where(in_range).groupBy("id").agg(F.max("received_at").alias("_latest"))
    keep = list(columns or CURRENT_COLUMNS)
    # Copies of a line are identical in every column: a hash distinct, with
    # its map-side partial step, keeps one before anything is joined.
    candidates = typed_lines(raw.where(in_range)).where(condition).select(*dict.fromkeys([*keep, "received_at"])).distinct()
    joined = candidates.join(latest_arrival, "id").where(F.col("received_at") == F.col("_latest"))
    return joined.select(*keep)
