"""Landing folders: feed lines as arrival-ordered Parquet files.

``stage_feed`` cuts a feed into chunks by ``received_at`` and writes them one
after the other, so a file stream reading the folder sees them in arrival
order. It serves backfills (replaying history through the live pipeline) and
restarts of the stream on a known prefix of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.schema import FEED_SCHEMA


def arrival_bounds(feed: DataFrame, chunks: int) -> list:
    """``chunks - 1`` approximate ``received_at`` quantiles (a handful of values)."""
    if chunks <= 1:
        return []
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    probs = [i / chunks for i in range(1, chunks)]
    row = feed.agg(F.percentile_approx(micros, probs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def stage_feed(feed: DataFrame, landing_dir: str, chunks: int = 4, first: int = 0, last: int | None = None) -> int:
    """Write chunks ``first..last-1`` of the feed as separate files in arrival order.

    Returns the number of chunks the feed was cut into.
    """
    bounds = arrival_bounds(feed, chunks)
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    edges = [None, *bounds, None]
    total = len(edges) - 1
    for i in range(first, total if last is None else min(last, total)):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= F.lit(lo))
        if hi is not None:
            cond = cond & (micros < F.lit(hi))
        (
            feed.where(cond)
            .select(*[f.name for f in FEED_SCHEMA.fields])
            .write.mode("append")
            .parquet(landing_dir)
        )
    return total


#: Parquet bytes that one micro-batch takes at most. Every batch pays for a merge, however few lines it has.
BATCH_BYTES = 16 << 30


def read_landing_stream(spark, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landing folder as a stream with the feed's declared schema.

    A batch takes all files that wait, up to ``batch_bytes``. So the number of merges
    depends on how much has landed, not on the number of files it was written to.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )
