"""Structured Streaming jobs over the transaction feed.

Feed lines arrive as Parquet files in a landing folder. Each micro-batch is
merged into month-partitioned tables with ``foreachBatch``; every merge picks
the latest version per id, so replaying a batch after a failure, or receiving
batches in any order, leads to the same tables.
"""
