"""cardpulse: Spark-native analytics over payment-card transaction feeds.

The package turns raw card-network exports (a transaction feed, a card-holder
export, a card export and a category-code lookup) into typed, deduplicated,
month-partitioned tables, and computes merchant, industry and buyer-persona
analytics over analysis periods. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's built-in expressions, so
Catalyst can prune columns, push filters into the Parquet scan and pick the
physical strategy.

Layout:

* ``sources``   -- declared-schema readers and writers for the raw exports.
* ``functions`` -- column expressions (parsing, truncation, formatting, classes).
* ``operators`` -- table-level jobs (ingest, slices, sales, market, persona, ...).
* ``plans``     -- composite reports and the ``(spark, data_dir)`` job entry points.
* ``streaming`` -- Structured Streaming ingest and live aggregates.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
