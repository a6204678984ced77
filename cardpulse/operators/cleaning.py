"""Cleaning of raw exports whose numeric columns carry units (``$14.57``).

Every column is profiled as text in a single pass over the table: the cells that
have a unit become ``(column, unit)`` rows, which are reduced to distinct pairs
in a distributed aggregation, and only then gathered per column. A column with
exactly one unit is converted to doubles; text that does not convert is kept
in ``<column>_unparsed``. Columns with several units are reported and left
unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.functions.units import cell_unit, strip_unit

VERDICTS = {0: "none", 1: "single"}


def as_text(table: DataFrame) -> DataFrame:
    """Every column cast to string; NULL stays NULL."""
    return table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])


# Column types whose text form can never carry a unit: numbers print as digits,
# at most with an exponent in the middle, and the others never match the unit pattern.
_UNITLESS_TYPES = (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType, T.BooleanType)


def profile_units(table: DataFrame) -> DataFrame:
    """``(column_name, units, n_units, verdict)`` for every column, in one pass.

    Units are case-sensitive and sorted by code point; ``verdict`` is
    ``none``, ``single`` or ``mixed``. Columns of unit-free types are reported
    without scanning their cells.
    """
    scanned = [f.name for f in table.schema.fields if not isinstance(f.dataType, _UNITLESS_TYPES)]
    text = as_text(table.select(*scanned)) if scanned else table.limit(0).select(F.lit("").alias("_none"))
    # most cells have no unit and never become a row
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), cell_unit(F.col(c)).alias("unit")) for c in text.columns])
    units = text.select(F.inline(F.filter(cells, lambda cell: cell["unit"].isNotNull()))).distinct()
    per_column = units.groupBy("column_name").agg(F.array_sort(F.collect_list("unit")).alias("_units"))
    names = table.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(table.columns)], "column_name string, _pos int"
    )
    out = names.join(per_column, "column_name", "left").withColumn(
        "_units", F.coalesce(F.col("_units"), F.array().cast("array<string>"))
    )
    n = F.size("_units")
    return out.orderBy("_pos").select(
        "column_name",
        F.array_join("_units", ",").alias("units"),
        n.cast("int").alias("n_units"),
        F.when(n == 0, "none").when(n == 1, "single").otherwise("mixed").alias("verdict"),
    )


def strip_units(table: DataFrame, columns: list[str], key: str | None = None) -> DataFrame:
    """Convert ``columns`` to doubles; unconverted text goes to ``<column>_unparsed``."""
    converted = {c: strip_unit(F.col(c).cast("string")) for c in columns}
    unparsed = {
        f"{c}_unparsed": F.when(
            F.col(c).isNotNull() & strip_unit(F.col(c).cast("string")).isNull(), F.col(c).cast("string")
        )
        for c in columns
    }
    out = table.withColumns(unparsed).withColumns(converted)
    if key is None:
        return out
    return out.select(key, *columns, *unparsed)


@dataclass
class CleanedTable:
    name: str
    profile: DataFrame
    converted: list[str]
    path: str


def clean_table(spark: SparkSession, name: str, table: DataFrame, out_path: str) -> CleanedTable:
    """Profile ``table``, convert its single-unit columns and write the cleaned copy.

    The verdicts (one small row per column) are the only data brought to the
    driver; they decide which columns the write converts.
    """
    profile = profile_units(table).cache()
    verdicts = profile.select("column_name", "verdict").collect()
    converted = [r["column_name"] for r in verdicts if r["verdict"] == "single"]
    # Unconverted columns keep their values and types; converted ones become doubles.
    cleaned = strip_units(table, converted)
    cleaned.write.mode("overwrite").parquet(out_path)
    return CleanedTable(name, profile, converted, out_path)


def cleaning_report(spark: SparkSession, results: list[CleanedTable]) -> DataFrame:
    """One row per (table, column): units, verdict, whether converted, and cells nulled."""
    frames = []
    for res in results:
        written = spark.read.parquet(res.path)
        counts = written.agg(
            *[F.count(F.col(f"{c}_unparsed")).alias(c) for c in res.converted] or [F.lit(0).alias("_none")]
        )
        nulled = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulled")) for c in res.converted])
                if res.converted
                else F.array().cast("array<struct<column_name:string,nulled:bigint>>")
            ).alias("x")
        ).select("x.*")
        frame = (
            res.profile.join(nulled, "column_name", "left")
            .select(
                F.lit(res.name).alias("table_name"),
                "column_name",
                "units",
                "verdict",
                (F.col("verdict") == "single").alias("converted"),
                F.coalesce(F.col("nulled"), F.lit(0)).cast("bigint").alias("nulled"),
            )
        )
        frames.append(frame)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_header_csv(table: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, quoting fields that hold commas or quotes; NULL as empty."""
    (
        table.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Read a header CSV with inferred types and write it as compressed Parquet."""
    table = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_path)
    )
    table.write.mode("overwrite").option("compression", "snappy").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def column_report(name: str, table: DataFrame) -> DataFrame:
    """``(table_name, column_name, position, inferred_type, rows, nulls)`` of a table."""
    agg = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(table.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(table.schema[c].dataType.simpleString()).alias("inferred_type"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, c in enumerate(table.columns)
        ]
    )
    return agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows)).select(
        "table_name", "column_name", "position", "inferred_type", "rows", "nulls"
    )
