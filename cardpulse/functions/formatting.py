"""Display formatting of report values: German separators, ``n/a`` for undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def german_number(value: Column, suffix: str = "") -> Column:
    """Two decimals with '.' between thousands and ',' before decimals, plus ``suffix``.

    The value is taken as a double and rounded from its exact binary value,
    ties to even: 1234.5 gives ``1.234,50``. NULL gives ``n/a``.
    """
    text = F.translate(F.format_number(value.cast("double"), 2), ",.", ".,")
    return F.coalesce(F.concat(text, F.lit(suffix)), F.lit(NOT_AVAILABLE))


def money_text(value: Column) -> Column:
    return german_number(value, " $")


def count_text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NOT_AVAILABLE))
