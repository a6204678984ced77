"""Parsing of the feed's text columns and numeric helpers.

Everything here is a built-in Spark expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.schema import MONEY, MONEY_SUM

# Characters removed by ``strip_space``: ASCII white space.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Accepted purchase-time layouts, all with zero-padded fields:
# 'yyyy-MM-dd HH:mm', 'yyyy-MM-dd HH:mm:ss' and 'MM/dd/yyyy HH:mm'.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:[0-5]\d)?$"
_US_TIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

# The common money form ``$14.57`` / ``$-77.00``, parsed without the general rules.
_PLAIN_DOLLARS = r"^\$-?\d+(\.\d{1,2})?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.trim(col, F.lit(_WHITE_SPACE))


def _int_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def purchase_time(raw: Column) -> Column:
    """Parse a feed ``date`` into TIMESTAMP_NTZ, or NULL when it fits no layout.

    One regular expression checks the layout; the fields are then read at
    fixed positions. Impossible calendar values (February 30th, hour 24) give
    NULL instead of failing the job. The result does not depend on the
    session time zone.
    """
    text = strip_space(raw)
    iso = F.try_make_timestamp_ntz(
        _int_at(text, 1, 4),
        _int_at(text, 6, 2),
        _int_at(text, 9, 2),
        _int_at(text, 12, 2),
        _int_at(text, 15, 2),
        # Read seconds only when present: casting an empty field is slow.
        F.when(F.length(text) > 16, _int_at(text, 18, 2)).otherwise(F.lit(0)),
    )
    us = F.try_make_timestamp_ntz(
        _int_at(text, 7, 4),
        _int_at(text, 1, 2),
        _int_at(text, 4, 2),
        _int_at(text, 12, 2),
        _int_at(text, 15, 2),
        F.lit(0),
    )
    return F.when(text.rlike(_ISO_TIME), iso).when(text.rlike(_US_TIME), us)


def parse_amount(raw: Column) -> Column:
    """Parse signed money text such as ``$14.57``, ``-$77.00``, ``$-77.00``, ``12.00 USD``.

    A leading sign and one ``$`` may come in either order and the sign is kept;
    a trailing run of letters and spaces (a currency code) is dropped; ``,`` is
    read as ``.``. The rest must be a number with at most two decimals,
    otherwise the result is NULL (so ``$1,234.56`` stays unparsed). The common
    ``$14.57`` form takes a one-regex path.
    """
    text = strip_space(raw)
    plain = F.substring(text, F.lit(2), F.length(text)).try_cast(MONEY)
    body = F.regexp_replace(text, r"[\p{L}\s]+$", "")
    negative = body.rlike(r"^(-\$?|\$-)")
    digits = F.translate(F.regexp_replace(body, r"^([-+]\$?|\$[-+]?)", ""), ",", ".")
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)
    general = F.when(digits.rlike(r"^\d+(\.\d{1,2})?$"), signed.try_cast(MONEY))
    return F.when(text.rlike(_PLAIN_DOLLARS), plain).otherwise(general)


def money_sum(col: Column | str) -> Column:
    """Net sum of a money column: NULL amounts ignored, 0 when none is present."""
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY_SUM))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double.

    The numerator is scaled before the cast so an exact decimal stays exact up
    to the single division.
    """
    return F.try_divide((numerator * F.lit(100)).cast("double"), denominator.cast("double"))


def trunc2(col: Column) -> Column:
    """Truncate a double toward zero to two decimals, in floating point.

    ``0.29`` is held as 0.28999..., so it becomes 0.28, as in the dashboard.
    """
    return (col.cast("double") * F.lit(100.0)).cast("long") / F.lit(100.0)


def year_month(ts: Column) -> Column:
    """The ``yyyy-MM`` key of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return year * F.lit(12) + month - F.lit(1)
