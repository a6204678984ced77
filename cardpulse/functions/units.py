"""Unit detection and stripping for unit-bearing text cells such as ``$14.57``.

Patterns apply to the cell with outer white space removed. Units are runs of
``$``, ``€``, ASCII letters or ``%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.parsing import strip_space

# Date- and time-like cells (full match of any one) carry no unit and are never
# converted: dates with dots or dashes, times of day, and a month with its year.
DATE_LIKE = [
    r"\d{1,2}\.\d{1,2}\.\d{2,4}",
    r"\d{4}-\d{1,2}-\d{1,2}",
    r"\d{1,2}:\d{2}(:\d{2})?",
    r"\d{1,2}/\d{4}",
]
UNIT = r"[$€a-zA-Z%]+"
# A number with an optional unit before or after it: group 1 or group 2.
UNIT_CELL = rf"^[-+]?\s*({UNIT})?\s*[\d.,]+\s*({UNIT})?$"
LEADING_UNIT = rf"^\s*([-+]?){UNIT}\s*"
TRAILING_UNIT = rf"\s*{UNIT}\s*$"
PLAIN_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"


def is_date_like(cell: Column) -> Column:
    pattern = "^(" + "|".join(f"(?:{p})" for p in DATE_LIKE) + ")$"
    return strip_space(cell).rlike(pattern)


def cell_unit(cell: Column) -> Column:
    """The unit of a cell, or NULL: NULL cells, date-like cells and cells without a digit have none."""
    text = strip_space(cell)
    before = F.regexp_extract(text, UNIT_CELL, 1)
    unit = F.when(before != "", before).otherwise(F.regexp_extract(text, UNIT_CELL, 2))
    # this test alone settles most cells; date-like ones hold no character of a unit
    return F.when(text.rlike(UNIT_CELL) & text.rlike(r"\d"), F.nullif(unit, F.lit("")))


def strip_unit(cell: Column) -> Column:
    """Number of a unit-bearing cell as a double; NULL when unparsable or date-like.

    A leading unit (keeping a leading minus sign) and a trailing unit are
    removed with their spaces, a leading ``+`` is dropped and ``,`` is read as
    ``.``: ``-$77.00`` gives -77.0, ``12,5 €`` gives 12.5.
    """
    text = strip_space(cell)
    no_lead = F.regexp_replace(text, LEADING_UNIT, "$1")
    no_trail = F.regexp_replace(no_lead, TRAILING_UNIT, "")
    unsigned = F.regexp_replace(no_trail, r"^\+", "")
    number = F.translate(unsigned, ",", ".")
    return F.when(
        ~is_date_like(cell) & number.rlike(PLAIN_NUMBER), number.try_cast("double")
    )
