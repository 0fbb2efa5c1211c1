"""Parsers for the export's Brazilian-format text values.

Each parser returns a pair ``(value, invalid)``: ``value`` is the typed result
(null for blank input) and ``invalid`` is true when the input was not blank but
did not parse.  Both are plain Column expressions, so a whole table is checked
in one projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.functions.text import blank_to_null

AMOUNT_TYPE = "decimal(10,2)"

# A plain decimal number once thousands dots are dropped and the comma became a point.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Day and month of one or two digits, four-digit year.
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DIGITS = r"^[0-9]+\z"


def br_decimal(c: str | Column, dtype: str = AMOUNT_TYPE) -> tuple[Column, Column]:
    """``'1.234,56'`` -> 1234.56.  Dots are thousands separators and are dropped,
    the comma is the decimal point; the value is rounded half away from zero to
    the scale of ``dtype`` and must fit its precision (8 integer digits for the
    default), else it is invalid.  ``'12.50'`` therefore reads as 1250.00."""
    text = blank_to_null(c)
    number = F.translate(text, ",.", ".")
    value = F.when(number.rlike(_NUMBER), number.try_cast(dtype))
    return value, text.isNotNull() & value.isNull()


def br_date(c: str | Column) -> tuple[Column, Column]:
    """``'d/M/yyyy'`` -> date.  Day and month take one or two digits, the year
    four; impossible calendar dates, two-digit years, ISO order and values with
    a time are invalid."""
    text = blank_to_null(c)
    well_formed = text.rlike(_DMY) & ~text.endswith("/0000")
    value = F.when(well_formed, F.try_to_date(text, "d/M/yyyy"))
    return value, text.isNotNull() & value.isNull()


def unsigned_int(c: str | Column) -> tuple[Column, Column]:
    """Non-negative integer written in digits (``'007'`` -> 7), up to 2147483647."""
    text = blank_to_null(c)
    value = F.when(text.rlike(_DIGITS), text.try_cast("int"))
    return value, text.isNotNull() & value.isNull()


PARSERS = {"amount": br_decimal, "date": br_date, "sequence": unsigned_int}
