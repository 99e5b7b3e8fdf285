"""Strict text-to-value parsing.

Each parser returns null for null or blank text and for text that does not
match its format, so the caller can tell a missing value (blank) from a bad one
(non-blank text that parsed to null) without raising inside the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Operating day: two-digit day, three-letter month (any case), two-digit year.
OPD_DATE_TEXT = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"
# A whole number as a data-frame export writes it: 164 or 164.0.
WHOLE_NUMBER_TEXT = r"^\s*-?[0-9]+(\.0*)?\s*\z"


def is_blank(text: Column) -> Column:
    """True for the empty string only; null stays null."""
    return text == F.lit("")


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Optional minus and digits; anything else (or overflow) is null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as a double; anything else is null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_opd_date(text: Column) -> Column:
    """Operating day such as 18-SEP-20; years are 2000-2099."""
    return F.when(text.rlike(OPD_DATE_TEXT), F.try_to_date(text, "dd-MMM-yy"))


def parse_whole_number(text: Column, type_name: str = "bigint") -> Column:
    """A whole number written 164 or 164.0; blank, 'nan' or fractions are null."""
    digits = F.regexp_extract(text, r"^\s*(-?[0-9]+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER_TEXT), digits.try_cast(type_name))
