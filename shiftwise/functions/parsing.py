"""Parsing and checking of raw timesheet cells, all as column expressions.

Uploads arrive as strings. These expressions never raise under ANSI mode:
anything that does not parse becomes null, and the validation rules name it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as Python's str.strip() understands it: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, and Unicode spaces.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# Accepted cell formats: H:MM or HH:MM on a 24-hour clock; Y-M-D with a
# four-digit year; M/D/YY with a two-digit year.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
YMD_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
NUMBER_BODY = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

# Two-digit years below this pivot are 20YY, the rest 19YY.
CENTURY_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Removes white space at both ends (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or a cell that is empty after stripping white space."""
    x = _col(c)
    return x.isNull() | x.rlike(rf"^{_WS}*$")


def normalize_position(c: Column | str) -> Column:
    return F.lower(strip(c))


def parse_date(c: Column | str) -> Column:
    """A real date written as Y-M-D (4-digit year) or M/D/YY, else null.

    The cell is matched as it is, so surrounding blanks make it invalid.
    The strict parser rejects impossible dates. It reads two-digit years as
    20YY, so years from the pivot on move back a century (19YY); the leap
    years of both centuries coincide, so no date becomes impossible.
    """
    x = _col(c)
    ymd = F.when(x.rlike(YMD_PATTERN) & ~x.startswith("0000"), x.try_cast("date"))
    yy = F.substring_index(x, "/", -1).cast("int")
    back = F.when(yy >= CENTURY_PIVOT, F.lit(-1200)).otherwise(F.lit(0))
    mdy = F.when(x.rlike(MDY_PATTERN), F.add_months(F.try_to_date(x, "M/d/yy"), back))
    return F.when(x.rlike(YMD_PATTERN), ymd).otherwise(mdy)


def parse_time(c: Column | str) -> Column:
    """Minutes since midnight of an H:MM or HH:MM cell, else null."""
    x = _col(c)
    return F.when(x.rlike(TIME_PATTERN),
                  (F.substring_index(x, ":", 1).cast("int") * 60
                   + F.substring_index(x, ":", -1).cast("int")).cast("int"))


def _number_text(c: Column | str) -> Column:
    """The number inside a cell with optional surrounding white space,
    '' when the cell is not a number."""
    return F.regexp_extract(_col(c), rf"^{_WS}*({NUMBER_BODY}){_WS}*$", 1)


def parse_lunch(c: Column | str, default: int = 30) -> Column:
    """Lunch minutes: the default when blank, else the number truncated
    toward zero (30.5 gives 30); null when the cell is not a number."""
    text = _number_text(c)
    number = F.when(text != "", text.try_cast("double"))
    truncated = F.when(F.abs(number) < F.lit(2.0e9),
                       F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).cast("int"))
    whole = _col(c).rlike(r"^[0-9]{1,9}\z")  # most cells, and much cheaper to read than other numbers
    return F.when(whole, _col(c).try_cast("int")).when(is_blank(c), F.lit(default)).otherwise(truncated)


def parse_decimal(c: Column | str, type_name: str) -> Column:
    """A number cell (surrounding white space allowed) cast to a decimal
    type, else null."""
    text = _number_text(c)
    return F.when(text != "", text.try_cast(type_name))
