"""Text expressions: Unicode white space, integer and decimal text, date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming ids, cells and parsed HTML text:
# ASCII white space, the information separators 0x1C-0x1F and the Unicode space
# separators, line and paragraph separators.
WHITE_SPACE_CLASS = (
    r"[\s\u000B\u001C-\u001F\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# Whole-number text: optional sign, ASCII digits only ("1,234", "12.0" and "1e3" are not).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Decimal-number text: optional sign, digits, optional fraction ("TBD", "1e3" are not).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Date and time of ISO-8601 text; a time alone would be read as a time of today.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"

# Milliseconds since 1970 of the years 1 to 9999, the timestamps that can be written.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

# Naive date-time text of year-month-day hour:minute:second with one- or two-digit fields.
YMD_HMS_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (strip_ws(col) == "")


def int_text(col: Column) -> Column:
    """The bigint value of integer text, null for anything else (null, blank, '1,234')."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def fits_int(col: Column) -> Column:
    """True for integer text that an int column can hold."""
    return F.coalesce(col.rlike(INTEGER_TEXT) & col.try_cast("int").isNotNull(), F.lit(False))


def is_year_text(col: Column) -> Column:
    """True for integer text of up to four digits' value: a longer number is no year."""
    return F.coalesce(F.abs(int_text(col)) <= 9999, F.lit(False))


def millis_timestamp(col: Column) -> Column:
    """The timestamp of milliseconds since 1970, null outside the years 1 to 9999."""
    return F.when(col.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(col))


def is_int_text(col: Column) -> Column:
    return F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def decimal_text(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """The decimal value of plain decimal text, null for anything else."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast(f"decimal({precision},{scale})"))


def is_decimal_text(col: Column) -> Column:
    return F.coalesce(col.rlike(DECIMAL_TEXT), F.lit(False))


def ymd_hms_timestamp(col: Column) -> Column:
    """Read 'yyyy-M-d H:m:s' text as a UTC timestamp; null when missing or unreadable."""
    return F.when(col.rlike(YMD_HMS_TEXT), F.try_to_timestamp(col, F.lit("yyyy-M-d H:m:s")))


def iso_timestamp(col: Column) -> Column:
    """Read ISO-8601 text such as '2024-05-22T17:09:25Z'; null when unreadable."""
    return F.when(col.rlike(ISO_DATE_TIME), col.try_cast("timestamp"))


def leading_year(col: Column) -> Column:
    """The first four characters as an int year when they are four digits, else null."""
    head = F.substring(col, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
