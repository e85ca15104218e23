"""Strict string parsing: a value becomes null unless the entire string is valid for its type.

Spark's built-in casts are too lenient for identifiers. They trim whitespace and parse `2019` as a
date and `yes` as true, so each cast here is guarded by a full-string regex match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_COUNT_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def trim_space(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends. Spark's `trim` strips only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty."""
    return text.isNull() | (text == "")


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def to_count(text: Column) -> Column:
    """Parse a non-negative 64-bit integer from ASCII digits with no sign."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def to_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero-padding of the month and day is optional."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
