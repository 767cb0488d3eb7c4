"""Strict parsers from strings to typed values. Invalid input returns null and never raises.

Spark's casts accept formats that exports do not allow (exponents, a `T` in a timestamp, time
zones), so input is matched against a regex first. No parser depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    reverse,
    split,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from tillworks.functions.text import WHITESPACE
from tillworks.model import DAY, ID, TIME

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_YEAR = r"(?!0000)[0-9]{4}"
_PART = r"[0-9]{1,2}"
_YEAR_FIRST = rf"{_YEAR}-{_PART}-{_PART}"
_DAY_FIRST = rf"{_PART}-{_PART}-{_YEAR}"


def parse_integer(text: Column, kind: IntegralType = ID) -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value overflows `kind`."""
    # Fast path: most values are already in Spark's canonical format and can skip the regex.
    number = text.try_cast(kind)
    is_canonical = text.between("0", ":") & (number.cast("string") == text)
    return when(is_canonical, number).otherwise(
        _extract_full_match(text, _INTEGER).try_cast(kind)
    )


def parse_decimal(text: Column, kind: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if the result overflows `kind`."""
    return _extract_full_match(text, _DECIMAL).try_cast(kind)


def parse_date(text: Column) -> Column:
    """Parse a valid date such as `2024-03-05` or `2024-3-5`."""
    return _extract_full_match(text, _YEAR_FIRST).try_cast(DAY)


def parse_standard_timestamp(text: Column) -> Column:
    """An existing time written like `2024-03-05 14:07:09`, leading zeros optional."""
    return _extract_full_match(
        text, rf"{_YEAR_FIRST} {_PART}:{_PART}:{_PART}"
    ).try_cast(TIME)


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a valid day-first date such as `05-03-2024` as midnight. Leading zeros are optional."""
    parts = split(_extract_full_match(text, _DAY_FIRST), "-")
    return array_join(reverse(parts), "-").try_cast(TIME)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in either of the two export formats."""
    return coalesce(parse_standard_timestamp(text), parse_day_first_timestamp(text))


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed `text` if it fully matches `pattern`, else null."""
    return get(
        regexp_extract_all(text, lit(rf"\A{WHITESPACE}*+({pattern}){WHITESPACE}*+\z")),
        0,
    )
