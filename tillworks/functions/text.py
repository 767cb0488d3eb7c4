"""String helpers for whitespace, missing values, title case and email validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    regexp_replace,
    split,
    transform,
    when,
)

# Placeholders for missing values in exports. Matching is case-sensitive and does not trim.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

WHITESPACE = r"\p{IsWhite_Space}"
_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    # The lookbehind ensures each run of inner whitespace is tried once, keeping matching linear.
    return regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def normalize_null_tokens(text: Column) -> Column:
    """Replace empty strings and null tokens such as NA with null, leaving other values unchanged."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_missing(text: Column) -> Column:
    """Check whether a value is null, blank or a null token such as NA. Never returns null."""
    return text.isNull() | text.isin(*NULL_TOKENS) | text.rlike(rf"\A{WHITESPACE}++\z")


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters, so that `u-lock 2kg` becomes `U-Lock 2Kg`.

    `initcap` treats only spaces as word boundaries, so it is applied to each run separately.
    """
    runs = split(text, rf"(?<!{_CASED_LETTER})(?={_CASED_LETTER})")
    return array_join(transform(runs, initcap), "")


def is_valid_email(email: Column) -> Column:
    """Check for text before the first @ and a dot somewhere after it. Never returns null."""
    return email.isNotNull() & email.rlike(r"\A[^@]++@[^.]*+\.")
