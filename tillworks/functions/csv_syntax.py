"""Column expressions for CSV parsing and file-level validation.

Fields are separated by commas and records by LF or CRLF. A field that starts with a quote may
contain commas and line breaks up to the next quote that is not doubled. Quotes anywhere else are
literal, as are backslashes. All patterns use possessive quantifiers, which keeps matching linear
and avoids stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    call_function,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

STATUS_OK = "ok"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_PLAIN_FIELD = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'


def split_records(content: Column) -> Column:
    """Split a file's content into records, skipping empty lines."""
    return regexp_extract_all(content, lit(rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return when(~record.contains('"'), split(record, ",")).otherwise(
        regexp_extract_all(concat(lit(","), record), lit(rf",((?:{_QUOTED})?+[^,]*+)"))
    )


def unquoted(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    value = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def parse_values(record: Column) -> Column:
    return transform(split_fields(record), unquoted)


def has_more_fields(record: Column, max_fields: Column) -> Column:
    has_enough_commas = (
        call_function("substring_index", record, lit(","), max_fields) != record
    )
    return has_enough_commas & (array_size(split_fields(record)) > max_fields)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether `text`, which must start at a record boundary, ends inside a quoted field."""
    closed_fields = rf'(?:(?:{_QUOTED}|(?!"))[^,\n]*+[,\n])*+'
    return text.contains('"') & text.rlike(rf'\A{closed_fields}"{_QUOTED_CONTENT}\z')


def is_plain_line(line: Column) -> Column:
    """Check whether a line is a complete multi-field record that all CSV parsers read identically."""
    matches_pattern = line.rlike(rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})++\r?\z")
    return when(line.contains('"') | line.contains("\r"), matches_pattern).otherwise(
        line.contains(",")
    )


def verdict(
    header: Column, expected: Column, has_unclosed_quote: Column, overlong_count: Column
) -> Column:
    """Return a file's first validation error, or `STATUS_OK`.

    `overlong_count` is the number of records with too many fields.
    """
    return (
        when(header.isNull(), "empty")
        .when(has_unclosed_quote, "unclosed_quote")
        .when(array_size(array_except(expected, header)) > 0, "missing_column")
        .when(array_size(header) > array_size(expected), "unexpected_column")
        .when(overlong_count > 0, "too_many_fields")
        .otherwise(STATUS_OK)
    )
