"""Column expressions for parsing the fields of delimited records.

A field that starts with a double quote extends to its closing quote and may contain separators,
line breaks and doubled quotes. Backslashes are not escape characters, and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings in input files that are parsed as null.
MISSING_VALUES = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_OPEN_QUOTE = f'"{_QUOTED_CONTENT}'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|-?inf)\z"


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    field_pattern = f'[{separator}]((?:{_OPEN_QUOTE}")?[^{separator}]*+)'
    return F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(field_pattern), 1
    )


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    complete_field_pattern = f'(?:{_OPEN_QUOTE}"|(?!"))[^{separator}]*+[{separator}]'
    return line.contains('"') & line.rlike(
        rf"\A(?:{complete_field_pattern})*+{_OPEN_QUOTE}\z"
    )


def has_closing_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field contains the closing quote."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"')


def closing_quote_ends_field(line: Column, separator: str) -> Column:
    """Check whether the closing quote also ends the field. If not, the quoting is malformed."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"(?:[{separator}]|\r?\z)')


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_field(field: Column) -> Column:
    """Return the unquoted field value, or null if it is in `MISSING_VALUES`."""
    text = unquote(field)
    return F.when(~text.isin(*MISSING_VALUES), text)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a number as `sql_type`, returning null if it is invalid.

    This is stricter than a cast, which trims whitespace and accepts type suffixes.
    """
    pattern = _DECIMAL if sql_type == "double" else _INTEGER
    return F.when(text.rlike(pattern), text.try_cast(sql_type))
