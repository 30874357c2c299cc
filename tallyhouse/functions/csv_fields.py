"""Expressions for splitting a line of text into RFC 4180 fields.

Spark's ``from_csv`` silently repairs malformed quoting, so a line truncated inside a quoted field
would be accepted as a short record. These expressions distinguish the two cases.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import REAL_PATTERN
from tallyhouse.functions.text import matches

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Missing-value markers commonly written by analytics tools.
NULL_TOKENS = ("NA", "N/A", "NaN", "null", "NULL")

# Possessive quantifiers never backtrack, so matching is linear in the field length.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def _field_pattern(sep_pattern: str) -> str:
    return f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{sep_pattern}]*+)'


def multiline_quote_flags(line: Column, separator: str) -> dict[str, Column]:
    """Flag whether a physical line could open, continue or close a multiline record.

    ``opens``: the line is well-formed up to an unterminated quoted field.
    ``continues``: parsed from inside a quoted field, the line also ends inside one.
    ``closes``: parsed from inside a quoted field, the line completes a well-formed record.
    """
    sep_pattern = re.escape(separator)
    unclosed_pattern = (
        f'(?:{_field_pattern(sep_pattern)}{sep_pattern})*+"{_QUOTED_CONTENT_PATTERN}'
    )
    tail_pattern = f"(?:{sep_pattern}{_field_pattern(sep_pattern)})*+"
    has_quote = line.contains('"')
    return {
        "opens": has_quote & matches(line, unclosed_pattern),
        "continues": ~has_quote
        | matches(
            line, f'{_QUOTED_CONTENT_PATTERN}(?:"{sep_pattern}{unclosed_pattern})?'
        ),
        "closes": has_quote
        & matches(line, f'{_QUOTED_CONTENT_PATTERN}"{tail_pattern}\r?'),
    }


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, keeping quotes. Return null for malformed quoting."""
    sep_pattern = re.escape(separator)
    field_pattern = _field_pattern(sep_pattern)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field_pattern}){sep_pattern}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern, -1)).when(
        matches(line, f"{field_pattern}(?:{sep_pattern}{field_pattern})*+"), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote(text: Column) -> Column:
    """Quote and escape a string as a CSV field. Null becomes an empty quoted field."""
    return F.format_string(
        '"%s"', F.replace(F.coalesce(text, F.lit("")), F.lit('"'), F.lit('""'))
    )


def field_value(field: Column, missing_words: Sequence[str] = ()) -> Column:
    """Unquote a field. Return null if it is empty or in ``missing_words``, quoted or not."""
    null_tokens = [
        variant for token in ("", *missing_words) for variant in (token, f'"{token}"')
    ]
    return F.when(~field.isin(null_tokens), unquote(field))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte-order mark, if any, from a file's first line."""
    return F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def infer_type(value: Column) -> Column:
    """Aggregate strings to infer their narrowest type: ``bigint``, ``double`` or ``string``."""
    return (
        F.when(F.bool_and(matches(value, "-?[0-9]{1,18}")), "bigint")
        .when(F.bool_and(matches(value, REAL_PATTERN)), "double")
        .otherwise("string")
    )
