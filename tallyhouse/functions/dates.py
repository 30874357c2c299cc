"""Strict date parsing and date formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import matches

DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d/M/yy", "yyyy-MM-dd")

# Regex for each date format field. Years are limited to 1678-2261, the full years that fit in
# a nanosecond timestamp. This also rejects sentinel dates such as 31/12/9999.
_FIELD_PATTERNS = {
    "d": r"\d\d?",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "yy": r"\d\d",
    "yyyy": r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])",
}


def _format_to_regex(date_format: str) -> str:
    return re.sub(
        "d+|M+|y+", lambda match: _FIELD_PATTERNS[match[0]], re.escape(date_format)
    )


def parse_day_first(text: Column, formats: Sequence[str] = DAY_FIRST_FORMATS) -> Column:
    """Parse ``text`` as a date in one of the numeric ``formats``, or return null.

    Two-digit years map to 2000-2099. Surrounding whitespace, a trailing time or an invalid date
    yields null.
    """
    return F.coalesce(
        *[
            F.when(matches(text, _format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def parse_iso_day(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date, or return null."""
    return F.when(matches(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def calendar_parts(day: Column) -> dict[str, Column]:
    """Extract the day, month, year and full English weekday name from a date."""
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.date_format(day, "EEEE"),
    }


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def month_label(day: Column | str) -> Column:
    """Format a date as its month name and year, such as ``March 2024``."""
    return F.date_format(day, "MMMM yyyy")
