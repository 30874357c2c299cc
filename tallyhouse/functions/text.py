"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """Test for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def comparable_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def document_name(prefix: str, number: Column, digits: int = 5) -> Column:
    """Format a zero-padded name such as ``P00042``. Longer numbers are never truncated."""
    text = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    )


def product_label(word: Column, product_type: Column) -> Column:
    """Capitalize ``word`` and append the product type in its original case, as in ``Lumo TV``."""
    return F.concat_ws(" ", F.initcap(word), product_type)
