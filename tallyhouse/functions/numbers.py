"""Strict numeric parsing and monetary arithmetic.

Monetary amounts are always decimals, so sums do not depend on aggregation order across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

from tallyhouse.functions.text import matches

MONEY = DecimalType(10, 2)

# Plain or scientific notation, bounded so that every match is a finite double.
REAL_PATTERN = r"-?[0-9]{1,30}([.][0-9]+)?([eE][-+]?[0-9]{1,2})?"


def parse_number(
    text: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Parse ``text`` as a number. Return null unless it fits ``data_type`` without rounding.

    Unlike Spark's cast, this rejects surrounding whitespace, ``1d``, ``NaN`` and excess decimal
    places. ``pattern`` overrides the default regex for the type.
    """
    return F.when(
        matches(text, pattern or _number_pattern(data_type)), text.try_cast(data_type)
    )


def _number_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DoubleType):
        return REAL_PATTERN
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        return integer_pattern + (
            f"([.][0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    raise TypeError(f"Cannot read text as {data_type.simpleString()}")


def parse_amount(text: Column, data_type: DecimalType = MONEY) -> Column:
    """Parse an order quantity or price, allowing surrounding spaces. Return null if invalid."""
    return parse_number(F.trim(text), data_type)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Adding zero normalizes -0.0 to 0.0; streaming state would otherwise treat them as distinct.
    """
    return F.when(F.abs(value) < float("inf"), value + 0)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price and round to cents, with ties away from zero."""
    return F.round(quantity * unit_price, 2)


def markup_price(cost: Column, factor: Column) -> Column:
    """Multiply cost by a decimal factor and round to cents, with ties away from zero."""
    return F.round(cost * factor, 2).cast(DecimalType(12, 2))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at integer ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
