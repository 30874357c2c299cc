"""Deterministic random values that are independent of partitioning.

``rand(seed)`` returns different values when the partition count changes. Each draw here is a hash
of the seed, the draw name and the row key, so any task can reproduce the value for any row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.numbers import MONEY


class RandomDraws:
    """Uniform draws for the rows of one table. Draws with different names are independent."""

    def __init__(self, seed: int, table: str, *key_columns: Column) -> None:
        self._prefix = f"{seed}/{table}"
        self._identity = [column.cast("long") for column in key_columns]

    def integer(self, name: str, low: int, high: int) -> Column:
        """Draw an integer between ``low`` and ``high``, inclusive."""
        hash_value = F.xxhash64(F.lit(f"{self._prefix}/{name}"), *self._identity)
        return F.pmod(hash_value, F.lit(high - low + 1)) + low

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Draw one element from ``options``."""
        return F.get(
            F.lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def decimal(
        self,
        name: str,
        low: Decimal | int,
        high: Decimal | int,
        data_type: DecimalType = MONEY,
    ) -> Column:
        """Draw a decimal between ``low`` and ``high``, inclusive, at the scale of ``data_type``."""
        scale_factor = 10**data_type.scale
        unscaled = self.integer(name, int(low * scale_factor), int(high * scale_factor))
        return (unscaled * F.lit(Decimal(1) / scale_factor)).cast(data_type)

    def day(self, name: str, start: date, end: date) -> Column:
        """Draw a date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.integer(name, 0, (end - start).days).cast("int")
        )
