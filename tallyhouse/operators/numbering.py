"""Consecutive row numbers and running totals without a single-partition sort.

A global ``row_number()`` shuffles every row to one task. Instead, rows are range-partitioned and
numbered within each partition, and only one total per partition is collected to the driver.
The partitions are materialized first, because Spark picks range boundaries by sampling and
recomputing them could give different boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import filter_new_keys
from tallyhouse.scratch import materialize

_RANGE_COLUMN = "_range"

# monotonically_increasing_id() holds the row's index within its partition in its low 33 bits.
_INDEX_MASK = 2**33 - 1


def _partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the total ``weight`` of all preceding partitions, collecting one sum per partition."""
    totals = dict(partitioned.groupBy(_RANGE_COLUMN).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.col(_RANGE_COLUMN),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({_RANGE_COLUMN: F.spark_partition_id(), output_col: local_index})
    )
    row_number = (
        _partition_offset(partitioned, F.lit(1)) + F.col(output_col) + (after + 1)
    )
    return partitioned.withColumn(output_col, row_number).drop(_RANGE_COLUMN)


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``weight_col`` over all preceding rows."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
    ) - F.col(weight_col)
    offset = _partition_offset(partitioned, F.col(weight_col))
    return partitioned.withColumn(output_col, offset + local_sum).drop(_RANGE_COLUMN)


def highest_ids(
    tables: Mapping[str, DataFrame], if_empty: int | None = 0
) -> dict[str, int | None]:
    """Return the maximum of each table's first column, using a single job."""
    ids = [
        df.select(F.lit(name).alias("table"), df[0].alias("id"))
        for name, df in tables.items()
    ]
    max_ids = (
        reduce(DataFrame.unionByName, ids).groupBy("table").agg(F.max("id")).collect()
    )
    return dict.fromkeys(tables, if_empty) | dict(max_ids)


def assign_surrogate_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    id_column: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign ids to the distinct ``keys`` of ``df``, including null, in order of first appearance.

    Keys already in ``existing`` are excluded, and new ids continue from its maximum id, so a table
    can be extended incrementally without changing previously assigned ids.
    """
    new_keys = df.groupBy(*keys).agg(F.min(order_col).alias("_first_seen"))
    max_id = 0
    if existing is not None:
        max_id = existing.agg(F.max(id_column)).first()[0] or 0
        new_keys = filter_new_keys(new_keys, existing, keys)
    return add_row_numbers(new_keys, ["_first_seen"], id_column, max_id).select(
        id_column, *keys
    )
