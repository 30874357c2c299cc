"""Merge delimited files into one table, inferring the schema from their headers and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import (
    NULL_TOKENS,
    field_value,
    split_fields,
    unquote,
)
from tallyhouse.functions.numbers import REAL_PATTERN
from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import map_column_positions

# Caps the column names collected to the driver. Exceeding it suggests the files have no headers.
MAX_COLUMNS = 2000


def records_to_table(
    records: DataFrame, separator: str, file_column: str = "file_name"
) -> DataFrame:
    """Return one row per valid record and one column per distinct header name (matched exactly).

    Each file's first record is its header. Files with malformed, empty or duplicate header names
    are skipped, as are records with malformed quoting or too many fields. Missing fields, empty
    fields and ``NULL_TOKENS`` become null. Columns with only numeric values are cast to ``double``.
    """
    header_names = F.transform(
        split_fields(F.min_by("body", "line_no"), separator), unquote
    )
    headers = materialize(
        records.groupBy(file_column)
        .agg(F.min("line_no").alias("header_no"), header_names.alias("titles"))
        .withColumn("width", F.array_size("titles"))
        .filter(
            F.size(F.array_distinct(F.array_remove("titles", ""))) == F.col("width")
        )
    )
    name_rows = headers.select(F.explode("titles")).distinct().take(MAX_COLUMNS + 1)
    column_names = sorted(name for (name,) in name_rows)
    if len(column_names) > MAX_COLUMNS:
        raise ValueError(
            f"The files' first lines hold over {MAX_COLUMNS} different titles"
        )
    if not column_names:
        return records.limit(0).select()

    values = F.transform(
        "places", lambda position: field_value(F.get("fields", position), NULL_TOKENS)
    )
    is_valid = (F.col("line_no") > F.col("header_no")) & (
        F.array_size("fields") <= F.col("width")
    )
    valid_df = materialize(
        lookup_join(
            records, map_column_positions(headers, column_names), [file_column], "inner"
        )
        .withColumn("fields", split_fields(F.col("body"), separator))
        .select(F.when(is_valid, values).alias("values"))
    ).dropna()
    string_columns = [
        F.col("values")[position] for position in range(len(column_names))
    ]
    numeric_flags = valid_df.agg(
        *[F.bool_and(matches(col, REAL_PATTERN)) for col in string_columns]
    ).first()
    typed_columns = [
        col.cast("double") if is_numeric else col
        for col, is_numeric in zip(string_columns, numeric_flags)
    ]
    return valid_df.select(*typed_columns).toDF(*column_names)
