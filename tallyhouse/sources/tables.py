"""Read and write Parquet tables in data and report folders."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.files import exists
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def append_missing(df: DataFrame, folder: str) -> None:
    """Append only rows that are not already in the Parquet table, so reruns are idempotent."""
    spark = df.sparkSession
    if exists(spark, folder):
        df = df.subtract(spark.read.schema(df.schema).parquet(folder))
    df.write.parquet(folder, mode="append")


def write_report(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build the tables concurrently, write each to ``folder/<name>``, and read them back.

    Fails if the folder already contains a report, leaving that report unchanged.
    """

    def write_table(name: str) -> DataFrame:
        df = table_builders[name]()
        path = f"{folder}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return run_concurrently(spark, write_table, table_builders)
