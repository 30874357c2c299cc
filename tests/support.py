"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, DecimalType, DoubleType, StructType

from tallyhouse.session import create_literal_df
from tallyhouse.sources.schemas import TABLE_SCHEMAS

_LITERAL_CONVERTERS = {
    DecimalType: lambda value: Decimal(str(value)),
    DateType: lambda value: date.fromisoformat(str(value)),
    DoubleType: float,
}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing dict keys with null.

    Dates and decimals may be strings. ``schema`` is a StructType, DDL string or input table name.
    """
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)

    def cast_row(row: Sequence | Mapping) -> list:
        values = (
            [row.get(name) for name in schema.names]
            if isinstance(row, Mapping)
            else row
        )
        return [
            (
                None
                if value is None
                else _LITERAL_CONVERTERS.get(type(field.dataType), lambda v: v)(value)
            )
            for field, value in zip(schema, values, strict=True)
        ]

    return create_literal_df(spark, map(cast_row, rows), schema)


def _sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        str(non_float_keys),
        *(round(value, 6) for value in row if isinstance(value, float)),
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run against ``data_dir``."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans: list[str] = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def _get_recent_stages(spark: SparkSession) -> Iterable:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    any_status = gateway.jvm.java.util.ArrayList()
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, any_status)
        .take(400)
    )
    return gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)


def get_rows_read_by_stage(spark: SparkSession) -> dict[int, int]:
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    return {
        stage.stageId(): stage.inputRecords() for stage in _get_recent_stages(spark)
    }


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Capture metrics for stages run inside the block. The yielded list is populated on exit."""
    stages: list = []
    last_stage_id = max(
        (stage.stageId() for stage in _get_recent_stages(spark)), default=-1
    )
    yield stages
    stages.extend(
        stage for stage in _get_recent_stages(spark) if stage.stageId() > last_stage_id
    )
