"""JDBC source and sink for relational databases."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField

from tallyhouse.operators.constraints import TableSpec
from tallyhouse.session import is_local_mode
from tallyhouse.sources.tables import conform_to_schema

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."

_ROWS_PER_ROUND_TRIP = "10000"
_MAX_APPEND_ATTEMPTS = 3

_log = logging.getLogger(__name__)


def create_table_statement(spec: TableSpec) -> str:
    """Build a standard SQL ``CREATE TABLE`` statement, including primary and foreign keys."""

    def build_column_ddl(column: StructField) -> str:
        clauses = [f'"{column.name}"']
        if isinstance(column.dataType, StringType):
            # Limits are in code points, which some databases count as up to two code units each.
            clauses.append(f"VARCHAR({2 * spec.max_lengths[column.name]})")
        else:
            clauses.append(column.dataType.simpleString().upper())
        if column.name == spec.key:
            clauses.append("NOT NULL PRIMARY KEY")
        if column.name in spec.required:
            clauses.append("NOT NULL")
        if column.name in spec.references:
            clauses.append(f"REFERENCES {spec.references[column.name]}")
        return " ".join(clauses)

    return f"CREATE TABLE {spec.name} ({', '.join(map(build_column_ddl, spec.schema))})"


@dataclass(frozen=True)
class Database:
    """A JDBC database with connection ``properties`` and a limit on parallel ``connections``.

    The JDBC driver must be on the classpath of both the Spark driver and the executors.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Create an empty embedded Derby database for trying out jobs locally. Opens no port."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @classmethod
    def from_session(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Return the database at ``url`` or ``spark.tallyhouse.jdbc.url``.

        Falls back to ``in_memory`` if neither is set. Other settings under that prefix, such as
        ``user``, become connection properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if url:
            settings["url"] = url
        if "url" not in settings:
            return cls.in_memory(spark)
        url = settings.pop("url")
        connections = settings.pop("connections", cls.connections)
        return cls(spark, url, settings, int(connections))

    def missing_tables(self, table_names: Sequence[str]) -> list[str]:
        """Return the given table names that don't exist in the connection's schema."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            existing_tables = set()
            while result_set.next():
                existing_tables.add(result_set.getString("TABLE_NAME").lower())
        return [name for name in table_names if name not in existing_tables]

    def verify(self, table_names: Sequence[str]) -> None:
        """Raise ``LookupError`` unless all the named tables exist."""
        if missing := self.missing_tables(table_names):
            raise LookupError(f"The database lacks the tables {', '.join(missing)}")

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        """Create any missing tables in the given order."""
        missing = self.missing_tables([spec.name for spec in specs])
        self._execute(
            [create_table_statement(spec) for spec in specs if spec.name in missing]
        )

    def drop_tables(self, table_names: Sequence[str]) -> None:
        """Drop the tables that exist, in reverse order. Pass ``table_names`` in creation order."""
        missing = self.missing_tables(table_names)
        self._execute(
            [
                f"DROP TABLE {name}"
                for name in reversed(table_names)
                if name not in missing
            ]
        )

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Idempotently append rows not already in the table, using one transaction per task.

        If an executor is lost just after committing, the retried task violates the primary key; the
        next attempt then writes only the missing rows. A row that differs from the stored row with
        the same key fails every attempt, and the database error is eventually raised.
        """
        conformed_df = conform_to_schema(df, spec.schema)
        for _ in range(_MAX_APPEND_ATTEMPTS - 1):
            try:
                return self._append_missing(conformed_df, spec)
            except (Py4JJavaError, PySparkException):
                _log.warning(
                    "Appending to %s failed; sending the missing rows again", spec.name
                )
        return self._append_missing(conformed_df, spec)

    def read_table(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by its primary key."""
        return self._read_in_parts(spec.name, spec.key)

    def read_query(self, query: str, partition_column: str) -> DataFrame:
        """Push a query down to the database and read its result, partitioned by an integer column."""
        return self._read_in_parts(f"({query}) query_result", partition_column)

    def _execute(self, statements: Sequence[str]) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def _append_missing(self, df: DataFrame, spec: TableSpec) -> None:
        if not self._reader(spec.name).load().isEmpty():
            df = df.subtract(self.read_table(spec))
        # Range-partition so that each connection writes a separate range of the primary key index.
        sorted_df = df.repartitionByRange(
            self.connections, spec.key
        ).sortWithinPartitions(spec.key)
        options = {"batchsize": _ROWS_PER_ROUND_TRIP, **self.properties}
        sorted_df.write.jdbc(self.url, spec.name, "append", options)

    def _read_in_parts(self, source: str, partition_column: str) -> DataFrame:
        bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {source}'
        lower_bound, upper_bound = (
            self._reader(f"({bounds_query}) extremes").load().first()
        )
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.connections,
        }
        return self._reader(source).options(**partition_options).load()

    def _reader(self, source: str) -> DataFrameReader:
        options = {"fetchsize": _ROWS_PER_ROUND_TRIP, **self.properties}
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=source, **options
        )

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
