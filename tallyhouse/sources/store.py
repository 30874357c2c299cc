"""A Parquet table store with atomic multi-table commits.

A run writes each table's rows to a new folder, then commits a small manifest listing every table's
folders. Readers see the previous snapshot until the manifest exists, and a committed run is never
repeated. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.functions.columns import row_hash
from tallyhouse.operators.numbering import highest_ids
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import run_concurrently, create_literal_df
from tallyhouse.sources.tables import conform_to_schema

# Number of same-generation folders compacted into one folder of the next generation. This keeps
# a table's folder count and write amplification logarithmic in the number of runs.
COMPACTION_BATCH_SIZE = 8


@dataclass(frozen=True)
class Changes:
    """A run's writes, keyed by table name: rows to ``append`` and tables to fully ``replace``.

    DataFrame columns that are not in the target table's schema are dropped.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)


def content_id(df: DataFrame) -> str:
    """Return a content fingerprint of ``df`` so that a restarted job can recognise its input."""
    row_count, checksum = df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{checksum or 0}"


class ParquetTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each read lazily from a list of Parquet folders."""

    def __init__(
        self,
        spark: SparkSession,
        schemas: Mapping[str, StructType],
        folders: Mapping[str, Sequence[str]],
    ) -> None:
        self.spark = spark
        self.schemas = schemas
        self._folders = {name: list(paths) for name, paths in folders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if not self._folders[name]:
            return create_literal_df(self.spark, [], self.schemas[name])
        return self._read(name, self._folders[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._folders)

    def __len__(self) -> int:
        return len(self._folders)

    def row_counts(self) -> DataFrame:
        """Return one row per table with its ``table_name`` and ``row_count``."""
        counts = [df.agg(F.lit(name), F.count("*")) for name, df in self.items()]
        return reduce(DataFrame.union, counts).toDF("table_name", "row_count")

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)


class TableStore(ParquetTables):
    """A snapshot of the tables under ``root`` when opened, plus this instance's own commits.

    Supports one writer at a time. A second writer starting from the same snapshot fails to commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]
    ) -> None:
        super().__init__(spark, schemas, dict.fromkeys(schemas, ()))
        self.root = files.qualify_path(spark, root)
        self._runs = self._count_runs()
        self._last = {
            "run_id": None,
            "folders": {},
            "generations": {},
            "highest_ids": {},
        }
        if self._runs:
            self._last = json.loads(
                files.read_text(spark, self._record(self._runs - 1))
            )
        self._folders |= self._last["folders"]

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has been committed."""
        return run_id == self._last["run_id"] or files.exists(
            self.spark, self._receipt(run_id)
        )

    def highest_ids(self, table_names: Sequence[str]) -> dict[str, int]:
        """Return the maximum of each table's first column. Results are cached per folder."""
        max_ids = self._last["highest_ids"]
        uncached_dfs = {
            folder: self._read(name, [folder])
            for name in table_names
            for folder in self._folders[name]
            if folder not in max_ids
        }
        max_ids |= highest_ids(uncached_dfs, if_empty=None) if uncached_dfs else {}
        return {
            name: max(
                (max_ids[f] for f in self._folders[name] if max_ids[f] is not None),
                default=0,
            )
            for name in table_names
        }

    def start_from(self, paths: Mapping[str, str]) -> None:
        """Initialise a new store from existing Parquet tables without copying them."""
        if not self._runs:
            initial_folders = {
                name: [files.qualify_path(self.spark, path)]
                for name, path in paths.items()
            }
            self._publish("opening", initial_folders, initial_folders, {})

    def run_once(
        self, run_id: str | None, build_changes: Callable[[], Changes]
    ) -> ParquetTables:
        """Commit the result of ``build_changes`` unless ``run_id`` is already committed.

        In either case, return the rows that the run wrote. A run without an ID always executes.
        """
        run_id = run_id or uuid.uuid4().hex
        if not self.has_run(run_id):
            with scratch_scope(self.spark):
                self._store(run_id, build_changes())
        if run_id == self._last["run_id"]:
            return ParquetTables(self.spark, self.schemas, self._last["written"])
        written_folders = json.loads(files.read_text(self.spark, self._receipt(run_id)))
        return ParquetTables(self.spark, self.schemas, written_folders)

    def _store(self, run_id: str, changes: Changes) -> None:
        tables = {**changes.append, **changes.replace}
        generations = dict(self._last["generations"])

        def write_folder(name: str, df: DataFrame, generation: int) -> str:
            folder = f"{self.root}/{name}/{self._runs:08d}-{uuid.uuid4().hex}"
            conform_to_schema(df, self.schemas[name]).write.parquet(folder)
            generations[folder] = generation
            return folder

        def compact_and_write(name: str) -> list[str]:
            active_folders = (
                [] if name in changes.replace else list(self._folders[name])
            )
            while (
                len(candidates := active_folders[-COMPACTION_BATCH_SIZE:])
                == COMPACTION_BATCH_SIZE
            ):
                if generations.get(candidates[0]) != generations[candidates[-1]]:
                    break
                compacted_df = self._read(name, candidates).hint("rebalance")
                active_folders[-COMPACTION_BATCH_SIZE:] = [
                    write_folder(name, compacted_df, generations[candidates[-1]] + 1)
                ]
            return [*active_folders, write_folder(name, tables[name], generation=0)]

        folders = run_concurrently(self.spark, compact_and_write, tables)
        written_folders = {name: paths[-1:] for name, paths in folders.items()}
        self._publish(run_id, written_folders, folders, generations)

    def _record(self, run_no: int) -> str:
        return f"{self.root}/_runs/{run_no:08d}.json"

    def _receipt(self, run_id: str) -> str:
        """Return the path of the file listing a run's output folders. The next run writes it."""
        return (
            f"{self.root}/_receipts/{hashlib.sha256(run_id.encode()).hexdigest()}.json"
        )

    def _count_runs(self) -> int:
        def is_manifest_missing(run_no: int) -> bool:
            return not files.exists(self.spark, self._record(run_no))

        upper_bound = 0
        while not is_manifest_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_manifest_missing
        )

    def _publish(
        self,
        run_id: str,
        written_folders: dict,
        updated_folders: dict,
        generations: dict,
    ) -> None:
        previous_run_id = self._last["run_id"]
        if previous_run_id and not files.exists(
            self.spark, self._receipt(previous_run_id)
        ):
            receipt = json.dumps(self._last["written"])
            files.write_text_atomic(self.spark, self._receipt(previous_run_id), receipt)
        folders = self._folders | updated_folders
        active_folders = {folder for paths in folders.values() for folder in paths}
        manifest = {
            "run_id": run_id,
            "written": written_folders,
            "folders": folders,
            "generations": {
                f: n for f, n in generations.items() if f in active_folders
            },
            "highest_ids": {
                f: n
                for f, n in self._last["highest_ids"].items()
                if f in active_folders
            },
        }
        files.write_text_atomic(
            self.spark, self._record(self._runs), json.dumps(manifest, indent=2)
        )
        self._runs, self._last, self._folders = self._runs + 1, manifest, folders
