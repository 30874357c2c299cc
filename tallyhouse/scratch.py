"""Intermediate tables in the cluster's shared checkpoint directory.

A result reused by several steps is written once as Parquet. Unlike a cached DataFrame, it survives
executor loss, supports column pruning, and has size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import TemporaryFolder
from tallyhouse.session import default_settings, is_local_mode

# Concurrent writers keep one file open per partition value, avoiding a sort in each task.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Parquet v2 uses delta encoding, which stores increasing integers compactly.
_COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up with the enclosing scope or the application."""
    folder = _scope_folder.get()
    if folder is None:
        shared_dir = _get_shared_folder(spark)
        if shared_dir not in _application_folders:
            _application_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
        folder = _application_folders[shared_dir]
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, split_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, truncating its lineage.

    ``split_by`` is a low-cardinality partition column, so later filters on it prune partitions.
    Use ``compact`` only for large tables: the extra compression makes a small table look cheaper
    to broadcast than it is.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    writer = df.write.options(**(_COMPACT_OPTIONS if compact else {}))
    with default_settings(spark, _PARTITIONED_WRITE_SETTINGS if split_by else {}):
        writer.parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Intended for jobs that write out all their results. Prevents a long-running stream from filling
    the disk.
    """
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()
