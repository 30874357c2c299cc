"""Replay stored tables through a streaming job as a sequence of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import split_at
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.jobs import StreamJob, Target

DELIVERY_COUNT = 3


def split_into_ranges(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` on its first column into contiguous ranges with roughly equal row counts."""
    split_column = df.columns[0]
    quantiles = [i / num_ranges for i in range(num_ranges)]
    lower_bounds = (
        df.agg(F.percentile_approx(split_column, quantiles, 1000)).first()[0]
        or [0] * num_ranges
    )
    return split_at(df, split_column, lower_bounds[1:])


def replay(
    job: StreamJob, data_dir: str, target: Target, num_batches: int = DELIVERY_COUNT
) -> None:
    """Replay the job's tables from ``data_dir`` through a scratch inbox, one range at a time.

    After each round of writes, the stream resumes from its checkpoint to process the new files.
    Each round is therefore one micro-batch regardless of file count, and batches run in range order.
    """
    spark = target.spark
    inbox = scratch_path(spark, "inbox")
    checkpoint = scratch_path(spark, "progress")
    batches_by_table = {
        name: split_into_ranges(read_table(spark, data_dir, name), num_batches)
        for name in job.tables
    }
    for batch_no in range(num_batches):
        for name, batches in batches_by_table.items():
            batches[batch_no].write.parquet(f"{inbox}/{name}", mode="append")
        job.start(inbox, target, checkpoint).awaitTermination()
