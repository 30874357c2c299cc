"""Read input folders as streams and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, is_local_mode
from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.store import Changes, TableStore

# Duplicates can arrive arbitrarily late, so state can't be evicted by a watermark. RocksDB keeps it
# on executor disks rather than on the heap. Row count tracking is off as it costs a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of ``table_name``."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(folder)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    doesn't overload one task. It also lets ``aggregates`` choose among duplicates within a batch.

    A batch emits the keys that it updates. In a stream, ``current_timestamp`` is the batch
    timestamp, so a key is new if its minimum and maximum timestamps are equal.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream from its checkpoint, passing each batch and its number to ``on_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available data and stops, which suits a scheduled job.
    """
    spark = stream.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition has its own state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with default_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


def get_stable_batch_id(batch: DataFrame, batch_no: int) -> str:
    """Return an ID for a running query's micro-batch that is stable across retries."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream {query_id} batch {batch_no}"


def start_store_sink(
    stream: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame, int], Changes],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that commits the result of ``build_changes`` for each micro-batch.

    Writes are idempotent: if Spark retries a committed batch after a restart, nothing is added.
    """

    def commit_batch(batch: DataFrame, batch_no: int) -> None:
        run_id = get_stable_batch_id(batch, batch_no)
        if store.has_run(run_id):
            # An already committed batch must still execute to update the streaming state.
            batch.write.format("noop").mode("append").save()
        store.run_once(run_id, lambda: build_changes(batch, batch_no))

    return start(stream, commit_batch, checkpoint, every)
