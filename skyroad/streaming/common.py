"""Shared pieces of the streaming jobs: file sources, triggers and settings.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. ``foreachBatch`` sinks write each micro-batch
into partitions named after the batch id: if a batch is replayed after a
failure, it overwrites its own partitions instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyroad.session import prepare

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for stateful streams: UTC days and a RocksDB state store.

    RocksDB keeps large state (seen ids, open windows) on local disk instead
    of the executor heap; the state is still checkpointed to the shared
    checkpoint folder with each batch.
    """
    prepare(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # A micro-batch looks up its files again, by default with a task for each of them.
    tasks = min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    return spark


def batch_key(spark: SparkSession, batch_id: int) -> str:
    """The name of a micro-batch: the stream's own id and the batch's number.

    The checkpoint keeps the id, so a replayed batch has its old key, while other
    streams on the same table, and one with a new checkpoint, have keys of their own.
    Valid inside a ``foreachBatch`` function.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if stream is None:
        raise RuntimeError("a micro-batch's key is known only while its stream runs it")
    return f"{stream}-{batch_id}"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A stream of the files arriving in ``path``, each read once."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
