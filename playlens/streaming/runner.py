"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
SKETCHES_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

AVAILABLE_NOW = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "60 seconds"}
EVERY_5_SECONDS = {"processingTime": "5 seconds"}


@contextmanager
def started_with(spark: SparkSession, setting: str, value: str):
    """Starts the queries inside the block with a setting that other queries of the session don't get.

    A query keeps the settings that it was started with, so the session's own is put back afterwards.
    """
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def rocksdb_state(spark: SparkSession):
    """Starts the queries inside the block with the RocksDB state store, which transformWithState needs."""
    return started_with(spark, PROVIDER_CONF, ROCKSDB)


def sketches_in_memory(spark: SparkSession, most: int = 4096):
    """Starts the queries inside the block so that a task holds up to ``most`` sketches at a time.

    By default a task that meets more than 128 windows sorts its rows on disk
    before it adds them to sketches. A sketch takes at most 64 KB.
    """
    return started_with(spark, SKETCHES_CONF, str(most))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Appends a stream to a Parquet folder; the sink's commit log makes it exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Waits for an availableNow query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
