"""Scanning a message topic in batch or as a stream.

A topic is either a Kafka topic or a table of messages already landed from one
(``partition``, ``offset``, ``value``, ``broker_ts``). Both give the same
columns: ``partition``, ``offset``, ``value`` as text and ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.tables import read_table, stream_table


def normalize_landed(messages: DataFrame) -> DataFrame:
    """Landed topic rows as (partition, offset, value, timestamp), values untouched."""
    return messages.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("value").cast("string").alias("value"),
        F.col("broker_ts").alias("timestamp"),
    )


def normalize_kafka(messages: DataFrame) -> DataFrame:
    """Kafka source rows as (partition, offset, value, timestamp)."""
    return messages.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("timestamp"),
    )


def read_topic(
    spark: SparkSession,
    format: str = "parquet",
    options: dict | None = None,
    streaming: bool = False,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Scans a topic's messages.

    ``format='kafka'`` reads a Kafka topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``); any other format reads a
    landed message table from ``options['path']``. Streams of events start at
    the latest offset in the live service and at the earliest for alerts and
    replays, so the offset is a parameter.
    """
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**options)
        if streaming:
            reader = reader.option("startingOffsets", starting_offsets)
        return normalize_kafka(reader.load())
    path = options.pop("path").rstrip("/")
    if streaming:
        schema = spark.read.format(format).load(path).schema
        reader = spark.readStream.format(format).schema(schema).options(**options)
        # A file stream needs a folder or a glob; this glob matches the path whether it is a file or a folder.
        return normalize_landed(reader.load(f"{path[:-1]}[{path[-1]}]"))
    return normalize_landed(spark.read.format(format).options(**options).load(path))


def landed_topic(spark: SparkSession, base_dir: str, name: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic table of a base folder, in batch or as a stream."""
    if streaming:
        return normalize_landed(stream_table(spark, base_dir, name, max_files_per_trigger))
    return normalize_landed(read_table(spark, base_dir, name))
