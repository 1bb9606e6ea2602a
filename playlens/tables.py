"""Locating and reading the service's tables.

Each table is one Parquet file or folder named ``<name>.parquet`` inside a base
folder. Batch jobs read it with ``spark.read``; streaming jobs read the same
files as a file stream so that the batch and stream forms see identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYBACK_EVENTS = "playback_events"
EVENT_MESSAGES = "event_messages"
ALERT_MESSAGES = "alert_messages"
BUDGET_REQUESTS = "budget_requests"
REQUEST_LOG = "request_log"
QUESTIONS = "questions"
BUSY_MESSAGES = "busy_messages"
HISTORY_REQUESTS = "history_requests"
ARCHIVED_MESSAGES = "archived_messages"
CLOSED_ACCOUNTS = "closed_accounts"

TABLES = (
    PLAYBACK_EVENTS, EVENT_MESSAGES, ALERT_MESSAGES, BUDGET_REQUESTS, REQUEST_LOG, QUESTIONS,
    BUSY_MESSAGES, HISTORY_REQUESTS, ARCHIVED_MESSAGES, CLOSED_ACCOUNTS,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads a table as a file stream with the schema of its batch form.

    A file stream source needs a folder or a glob, so the path is given as a
    one-character glob that matches the table whether it is a file or a folder.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_folder(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads a folder of Parquet files as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
