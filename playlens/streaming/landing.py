"""Landing the raw event topic into a typed event table and a quarantine.

Each micro-batch is parsed once; accepted messages go to the typed table and
rejected ones, with their reason, to the quarantine. Both are written to a
folder named by the stream and batch id, so a batch replayed after a failure
replaces its own output and the union of all folders holds every message
exactly once. A stream with a new checkpoint lands the topic anew: give it new
folders. No watermark applies: late events are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlens.sources.decode import TYPED_COLUMNS, split_messages
from playlens.sources.sinks import read_batches, stream_key, write_batch
from playlens.streaming.runner import start


class LandingSinks:
    def __init__(self, typed_path: str, quarantine_path: str, stream: str):
        self.typed_path = typed_path
        self.quarantine_path = quarantine_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            typed, rejected = split_messages(batch)
            write_batch(typed, self.typed_path, batch_id, self.stream)
            write_batch(rejected, self.quarantine_path, batch_id, self.stream)
        finally:
            batch.unpersist()


def run_landing(topic: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    writer = topic.writeStream.foreachBatch(LandingSinks(typed_path, quarantine_path, stream_key(checkpoint)))
    return start(writer, checkpoint, trigger)


TYPED_SCHEMA = (
    "partition int, offset bigint, event_id string, event_type string, user_id_token string, content_id string, "
    "timestamp_ms bigint, region string, device_type string, batch_id bigint"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, value string, reason string, batch_id bigint"


def read_typed(spark: SparkSession, typed_path: str) -> DataFrame:
    return read_batches(spark, typed_path, TYPED_SCHEMA).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).select("partition", "offset", "value", "reason")
