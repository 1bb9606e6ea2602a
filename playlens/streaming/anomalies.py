"""The live drop detector and the anomaly log ingest.

The detector follows the stream's closed minute counts with a per-title
stateful processor that keeps the title's last four counts in RocksDB state,
so history survives micro-batches and restarts and never expires. Alerts get
ids hashed from title and window end, are published as JSON messages, and
upserted into the anomaly log by id; a replay yields the same ids.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from playlens.functions.events import stable_id, time_to_millis
from playlens.operators.anomalies import LOG_COLUMNS, alert_value, decode_alerts, resolve_log
from playlens.sources.decode import decode_events
from playlens.sources.sinks import read_batches, stream_key, write_batch
from playlens.streaming.counts import stream_play_counts
from playlens.streaming.runner import rocksdb_state, start

# The stateful processor below runs in Python workers; shipping this module by
# value lets executors run it without the package installed on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DETECTOR_OUTPUT = T.StructType(
    [
        T.StructField("content_id", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("trailing_sum", T.LongType()),
    ]
)


class DropDetector(StatefulProcessor):
    """Per title: flags a count below ``ratio`` of the mean of its last ``n`` counts, itself included."""

    def __init__(self, n: int = 5, ratio: float = 0.4):
        self.n = n
        self.ratio = ratio

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField("counts", T.ArrayType(T.LongType()))])
        self.history = handle.getValueState("history", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        prev = self.history.get()
        history = list(prev[0]) if prev is not None and prev[0] is not None else []
        batch = pd.concat(list(rows), ignore_index=True).sort_values("window_end", kind="stable")
        out = []
        for window_end, count in zip(batch["window_end"], batch["play_count"]):
            count = int(count)
            history = (history + [count])[-self.n:]
            if len(history) == self.n:
                total = sum(history)
                if count < (total / self.n) * self.ratio:
                    out.append((key[0], window_end, count, total))
        self.history.update((history[-(self.n - 1):],))
        if out:
            yield pd.DataFrame(out, columns=["content_id", "window_end", "play_count", "trailing_sum"])

    def close(self) -> None:
        pass


def detect_stream_drops(counts: DataFrame, n: int = 5, ratio: float = 0.4) -> DataFrame:
    """Alerts of a stream of closed window counts (content_id, window_end, play_count)."""
    flagged = (
        counts.select("content_id", "window_end", "play_count")
        .groupBy("content_id")
        .transformWithStateInPandas(
            statefulProcessor=DropDetector(n, ratio),
            outputStructType=DETECTOR_OUTPUT,
            outputMode="Append",
            timeMode="None",
        )
    )
    baseline = F.col("trailing_sum") / F.lit(float(n))
    return flagged.select(
        stable_id("content_id", time_to_millis("window_end")).alias("anomaly_id"),
        "content_id",
        "window_end",
        "play_count",
        F.round((F.lit(1.0) - F.col("play_count") / baseline) * F.lit(100.0), 1).alias("drop_percent"),
    )


def _log_rows_of_alerts(alerts: DataFrame, batch_id: int) -> DataFrame:
    return alerts.select(
        "anomaly_id",
        "content_id",
        F.col("window_end").alias("detected_at"),
        "drop_percent",
        "window_end",
        F.lit(False).alias("resolved"),
        F.lit(-1).alias("partition"),
        F.lit(int(batch_id)).cast("bigint").alias("offset"),
    )


class AlertSinks:
    """foreachBatch writer: publish alerts as JSON messages and upsert them into the log."""

    def __init__(self, alerts_path: str, log_path: str, stream: str):
        self.alerts_path = alerts_path
        self.log_path = log_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch(batch.withColumn("value", alert_value()), self.alerts_path, batch_id, self.stream)
            write_batch(_log_rows_of_alerts(batch, batch_id), self.log_path, batch_id, self.stream)
        finally:
            batch.unpersist()


def run_anomaly_pipeline(
    topic: DataFrame, alerts_path: str, log_path: str, checkpoint: str, trigger: dict | None = None,
    delay: str = "5 seconds",
) -> StreamingQuery:
    """Raw topic -> closed minute counts -> drop detector -> alert messages and anomaly log."""
    counts = stream_play_counts(decode_events(topic), "1 minute", delay)
    alerts = detect_stream_drops(counts)
    writer = alerts.writeStream.outputMode("append").foreachBatch(AlertSinks(alerts_path, log_path, stream_key(checkpoint)))
    with rocksdb_state(topic.sparkSession):
        return start(writer, checkpoint, trigger)


ALERTS_SCHEMA = (
    "anomaly_id string, content_id string, window_end timestamp, play_count bigint, drop_percent double, "
    "value string, batch_id bigint"
)
LOG_ROWS_SCHEMA = (
    "anomaly_id string, content_id string, detected_at timestamp, drop_percent double, window_end timestamp, "
    "resolved boolean, partition int, offset bigint, batch_id bigint"
)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_batches(spark, alerts_path, ALERTS_SCHEMA).select(
        "anomaly_id", "content_id", "window_end", "play_count", "drop_percent", "value"
    )


class LogIngestSink:
    """foreachBatch writer of decoded alert messages into the log's batch folders."""

    def __init__(self, log_path: str, stream: str):
        self.log_path = log_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(decode_alerts(batch), self.log_path, batch_id, self.stream)


def run_log_ingest(alert_topic: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Consumes the alert topic from its earliest offset into the anomaly log."""
    writer = alert_topic.writeStream.foreachBatch(LogIngestSink(log_path, stream_key(checkpoint)))
    return start(writer, checkpoint, trigger)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The anomaly log: one row per id, latest detection first, whatever the batch boundaries."""
    rows = read_batches(spark, log_path, LOG_ROWS_SCHEMA)
    return resolve_log(rows.select(*LOG_COLUMNS, "partition", "offset"))
