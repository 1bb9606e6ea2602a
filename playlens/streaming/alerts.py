"""Live alerts from drop to recovery, through an alert topic.

Two streams run side by side. The first follows the event topic, and publishes a
message for each drop, and another once the title is back above the level that
it fell below. The second reads these messages and keeps the anomaly log. Each
can stop and go on by itself: what is published waits in the topic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from playlens.functions import messages as M
from playlens.functions.events import is_possible_time, millis_to_time, stable_id
from playlens.operators.anomalies import decode_alerts
from playlens.sources.decode import decode_events
from playlens.sources.sinks import to_json_value
from playlens.streaming.counts import stream_play_counts
from playlens.streaming.runner import rocksdb_state, start_file_sink

# Ships the processor below with the job, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERTS, RECOVERIES = "alerts", "recoveries"

#: A topic kept as files, with the columns of a topic scan.
TOPIC_FILES = "partition int, offset bigint, value string, timestamp timestamp, topic string"

TRACKED = "content_id string, alert_ms bigint, play_count bigint, trailing_sum bigint, resolved_ms bigint"


class AlertTracker(StatefulProcessor):
    """Per title: reports each drop, and when its count is back at the level that it fell below.

    A count drops if it is below ``ratio`` of the mean of the last ``n`` counts,
    itself included. The state holds the counts before, and the open alerts.
    """

    def __init__(self, n: int, ratio: float):
        self.n, self.ratio = n, ratio

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("title", "counts array<bigint>, open_ms array<bigint>, levels array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts, open_ms, levels = map(list, self.state.get() or ((), (), ()))
        found = []
        windows = pd.concat(list(rows)).sort_values("end_ms")
        for end_ms, count in zip(windows["end_ms"].tolist(), windows["play_count"].tolist(), strict=True):
            waiting = [(t, level) for t, level in zip(open_ms, levels, strict=True) if count < level]
            found += [(key[0], t, None, None, end_ms) for t in open_ms if t not in {w[0] for w in waiting}]
            counts = [*counts, count][-self.n :]
            level = sum(counts) / self.n * self.ratio
            if len(counts) == self.n and count < level:
                found.append((key[0], end_ms, count, sum(counts), None))
                waiting.append((end_ms, level))
            open_ms, levels = [w[0] for w in waiting], [w[1] for w in waiting]
        self.state.update((counts, open_ms, levels))
        if found:
            yield pd.DataFrame(found, columns=[c.split()[0] for c in TRACKED.split(", ")]).astype({c.split()[0]: "Int64" for c in TRACKED.split(", ")[1:]})

    def close(self) -> None:
        pass


def alert_messages(counts: DataFrame, n: int = 5, ratio: float = 0.4) -> DataFrame:
    """The messages, as TOPIC_FILES, on the drops and recoveries of a stream of closed window counts."""
    windows = counts.select("content_id", F.unix_millis("window_end").alias("end_ms"), "play_count")
    tracked = windows.groupBy("content_id").transformWithStateInPandas(AlertTracker(n, ratio), TRACKED, "Append", "None")
    share = F.col("play_count") / (F.col("trailing_sum") / F.lit(float(n)))
    drop = F.round((F.lit(1.0) - share) * F.lit(100.0), 1).alias("drop_percent")
    id_ = stable_id("content_id", "alert_ms").alias("anomaly_id")
    is_alert = F.col("resolved_ms").isNull()
    value = F.when(is_alert, to_json_value([id_, "content_id", drop, F.col("alert_ms").alias("window_end")]))
    at = F.coalesce("resolved_ms", "alert_ms")
    return tracked.select(
        F.lit(0).alias("partition"), at.alias("offset"),
        value.otherwise(to_json_value([id_, F.col("resolved_ms").alias("resolved_at")])).alias("value"),
        F.timestamp_millis(at).alias("timestamp"), F.when(is_alert, ALERTS).otherwise(RECOVERIES).alias("topic"),
    )


def publish_alerts(topic: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, delay: str = "5 seconds") -> StreamingQuery:
    """Follows the event topic and appends messages on drops and recoveries to ``folder``, each once.

    Events with impossible times are skipped, so that they don't close windows early.
    """
    events = decode_events(topic).where(is_possible_time())
    with rocksdb_state(topic.sparkSession):
        return start_file_sink(alert_messages(stream_play_counts(events, "1 minute", delay)), folder, checkpoint, trigger, ["topic"])


LOG_ENTRIES = "anomaly_id string, content_id string, window_end timestamp, drop_percent double, detected_at timestamp, resolved_at timestamp"


def log_entries(messages: DataFrame) -> DataFrame:
    """What each readable message tells the anomaly log: a new alert, or the recovery from one."""
    alerts = decode_alerts(messages.where(F.col("topic") == ALERTS))
    o = F.col("_obj")
    parsed = M.with_json_object(messages.where(F.col("topic") == RECOVERIES))
    recovered = parsed.where(M.is_string(o, "anomaly_id") & M.is_integer(o, "resolved_at")).select(
        M.string_value(o, "anomaly_id").alias("anomaly_id"), millis_to_time(M.long_value(o, "resolved_at")).alias("resolved_at")
    )
    return alerts.select("anomaly_id", "content_id", "window_end", "drop_percent", "detected_at").unionByName(recovered, allowMissingColumns=True)


def log_alerts(spark: SparkSession, folder: str, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends what the messages in ``folder`` tell to the anomaly log."""
    return start_file_sink(log_entries(spark.readStream.schema(TOPIC_FILES).parquet(folder)), log, checkpoint, trigger)


def read_alert_log(spark: SparkSession, log: str) -> DataFrame:
    """One row for each alert: resolved is false until its recovery was logged."""
    entries = spark.read.schema(LOG_ENTRIES).parquet(log)
    alert = F.max_by(F.struct("content_id", "window_end", "drop_percent"), "detected_at")
    found = entries.groupBy("anomaly_id").agg(alert.alias("a"), F.min("resolved_at").alias("resolved_at"))
    return found.where("a.content_id is not null").select(
        "anomaly_id", "a.content_id", "a.window_end", "a.drop_percent", F.col("resolved_at").isNotNull().alias("resolved"), "resolved_at"
    )
