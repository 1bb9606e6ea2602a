"""Drop detection on window counts, alert messages and the anomaly log.

The detector compares each count with the mean of the title's last five
non-empty counts *including itself*, over a row frame: windows without plays
do not exist, so a fall to zero is never flagged, and flagged counts stay in
the history (no cool-down). The frame is partitioned by title and runs on the
aggregated counts, whose rows per title are bounded by the number of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import messages as M
from playlens.functions.events import iso_utc, millis_to_time, stable_id, time_to_millis
from playlens.sources.sinks import to_json_value


def trailing_baseline(counts: DataFrame, n: int = 5) -> DataFrame:
    """Adds ``baseline``: (this count + the title's n-1 previous counts) / n; null until n exist.

    Also keeps ``trailing_sum`` for the detector.
    """
    w = Window.partitionBy("content_id").orderBy("window_end").rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(w) == n
    total = F.sum("play_count").over(w)
    return counts.select(
        "content_id",
        "window_end",
        "play_count",
        F.when(full, total).alias("trailing_sum"),
    ).withColumn("baseline", F.col("trailing_sum") / F.lit(float(n)))


def drop_anomalies(counts: DataFrame, n: int = 5, ratio: float = 0.4) -> DataFrame:
    """Counts strictly below ``ratio`` of their trailing baseline, with the drop in percent.

    ``drop_percent`` = (1 - c / baseline) * 100 in doubles, rounded half up to one
    decimal. ``anomaly_id`` is a hash of title and window end, so replays give
    the same ids.
    """
    b = trailing_baseline(counts, n)
    flagged = b.where(F.col("baseline").isNotNull() & (F.col("play_count") < F.col("baseline") * F.lit(ratio)))
    return flagged.select(
        stable_id("content_id", time_to_millis("window_end")).alias("anomaly_id"),
        "content_id",
        "window_end",
        "play_count",
        F.round((F.lit(1.0) - F.col("play_count") / F.col("baseline")) * F.lit(100.0), 1).alias("drop_percent"),
    )


def alert_value():
    """The JSON alert of an anomaly row: anomaly_id, content_id, drop_percent, window_end in epoch ms."""
    return to_json_value(
        ["anomaly_id", "content_id", "drop_percent", time_to_millis("window_end").alias("window_end")]
    )


def alert_messages(anomalies: DataFrame) -> DataFrame:
    """One JSON alert message per anomaly, keyed by title and window end."""
    return anomalies.select(
        "content_id", time_to_millis("window_end").alias("window_end_ms"), alert_value().alias("value")
    )


def decode_alerts(topic: DataFrame) -> DataFrame:
    """Accepted alert messages as log rows, one per message.

    A message needs a JSON object with a non-null string ``content_id``, a JSON
    number ``drop_percent`` and a JSON integer ``window_end`` that is a time; extra keys are
    ignored. A missing or non-string id is replaced by one built from the
    message's partition and offset, which no other message shares.
    """
    parsed = M.with_json_object(topic.select("partition", "offset", "timestamp", "value"), "value", "o")
    obj = F.col("o")
    ok = (
        obj.isNotNull()
        & M.is_string(obj, "content_id")
        & M.is_number(obj, "drop_percent")
        & M.is_integer(obj, "window_end")
        & millis_to_time(M.long_value(obj, "window_end")).isNotNull()
    )
    generated = F.concat(
        F.lit("generated-"), F.col("partition").cast("string"), F.lit("-"), F.col("offset").cast("string")
    )
    return parsed.where(ok).select(
        F.when(M.is_string(obj, "anomaly_id"), M.string_value(obj, "anomaly_id"))
        .otherwise(generated)
        .alias("anomaly_id"),
        M.string_value(obj, "content_id").alias("content_id"),
        F.col("timestamp").alias("detected_at"),
        M.double_value(obj, "drop_percent").alias("drop_percent"),
        millis_to_time(M.long_value(obj, "window_end")).alias("window_end"),
        F.lit(False).alias("resolved"),
        "partition",
        "offset",
    )


LOG_COLUMNS = ("anomaly_id", "content_id", "detected_at", "drop_percent", "window_end", "resolved")


def resolve_log(rows: DataFrame) -> DataFrame:
    """One row per anomaly_id: the latest detection wins, ties by partition then offset."""
    payload = F.struct(*[F.col(c) for c in LOG_COLUMNS[1:]])
    order = F.struct("detected_at", "partition", "offset")
    return (
        rows.groupBy("anomaly_id")
        .agg(F.max_by(payload, order).alias("p"))
        .select("anomaly_id", *[F.col(f"p.{c}").alias(c) for c in LOG_COLUMNS[1:]])
    )


def _recent_order():
    return [F.col("detected_at").desc(), F.col("anomaly_id").asc()]


def recent_anomalies(log: DataFrame, as_of, lookback: str = "1 hour", limit: int = 5) -> DataFrame:
    """Alerts detected in (as_of - lookback, as_of], newest first, with rank 1..limit."""
    t = F.lit(as_of).cast("timestamp")
    window = log.where((F.col("detected_at") > t - F.expr(f"INTERVAL {lookback}")) & (F.col("detected_at") <= t))
    top = window.orderBy(*_recent_order()).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*_recent_order())).cast("int").alias("rank"),
        "content_id",
        "drop_percent",
    )


def list_anomalies(log: DataFrame, limit: int = 20) -> DataFrame:
    """The most recently detected alerts with ISO detection time, newest first."""
    top = log.orderBy(*_recent_order()).limit(limit)
    return top.select(
        "anomaly_id", "content_id", iso_utc("detected_at").alias("detected_at"), "drop_percent", "resolved"
    )
