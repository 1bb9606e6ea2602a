"""Windowed play counts and active-user sketches on an event stream.

The watermark is set on the event time of every row, and plays are counted
with a conditional count rather than filtered first: a filter ahead of the
aggregate would be pushed below the watermark, so non-plays would stop
advancing event time and windows would stay open. Windows are emitted once,
in append mode, when the watermark passes their end; rows whose window has
already closed are dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.events import event_time, is_counted_play
from playlens.operators.audience import sketch_input
from playlens.streaming.runner import sketches_in_memory, start_file_sink


def watermark_events(events: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Adds event time and a watermark that tolerates ``delay`` of disorder; later rows are late."""
    return events.withColumn("event_time", event_time("timestamp_ms")).withWatermark("event_time", delay)


def stream_play_counts(events: DataFrame, window: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """content_id, window_start, window_end, play_count of each closed window with plays."""
    counted = (
        watermark_events(events, delay)
        .groupBy(F.window("event_time", window).alias("w"), "content_id")
        .agg(F.count_if(is_counted_play()).alias("play_count"))
    )
    return counted.where(F.col("play_count") > 0).select(
        "content_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "play_count",
    )


def stream_active_users(
    events: DataFrame, window: str = "5 minutes", slide: str = "1 minute", delay: str = "5 seconds", lg_k: int = 16
) -> DataFrame:
    """Estimated distinct tokens per sliding window, from HLL sketches kept in state."""
    counted = F.col("timestamp_ms").isNotNull() & F.col("user_id_token").isNotNull()
    agg = (
        watermark_events(events, delay)
        .groupBy(F.window("event_time", window, slide).alias("w"))
        .agg(
            F.count_if(counted).alias("rows"),
            F.hll_sketch_agg(F.when(counted, sketch_input()), lg_k).alias("sketch"),
        )
    )
    return agg.where(F.col("rows") > 0).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.hll_sketch_estimate("sketch").cast("double").alias("estimated_users"),
    )


def run_active_users(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends the estimates of ``stream_active_users`` to a Parquet folder.

    A batch that catches up on days of events has thousands of windows, whose sketches fit in memory.
    """
    with sketches_in_memory(events.sparkSession):
        return start_file_sink(stream_active_users(events), path, checkpoint, trigger)
