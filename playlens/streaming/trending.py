"""The trending pipeline: raw topic -> closed minute counts -> history and board.

One windowed aggregate feeds both outputs inside ``foreachBatch``: the batch
is persisted once, appended to the history partitioned by ``date_hour`` as a
committed attempt of its batch id (a replayed batch adds an attempt that
readers ignore, and an hour's earlier minutes are never touched), and the
batch's latest count per title is stored for the upsert board, which
readers resolve per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.events import hour_bucket
from playlens.sources.decode import decode_events
from playlens.sources.sinks import read_batches, read_leaderboard, stream_key, write_batch, write_leaderboard
from playlens.streaming.counts import stream_play_counts
from playlens.streaming.runner import EVERY_MINUTE, start


class TrendingSinks:
    """foreachBatch writer of the history and the board."""

    def __init__(self, history_path: str, board_path: str, stream: str):
        self.history_path = history_path
        self.board_path = board_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            # One writer per hour bucket keeps one file per hour and batch.
            closed = batch.repartition("date_hour")
            write_batch(closed, self.history_path, batch_id, self.stream, ["date_hour"])
            latest = batch.groupBy("content_id").agg(
                F.max_by("play_count", "window_end").alias("play_count"),
                F.max("window_end").alias("window_end"),
            )
            write_leaderboard(latest, self.board_path, "upsert", batch_id, self.stream)
        finally:
            batch.unpersist()


def trending_counts(topic: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Closed minute counts of the decodable plays of a raw topic stream."""
    counts = stream_play_counts(decode_events(topic), "1 minute", delay)
    return counts.select(
        "content_id", hour_bucket("window_start").alias("date_hour"), "window_end", "play_count"
    )


def run_trending_pipeline(
    topic: DataFrame, history_path: str, board_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the pipeline; by default a micro-batch (and checkpoint) about every 60 seconds."""
    writer = trending_counts(topic).writeStream.outputMode("append").foreachBatch(
        TrendingSinks(history_path, board_path, stream_key(checkpoint))
    )
    return start(writer, checkpoint, trigger or EVERY_MINUTE)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The closed windows of all batches; of a window that several streams counted, the highest count."""
    schema = "content_id string, date_hour string, window_end timestamp, play_count bigint, batch_id bigint"
    rows = read_batches(spark, history_path, schema).withColumn("date_hour", F.col("date_hour").cast("string"))
    return rows.groupBy("content_id", "date_hour", "window_end").agg(F.max("play_count").alias("play_count"))


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The upsert board: per title, the count of its latest window over all batches."""
    return read_leaderboard(spark, board_path, "upsert")
