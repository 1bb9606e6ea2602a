"""The replace-mode board of the older aggregator.

Every interval of processing time (5 seconds by default) the plays counted in
that micro-batch replace the served board with their top 100 titles in board
order; an interval without plays leaves the board as it was. Each board is a
version named by the batch id, and readers serve the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.functions.events import is_play
from playlens.operators.trending import board_order
from playlens.sources.decode import decode_events
from playlens.sources.sinks import read_served_board, write_leaderboard
from playlens.streaming.runner import EVERY_5_SECONDS, start


class IntervalBoardSink:
    def __init__(self, board_path: str, k: int = 100):
        self.board_path = board_path
        self.k = k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where(is_play("event_type") & F.col("content_id").isNotNull())
            .groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("play_count"))
        )
        top = (
            counts.withColumn("rank", F.row_number().over(Window.orderBy(*board_order())))
            .where(F.col("rank") <= self.k)
            .persist()
        )
        try:
            write_leaderboard(top.withColumn("rank", F.col("rank").cast("int")), self.board_path, "replace", batch_id)
        finally:
            top.unpersist()


def run_interval_board(topic: DataFrame, board_path: str, checkpoint: str, trigger: dict | None = None,
                       k: int = 100) -> StreamingQuery:
    writer = decode_events(topic).writeStream.foreachBatch(IntervalBoardSink(board_path, k))
    return start(writer, checkpoint, trigger or EVERY_5_SECONDS)


def read_interval_board(spark: SparkSession, board_path: str) -> DataFrame:
    return read_served_board(spark, board_path, "rank int, content_id string, play_count bigint").select("rank", "content_id", "play_count")
