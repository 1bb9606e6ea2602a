"""Streaming jobs run to the end of their input.

Each function streams a table of the folder with an ``availableNow`` trigger,
so the live job's plan runs over everything available, then returns what the
job wrote, read back. The same job functions in ``playlens.streaming`` run
continuously with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.topic import landed_topic
from playlens.streaming import alerts as SR
from playlens.streaming import anomalies as SA
from playlens.streaming import budget as SB
from playlens.streaming import counts as SC
from playlens.streaming import interval_board as SI
from playlens.streaming import landing as SL
from playlens.streaming import trending as ST
from playlens.streaming.runner import AVAILABLE_NOW, run_to_end, start_file_sink
from playlens.tables import ALERT_MESSAGES, BUDGET_REQUESTS, BUSY_MESSAGES, EVENT_MESSAGES, PLAYBACK_EVENTS, stream_table
from playlens.workspace import run_dir


def stream_play_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute play counts emitted once per closed window by a 5-second watermark."""
    root = run_dir(spark, "stream_play_counts")
    counts = SC.stream_play_counts(stream_table(spark, base_dir, PLAYBACK_EVENTS))
    run_to_end(start_file_sink(counts, f"{root}/counts", f"{root}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/counts")


def stream_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding-window active-user estimates from HLL sketches in streaming state."""
    root = run_dir(spark, "stream_active_users")
    events = stream_table(spark, base_dir, PLAYBACK_EVENTS)
    run_to_end(SC.run_active_users(events, f"{root}/active", f"{root}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/active")


def trending_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw topic to minute counts, an hour-partitioned history and the upsert board."""
    root = run_dir(spark, "trending_stream")
    topic = landed_topic(spark, base_dir, EVENT_MESSAGES, streaming=True)
    run_to_end(ST.run_trending_pipeline(topic, f"{root}/history", f"{root}/board", f"{root}/checkpoint", AVAILABLE_NOW))
    return ST.read_history(spark, f"{root}/history")


def anomaly_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw topic through minute counts and the live drop detector; alerts published and logged."""
    root = run_dir(spark, "anomaly_stream")
    topic = landed_topic(spark, base_dir, EVENT_MESSAGES, streaming=True)
    run_to_end(SA.run_anomaly_pipeline(topic, f"{root}/alerts", f"{root}/log", f"{root}/checkpoint", AVAILABLE_NOW))
    return SA.read_alerts(spark, f"{root}/alerts").select(
        "anomaly_id", "content_id", "window_end", "play_count", "drop_percent"
    )


def alert_lifecycle_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops published to the alert topic and logged from there, each resolved once its title recovers."""
    root = run_dir(spark, "alert_lifecycle")
    topic = landed_topic(spark, base_dir, BUSY_MESSAGES, streaming=True)
    run_to_end(SR.publish_alerts(topic, f"{root}/topic", f"{root}/publisher", AVAILABLE_NOW))
    run_to_end(SR.log_alerts(spark, f"{root}/topic", f"{root}/log", f"{root}/logger", AVAILABLE_NOW))
    log = SR.read_alert_log(spark, f"{root}/log")
    return log.select("anomaly_id", "content_id", "window_end", "drop_percent", "resolved", "resolved_at")


def anomaly_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert topic consumed from the earliest offset into the anomaly log."""
    root = run_dir(spark, "anomaly_log")
    topic = landed_topic(spark, base_dir, ALERT_MESSAGES, streaming=True)
    run_to_end(SA.run_log_ingest(topic, f"{root}/log", f"{root}/checkpoint", AVAILABLE_NOW))
    return SA.read_log(spark, f"{root}/log")


def land_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw event topic landed as typed events, with a quarantine of the rest."""
    root = run_dir(spark, "landing")
    topic = landed_topic(spark, base_dir, EVENT_MESSAGES, streaming=True)
    run_to_end(SL.run_landing(topic, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint", AVAILABLE_NOW))
    return SL.read_typed(spark, f"{root}/typed")


def interval_board_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replace-mode board served after the stream's last interval with plays."""
    root = run_dir(spark, "interval_board_stream")
    topic = landed_topic(spark, base_dir, EVENT_MESSAGES, streaming=True)
    run_to_end(SI.run_interval_board(topic, f"{root}/board", f"{root}/checkpoint", AVAILABLE_NOW))
    return SI.read_interval_board(spark, f"{root}/board")


def privacy_budget_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget requests decided as the event-time watermark passes them."""
    root = run_dir(spark, "budget_stream")
    requests = stream_table(spark, base_dir, BUDGET_REQUESTS)
    run_to_end(SB.run_budget_stream(requests, f"{root}/audit", f"{root}/checkpoint", AVAILABLE_NOW))
    return SB.read_decisions(spark, f"{root}/audit")
