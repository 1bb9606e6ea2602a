"""Trending jobs: play counts, per-window rankings, boards and the leader chart."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.events import hour_bucket
from playlens.operators import trending as T
from playlens.plans.sqlparts import HOUR_MS, MINUTE_MS, floor_ms, play_windows_cte, utc_ms
from playlens.sources.sinks import (
    read_served_board,
    read_trending_history,
    write_board_version,
    write_trending_history,
)
from playlens.tables import PLAYBACK_EVENTS, read_table
from playlens.workspace import run_dir

BOARD_AS_OF = datetime(2026, 3, 3, 12, 0, 0, tzinfo=timezone.utc)
BOARD_MAX_AGE_MINUTES = 10
LOOKUP_TITLES = ["vid_0117", "vid_0001", "vid_0240", "vid_9999", "VID_0117", " vid_0117"]


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PLAYBACK_EVENTS)


def minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.play_counts(events(spark, base_dir), "1 minute")


def filter_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed events whose type is exactly 'play', rows unchanged."""
    return T.filter_plays(events(spark, base_dir))


FILTER_PLAYS_SQL = "SELECT * FROM playback_events WHERE event_type = 'play'"


def with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed event with its event time derived from epoch milliseconds."""
    return T.with_event_time(events(spark, base_dir))


WITH_EVENT_TIME_SQL = f"SELECT *, {utc_ms('timestamp_ms')} AS event_time FROM playback_events"


def play_counts_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per title per 1-minute event-time window."""
    return minute_counts(spark, base_dir)


PLAY_COUNTS_MINUTE_SQL = f"""WITH {play_windows_cte(MINUTE_MS)}
SELECT content_id, window_start, window_end, play_count FROM counts"""


def play_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per title per whole UTC hour."""
    return T.play_counts(events(spark, base_dir), "1 hour")


PLAY_COUNTS_HOURLY_SQL = f"""WITH {play_windows_cte(HOUR_MS)}
SELECT content_id, window_start, window_end, play_count FROM counts"""


def top_per_minute(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most-played titles of each 1-minute window."""
    return T.top_per_window(minute_counts(spark, base_dir), k)


TOP_PER_MINUTE_SQL = f"""WITH {play_windows_cte(MINUTE_MS)}
SELECT window_start, window_end, rank, content_id, play_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY play_count DESC, content_id DESC) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 100"""


def _arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.interval_counts(events(spark, base_dir), "5 seconds")


def interval_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per title per 5-second arrival interval, event time ignored."""
    return _arrival_counts(spark, base_dir)


_ARRIVAL_CTE = f"""counts AS (
  SELECT content_id, ws, {utc_ms('ws')} AS interval_start, {utc_ms('ws + 5000')} AS interval_end,
         count(*) AS play_count
  FROM (SELECT content_id, {floor_ms('arrival_ms', 5000)} AS ws FROM playback_events
        WHERE event_type = 'play' AND content_id IS NOT NULL)
  GROUP BY content_id, ws)"""

INTERVAL_COUNTS_SQL = f"""WITH {_ARRIVAL_CTE}
SELECT content_id, interval_start, interval_end, play_count FROM counts"""


def top_per_arrival_interval(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most-played titles of each 5-second arrival interval."""
    return T.top_per_window(_arrival_counts(spark, base_dir), k, "interval_start", "interval_end")


TOP_PER_ARRIVAL_INTERVAL_SQL = f"""WITH {_ARRIVAL_CTE}
SELECT interval_start, interval_end, rank, content_id, play_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY play_count DESC, content_id DESC) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 100"""


def interval_board_final(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The replace-mode board after all arrival intervals, written as the served board."""
    last = T.latest_plays(events(spark, base_dir), 5_000, time_col="arrival_ms")
    board = T.final_interval_board(T.interval_counts(last, "5 seconds"), k)
    path = run_dir(spark, "interval_board") + "/board"
    write_board_version(board, path, 0)
    return read_served_board(spark, path).select("content_id", "play_count", "interval_end")


INTERVAL_BOARD_FINAL_SQL = f"""WITH {_ARRIVAL_CTE}
SELECT content_id, play_count, interval_end FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY play_count DESC, content_id DESC) AS rank
  FROM counts WHERE ws = (SELECT max(ws) FROM counts)) WHERE rank <= 100"""


def leader_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top title and count of the latest 21 one-minute snapshots."""
    return T.leader_series(T.play_counts(T.latest_plays(events(spark, base_dir), MINUTE_MS, 21), "1 minute"), 21)


LEADER_SERIES_SQL = f"""WITH {play_windows_cte(MINUTE_MS)},
snaps AS (SELECT unnest(range((SELECT max(we) FROM counts) - 20 * 60000, (SELECT max(we) FROM counts) + 1, 60000)) AS t),
tops AS (SELECT we, arg_max(content_id, (play_count, content_id)) AS top_content, max(play_count) AS play_count
         FROM counts GROUP BY we)
SELECT {utc_ms('t')} AS snapshot_time, coalesce(top_content, 'none') AS top_content,
       coalesce(play_count, 0) AS play_count
FROM snaps LEFT JOIN tops ON tops.we = snaps.t"""


def trending_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfills the per-minute history partitioned by hour bucket and reads it back."""
    counts = minute_counts(spark, base_dir).select(
        "content_id", hour_bucket("window_start").alias("date_hour"), "window_end", "play_count"
    )
    path = run_dir(spark, "trending_history") + "/history"
    write_trending_history(counts, path)
    return read_trending_history(spark, path)


TRENDING_HISTORY_SQL = f"""WITH {play_windows_cte(MINUTE_MS)}
SELECT content_id, strftime(epoch_ms(ws), '%Y-%m-%d-%H') AS date_hour, window_end, play_count FROM counts"""


def leaderboard_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title's count in its own latest 1-minute window."""
    return T.latest_scores(minute_counts(spark, base_dir)).select("content_id", "play_count", "window_end")


_BOARD_CTE = f"""{play_windows_cte(MINUTE_MS)},
board AS (SELECT content_id, arg_max(play_count, we) AS play_count, max(window_end) AS window_end
          FROM counts GROUP BY content_id)"""

LEADERBOARD_UPSERT_SQL = f"""WITH {_BOARD_CTE}
SELECT content_id, play_count, window_end FROM board"""


def leaderboard_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The board at 2026-03-03 12:00 UTC without titles idle for over 10 minutes."""
    # Only plays of windows that can be on the board are read: one minute before the oldest window end, to the end.
    until = int(BOARD_AS_OF.timestamp() * 1000)
    since = until - BOARD_MAX_AGE_MINUTES * MINUTE_MS - MINUTE_MS
    recent = events(spark, base_dir).where((F.col("timestamp_ms") >= since) & (F.col("timestamp_ms") < until))
    return T.latest_scores(T.play_counts(recent, "1 minute"), BOARD_AS_OF, f"{BOARD_MAX_AGE_MINUTES} minutes").select(
        "content_id", "play_count", "window_end"
    )


LEADERBOARD_AS_OF_SQL = f"""WITH {play_windows_cte(MINUTE_MS)},
board AS (SELECT content_id, arg_max(play_count, we) AS play_count, max(window_end) AS window_end
          FROM counts WHERE window_end <= TIMESTAMPTZ '2026-03-03 12:00:00+00' GROUP BY content_id)
SELECT content_id, play_count, window_end FROM board
WHERE window_end >= TIMESTAMPTZ '2026-03-03 12:00:00+00' - INTERVAL 10 MINUTE"""


def top_trending(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten leading titles of the current board."""
    return T.top_trending(T.latest_scores(minute_counts(spark, base_dir)), k)


TOP_TRENDING_SQL = f"""WITH {_BOARD_CTE}
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, content_id DESC) AS INTEGER) AS rank,
       content_id, play_count
FROM board ORDER BY play_count DESC, content_id DESC LIMIT 10"""


def lookup_play_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board scores of a fixed list of requested titles, 0 when absent."""
    board = T.latest_scores(minute_counts(spark, base_dir))
    return T.lookup_play_counts(spark, board, LOOKUP_TITLES)


LOOKUP_PLAY_COUNTS_SQL = f"""WITH {_BOARD_CTE},
wanted AS (SELECT unnest(['vid_0117', 'vid_0001', 'vid_0240', 'vid_9999', 'VID_0117', ' vid_0117']) AS content_id)
SELECT w.content_id, coalesce(b.play_count, 0) AS play_count
FROM wanted w LEFT JOIN board b ON b.content_id = w.content_id"""

