"""Active users, live dashboard snapshots and the late-play replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import audience as U
from playlens.operators import lateness
from playlens.operators import trending as T
from playlens.operators.favourites import publish_favourites
from playlens.plans.sqlparts import MINUTE_MS, play_windows_cte, utc_ms
from playlens.sources.lasting import replace_partitions
from playlens.tables import PLAYBACK_EVENTS, read_table
from playlens.workspace import place_of, run_dir


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PLAYBACK_EVENTS)


def active_users_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per 5-minute window sliding by one minute."""
    return U.active_users_exact(events(spark, base_dir))


_ACTIVE_CTE = f"""active AS (
  SELECT ws, count(DISTINCT user_id_token) AS active_users FROM (
    SELECT user_id_token, unnest(range(m - 4 * {MINUTE_MS}, m + 1, {MINUTE_MS})) AS ws FROM (
      SELECT DISTINCT user_id_token, timestamp_ms - (((timestamp_ms % {MINUTE_MS}) + {MINUTE_MS}) % {MINUTE_MS}) AS m
      FROM playback_events WHERE timestamp_ms IS NOT NULL AND user_id_token IS NOT NULL))
  GROUP BY ws)"""

ACTIVE_USERS_EXACT_SQL = f"""WITH {_ACTIVE_CTE}
SELECT {utc_ms('ws')} AS window_start, {utc_ms(f'ws + {5 * MINUTE_MS}')} AS window_end, active_users FROM active"""


def active_users_sketch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per sliding window, merged from per-minute HLL sketches."""
    return U.active_users_sketch(events(spark, base_dir))


def live_metrics_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per-minute snapshots: the board's top ten and the users active in the last five minutes."""
    ev = events(spark, base_dir)
    return T.live_metrics(T.play_counts(ev, "1 minute"), U.active_users_exact(ev), k)


LIVE_METRICS_JOB_SQL = f"""WITH {play_windows_cte(MINUTE_MS)}, {_ACTIVE_CTE},
times AS (SELECT we AS t FROM counts UNION SELECT ws + {5 * MINUTE_MS} FROM active),
latest AS (
  SELECT t, content_id, arg_max(play_count, we) AS play_count
  FROM times JOIN counts ON counts.we <= times.t GROUP BY t, content_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY play_count DESC, content_id DESC) AS rank FROM latest),
boards AS (
  SELECT t, list({{'content_id': content_id, 'count': play_count}} ORDER BY rank) AS trending
  FROM ranked WHERE rank <= 10 GROUP BY t)
SELECT {utc_ms('times.t')} AS snapshot_time,
       coalesce(boards.trending, []) AS trending,
       coalesce(active.active_users, 0) AS active_users
FROM times LEFT JOIN boards ON boards.t = times.t
LEFT JOIN active ON active.ws + {5 * MINUTE_MS} = times.t"""


def late_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays a 5-second watermark drops when events are replayed in arrival order."""
    return lateness.late_plays(events(spark, base_dir))


LATE_PLAYS_SQL = """WITH seen AS (
  SELECT *, max(timestamp_ms) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
         AS watermark_ms
  FROM playback_events)
SELECT event_id, content_id, timestamp_ms, arrival_ms, watermark_ms FROM seen
WHERE event_type = 'play' AND content_id IS NOT NULL AND timestamp_ms IS NOT NULL
  AND timestamp_ms - (((timestamp_ms % 60000) + 60000) % 60000) + 60000 <= watermark_ms"""


def audience_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays, viewers and the leading title of each day, by region and device and in total."""
    return U.audience_report(events(spark, base_dir))


AUDIENCE_REPORT_SQL = """WITH plays AS (
  SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day, region, device_type, content_id, user_id_token
  FROM playback_events WHERE event_type = 'play' AND content_id IS NOT NULL AND timestamp_ms IS NOT NULL),
titles AS (
  SELECT day, grouping(region) = 1 AS all_regions, grouping(device_type) = 1 AS all_devices, region, device_type, content_id,
         count(*) AS plays
  FROM plays GROUP BY GROUPING SETS ((day, region, device_type, content_id), (day, region, content_id),
                                     (day, device_type, content_id), (day, content_id))),
leaders AS (
  SELECT day, all_regions, all_devices, region, device_type, arg_max(content_id, (plays, content_id)) AS top_content,
         max(plays) AS top_plays
  FROM titles GROUP BY ALL),
levels AS (
  SELECT day, grouping(region) = 1 AS all_regions, grouping(device_type) = 1 AS all_devices, region, device_type,
         count(*) AS plays, count(DISTINCT user_id_token) AS viewers
  FROM plays GROUP BY GROUPING SETS ((day, region, device_type), (day, region), (day, device_type), (day)))
SELECT l.day, l.all_regions, l.all_devices, l.region, l.device_type, l.plays, l.viewers, t.top_content, t.top_plays
FROM levels l JOIN leaders t ON (l.day, l.all_regions, l.all_devices) = (t.day, t.all_regions, t.all_devices)
  AND l.region IS NOT DISTINCT FROM t.region AND l.device_type IS NOT DISTINCT FROM t.device_type"""


def returning_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores a summary of each hour's viewers, and estimates from these how many had been there before."""
    path = run_dir(spark, "hourly_viewers") + "/hours"
    replace_partitions(U.hourly_viewers(events(spark, base_dir)).withColumn("day", F.to_date("hour_start")), path, "day")
    return U.returning_viewers(spark.read.parquet(path))


RETURNING_VIEWERS_SQL = """WITH seen AS (
  SELECT DISTINCT timestamp_ms // 3600000 AS h, user_id_token AS u FROM playback_events WHERE timestamp_ms IS NOT NULL AND user_id_token IS NOT NULL)
SELECT epoch_ms(a.h * 3600000) AT TIME ZONE 'UTC' AS hour_start, count(*) AS viewers, count(b.u) AS from_hour_before, count(d.u) AS from_day_before
FROM seen a LEFT JOIN seen b ON b.u = a.u AND b.h = a.h - 1 LEFT JOIN seen d ON d.u = a.u AND d.h = a.h - 24 GROUP BY a.h"""


def private_favourites_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes each day's favourite titles with noise; days that were published before keep their numbers."""
    return publish_favourites(events(spark, base_dir), place_of(spark, "favourites", base_dir))
