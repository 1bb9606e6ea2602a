"""Drop detection jobs, alert messages and reads of the anomaly log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.events import LAST_MS, is_possible_time
from playlens.operators import anomalies as A
from playlens.operators import trending as T
from playlens.operators.breakdown import drop_breakdown
from playlens.plans.sqlparts import HOUR_MS, MINUTE_MS, play_windows_cte, utc_ms
from playlens.plans.topic import DECODE_EVENT_MESSAGES_SQL
from playlens.sources.decode import decode_events
from playlens.sources.sinks import read_table_latest, write_table
from playlens.sources.topic import landed_topic
from playlens.tables import ALERT_MESSAGES, BUSY_MESSAGES, PLAYBACK_EVENTS, read_table
from playlens.workspace import run_dir

RECENT_AS_OF = datetime(2026, 3, 3, 18, 0, 0, tzinfo=timezone.utc)


def _counts(spark: SparkSession, base_dir: str, window: str) -> DataFrame:
    return T.play_counts(read_table(spark, base_dir, PLAYBACK_EVENTS), window)


def trailing_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each title's last five non-empty minute counts, including the current one."""
    b = A.trailing_baseline(_counts(spark, base_dir, "1 minute"))
    return b.select("content_id", "window_end", "play_count", "baseline")


def _baseline_cte(width_ms: int) -> str:
    return f"""{play_windows_cte(width_ms)},
b AS (SELECT content_id, we, window_end, play_count,
        count(*) OVER w AS n, sum(play_count) OVER w AS s
      FROM counts WINDOW w AS (PARTITION BY content_id ORDER BY we ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))"""


TRAILING_BASELINE_SQL = f"""WITH {_baseline_cte(MINUTE_MS)}
SELECT content_id, window_end, play_count, CASE WHEN n = 5 THEN CAST(s AS DOUBLE) / 5 END AS baseline FROM b"""


def drop_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute counts below 40% of their trailing five-count mean."""
    return A.drop_anomalies(_counts(spark, base_dir, "1 minute"))


def drop_anomalies_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drop detector over hourly counts."""
    return A.drop_anomalies(_counts(spark, base_dir, "1 hour"))


def _drops_sql(width_ms: int) -> str:
    # The id column is a hash in the job; here it is left out of the comparison
    # by computing the same SHA-256 over the same key text.
    return f"""WITH {_baseline_cte(width_ms)},
d AS (SELECT content_id, we, window_end, play_count, CAST(s AS DOUBLE) / 5 AS base FROM b WHERE n = 5)
SELECT {_uuid_of_hash("sha256(content_id || chr(31) || CAST(we AS VARCHAR))")} AS anomaly_id,
       content_id, window_end, play_count, round((1 - play_count / base) * 100, 1) AS drop_percent
FROM d WHERE play_count < base * 0.4"""


def _uuid_of_hash(h: str) -> str:
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


DROP_ANOMALIES_SQL = _drops_sql(MINUTE_MS)
DROP_ANOMALIES_HOURLY_SQL = _drops_sql(HOUR_MS)


def anomaly_alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected drops as JSON alert messages, written to an alert folder and read back."""
    messages = A.alert_messages(A.drop_anomalies(_counts(spark, base_dir, "1 minute")))
    path = run_dir(spark, "alert_messages") + "/alerts"
    write_table(messages, path)
    return read_table_latest(spark, path)


ANOMALY_ALERT_MESSAGES_SQL = f"""WITH drops AS ({DROP_ANOMALIES_SQL})
SELECT content_id, epoch_ms(window_end) AS window_end_ms,
       json_object('anomaly_id', anomaly_id, 'content_id', content_id, 'drop_percent', drop_percent,
                   'window_end', epoch_ms(window_end))::VARCHAR AS value
FROM drops"""


def anomaly_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anomaly log rebuilt in batch from the whole alert topic.

    It holds the rows the streaming ingest keeps, so it serves backfills after
    a lost log and checks of the stream.
    """
    return A.resolve_log(A.decode_alerts(landed_topic(spark, base_dir, ALERT_MESSAGES)))


# DuckDB: the anomaly log from the alert topic, as the ingest job keeps it.
ANOMALY_LOG_CTE = """alerts AS (
  SELECT partition, "offset", broker_ts,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS obj
  FROM alert_messages),
accepted AS (
  SELECT CASE WHEN json_type(obj, '$.anomaly_id') = 'VARCHAR' THEN json_extract_string(obj, '$.anomaly_id')
              ELSE 'generated-' || partition || '-' || "offset" END AS anomaly_id,
         json_extract_string(obj, '$.content_id') AS content_id,
         broker_ts AS detected_at,
         CAST(json_extract(obj, '$.drop_percent') AS DOUBLE) AS drop_percent,
         epoch_ms(CAST(json_extract(obj, '$.window_end') AS BIGINT)) AT TIME ZONE 'UTC' AS window_end,
         false AS resolved, partition, "offset"
  FROM alerts
  WHERE obj IS NOT NULL AND json_type(obj, '$.content_id') = 'VARCHAR'
    AND json_type(obj, '$.drop_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(obj, '$.window_end') IN ('BIGINT', 'UBIGINT')),
log AS (
  SELECT anomaly_id,
         arg_max(content_id, (detected_at, partition, "offset")) AS content_id,
         max(detected_at) AS detected_at,
         arg_max(drop_percent, (detected_at, partition, "offset")) AS drop_percent,
         arg_max(window_end, (detected_at, partition, "offset")) AS window_end,
         false AS resolved
  FROM accepted GROUP BY anomaly_id)"""

ANOMALY_LOG_SQL = f"WITH {ANOMALY_LOG_CTE} SELECT * FROM log"


def recent_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five alerts detected in the hour before 2026-03-03 18:00 UTC."""
    return A.recent_anomalies(anomaly_log(spark, base_dir), RECENT_AS_OF, "1 hour", 5)


RECENT_ANOMALIES_SQL = f"""WITH {ANOMALY_LOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, anomaly_id) AS INTEGER) AS rank, content_id, drop_percent
FROM log
WHERE detected_at > TIMESTAMPTZ '2026-03-03 18:00:00+00' - INTERVAL 1 HOUR
  AND detected_at <= TIMESTAMPTZ '2026-03-03 18:00:00+00'
ORDER BY detected_at DESC, anomaly_id LIMIT 5"""


def list_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most recently detected alerts for the dashboard."""
    return A.list_anomalies(anomaly_log(spark, base_dir), 20)


LIST_ANOMALIES_SQL = f"""WITH {ANOMALY_LOG_CTE}
SELECT anomaly_id, content_id,
       strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(detected_at) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(detected_at) % 1000000 AS VARCHAR), 6, '0') END AS detected_at,
       drop_percent, resolved
FROM log ORDER BY log.detected_at DESC, anomaly_id LIMIT 20"""


# DuckDB: the events of the busy evening whose times are possible, and the drops among their minute counts.
_BUSY = f"""events AS (SELECT * FROM ({DECODE_EVENT_MESSAGES_SQL.replace("event_messages", "busy_messages")}) WHERE timestamp_ms BETWEEN 0 AND {LAST_MS})"""
_BUSY_DROPS = f"""{_BUSY},
plays AS (SELECT *, timestamp_ms // 60000 * 60000 + 60000 AS we FROM events WHERE event_type = 'play'),
minutes AS (SELECT content_id, we, count(*) AS c FROM plays GROUP BY ALL)"""
_SPAN = "PARTITION BY content_id ORDER BY we ROWS BETWEEN 4 PRECEDING AND CURRENT ROW"

ALERT_LIFECYCLE_SQL = f"""WITH {_BUSY_DROPS},
closed AS (SELECT * FROM minutes WHERE we <= (SELECT max(timestamp_ms) - 5000 FROM events)),
spans AS (SELECT *, count(*) OVER w AS n, CAST(sum(c) OVER w AS DOUBLE) / 5 AS base FROM closed WINDOW w AS ({_SPAN})),
alerts AS (SELECT * FROM spans WHERE n = 5 AND c < base * 0.4),
ends AS (SELECT a.content_id, a.we, min(b.we) AS resolved FROM alerts a JOIN closed b ON b.content_id = a.content_id AND b.we > a.we AND b.c >= a.base * 0.4 GROUP BY ALL)
SELECT {_uuid_of_hash("sha256(a.content_id || chr(31) || CAST(a.we AS VARCHAR))")} AS anomaly_id, a.content_id, {utc_ms("a.we")} AS window_end,
       round((1 - c / base) * 100, 1) AS drop_percent, resolved IS NOT NULL AS resolved, {utc_ms("resolved")} AS resolved_at
FROM alerts a LEFT JOIN ends e ON e.content_id = a.content_id AND e.we = a.we"""


def drop_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plays of each drop on the busy evening by region and by device."""
    return drop_breakdown(decode_events(landed_topic(spark, base_dir, BUSY_MESSAGES)).where(is_possible_time()))


DROP_BREAKDOWN_SQL = f"""WITH {_BUSY_DROPS},
spans AS (SELECT *, count(*) OVER w AS n, sum(c) OVER w AS s, min(we) OVER w AS first FROM minutes WINDOW w AS ({_SPAN})),
alerts AS (SELECT * FROM spans WHERE n = 5 AND c < CAST(s AS DOUBLE) / 5 * 0.4),
lost AS (
  SELECT a.content_id, a.we, s, c, dimension, CASE dimension WHEN 'region' THEN region ELSE device_type END AS value,
         count(*) AS usual, count(*) FILTER (p.we = a.we) AS plays
  FROM alerts a JOIN plays p ON p.content_id = a.content_id AND p.we BETWEEN a.first AND a.we
  CROSS JOIN (VALUES ('region'), ('device_type')) d(dimension) GROUP BY ALL)
SELECT content_id, {utc_ms("we")} AS window_end, dimension, value, plays, usual / 5 AS usual_plays,
       (usual / 5 - plays) / (CAST(s AS DOUBLE) / 5 - c) AS lost_share
FROM lost"""
