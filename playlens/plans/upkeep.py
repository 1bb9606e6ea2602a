"""Jobs that keep the service's stored tables right: events, the lasting history and board, the topic's archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.events import utc_day
from playlens.operators.archive import compared_messages, damaged_ranges, repaired_archive, skipped_offsets
from playlens.operators.cleaning import first_deliveries
from playlens.operators.closing import closed_tokens, removed_rows, without_closed
from playlens.operators.refresh import HistoryStore, refresh_days
from playlens.sources.lasting import replace_partitions
from playlens.sources.topic import landed_topic
from playlens.tables import (
    ARCHIVED_MESSAGES, BUDGET_REQUESTS, BUSY_MESSAGES, CLOSED_ACCOUNTS, EVENT_MESSAGES, HISTORY_REQUESTS, PLAYBACK_EVENTS, read_table,
)
from playlens.workspace import run_dir


def clean_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes each event once, as first delivered, by the day of its first delivery."""
    path = run_dir(spark, "clean_events") + "/events"
    events = first_deliveries(read_table(spark, base_dir, PLAYBACK_EVENTS))
    replace_partitions(events.withColumn("arrival_day", utc_day("arrival_ms")), path, "arrival_day")
    return spark.read.parquet(path).drop("arrival_day")


_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ("arrival_ms", "event_type", "user_id_token", "content_id", "timestamp_ms", "region", "device_type"))

CLEAN_EVENTS_SQL = f"""SELECT event_id, event_type, user_id_token, content_id, timestamp_ms, region, device_type, arrival_ms, deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries, row_number() OVER (PARTITION BY event_id ORDER BY {_ORDER}) AS place
      FROM playback_events)
WHERE place = 1"""


def history_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brings a new history and board up to date day by day, and returns what each day changed."""
    store = HistoryStore(spark, run_dir(spark, "history_refresh"))
    return refresh_days(store, read_table(spark, base_dir, PLAYBACK_EVENTS))


HISTORY_REFRESH_SQL = """WITH plays AS (
  SELECT content_id, timestamp_ms // 60000 AS minute, CAST(epoch_ms(arrival_ms) AS DATE) AS run_day
  FROM playback_events WHERE event_type = 'play' AND content_id IS NOT NULL AND timestamp_ms IS NOT NULL),
added AS (SELECT content_id, minute, run_day, count(*) AS plays FROM plays GROUP BY ALL),
windows AS (SELECT *, min(run_day) OVER (PARTITION BY content_id, minute) AS first_day FROM added),
titles AS (SELECT content_id, min(run_day) AS first_day FROM plays GROUP BY content_id),
days AS (SELECT DISTINCT CAST(epoch_ms(arrival_ms) AS DATE) AS run_day FROM playback_events)
SELECT run_day,
       CAST((SELECT coalesce(sum(plays), 0) FROM windows w WHERE w.run_day = d.run_day) AS BIGINT) AS plays,
       (SELECT count(*) FROM windows w WHERE w.run_day = d.run_day AND first_day = d.run_day) AS new_windows,
       (SELECT count(*) FROM windows w WHERE w.run_day = d.run_day AND first_day < d.run_day) AS restated_windows,
       (SELECT count(*) FROM windows w WHERE w.run_day = first_day AND first_day <= d.run_day) AS history_rows,
       (SELECT count(*) FROM titles t WHERE first_day <= d.run_day) AS board_titles
FROM days d"""


def repair_archive(topic: DataFrame, archive: DataFrame, path: str) -> DataFrame:
    """Writes the repaired archive to ``path``, by topic partition, and returns the damaged ranges."""
    compared = compared_messages(topic, archive).checkpoint()
    replace_partitions(repaired_archive(compared, archive), path, "partition")
    return damaged_ranges(compared)


def archive_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mends the archive of the busy evening's topic and reports every damaged range."""
    archive = read_table(spark, base_dir, ARCHIVED_MESSAGES)
    return repair_archive(landed_topic(spark, base_dir, BUSY_MESSAGES), archive, run_dir(spark, "archive_repair") + "/archive")


ARCHIVE_REPAIR_SQL = """WITH topic AS (SELECT DISTINCT ON (partition, "offset") partition, "offset" AS o, value FROM busy_messages),
messages AS (
  SELECT t.partition, o, count(a.partition) AS copies, count(*) FILTER (a.partition IS NOT NULL AND a.value IS NOT DISTINCT FROM t.value) AS exact
  FROM topic t LEFT JOIN archived_messages a ON a.partition = t.partition AND a."offset" = o GROUP BY ALL),
placed AS (
  SELECT *, CASE WHEN copies = 0 THEN 'missing' WHEN exact = 0 THEN 'altered' WHEN copies > 1 THEN 'repeated' END AS damage,
         row_number() OVER (PARTITION BY partition ORDER BY o) AS pos
  FROM messages),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY partition, damage ORDER BY o) AS run FROM placed WHERE damage IS NOT NULL)
SELECT partition, damage, min(o) AS first_offset, max(o) AS last_offset, count(*) AS messages, CAST(sum(copies) AS BIGINT) AS copies
FROM runs GROUP BY partition, damage, run"""


def skipped_topic_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranges of offsets that are missing between the messages of the raw event topic."""
    return skipped_offsets(landed_topic(spark, base_dir, EVENT_MESSAGES))


SKIPPED_OFFSETS_SQL = """SELECT partition, o + 1 AS first_offset, following - 1 AS last_offset
FROM (SELECT partition, "offset" AS o, lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS following
      FROM (SELECT DISTINCT partition, "offset" FROM event_messages))
WHERE following > o + 1"""


def purge_accounts(closures: DataFrame, events: DataFrame, budget: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Writes the three tables without the rows of closed accounts to ``folder``, and returns how many each account had.

    The tables given stay as they are, so a purge that was interrupted is simply run again.
    """
    closed = closed_tokens(closures).checkpoint()
    tables = {PLAYBACK_EVENTS: (events, "user_id_token", utc_day("arrival_ms")), BUDGET_REQUESTS: (budget, "user_token", F.to_date("query_time")),
              HISTORY_REQUESTS: (history, "user_token", F.to_date("query_time"))}
    for name, (rows, token, day) in tables.items():
        replace_partitions(without_closed(rows, closed, token).withColumn("day", day), f"{folder}/{name}.parquet", "day")
    named = {"events": PLAYBACK_EVENTS, BUDGET_REQUESTS: BUDGET_REQUESTS, HISTORY_REQUESTS: HISTORY_REQUESTS}
    return removed_rows({name: tables[table][:2] for name, table in named.items()}, closed)


def purge_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removes closed accounts from the landed events and both logs of requests."""
    tables = [read_table(spark, base_dir, name) for name in (CLOSED_ACCOUNTS, PLAYBACK_EVENTS, BUDGET_REQUESTS, HISTORY_REQUESTS)]
    return purge_accounts(*tables, run_dir(spark, "purge"))


PURGE_ACCOUNTS_SQL = """SELECT c.user_token,
  (SELECT count(*) FROM playback_events WHERE user_id_token = c.user_token) AS events,
  (SELECT count(*) FROM budget_requests b WHERE b.user_token = c.user_token) AS budget_requests,
  (SELECT count(*) FROM history_requests h WHERE h.user_token = c.user_token) AS history_requests
FROM (SELECT DISTINCT user_token FROM closed_accounts WHERE user_token IS NOT NULL) c"""
