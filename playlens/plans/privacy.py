"""Privacy budget jobs: the ledger, the audit table and per-user status."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import privacy as P
from playlens.operators.viewing import serve_histories
from playlens.plans.sqlparts import MINUTE_MS, play_windows_cte
from playlens.tables import BUDGET_REQUESTS, HISTORY_REQUESTS, PLAYBACK_EVENTS, read_table
from playlens.workspace import run_dir

STATUS_AS_OF = datetime(2026, 3, 3, 0, 0, 0, tzinfo=timezone.utc)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BUDGET_REQUESTS)


def budget_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant or denial of every request in time order per token, with balance and expiry."""
    return P.budget_ledger(requests(spark, base_dir))


# DuckDB: the ledger as a recursive query that walks each token's requests in order.
_LIVE = "(l.expires_at IS NOT NULL AND n.query_time <= l.expires_at)"
_BAL = f"(CASE WHEN {_LIVE} THEN l.remaining ELSE CAST(1.0 AS DOUBLE) END)"
_OK = f"({_BAL} >= CAST(0.1 AS DOUBLE))"

BUDGET_LEDGER_SQL = f"""WITH RECURSIVE req AS (
  SELECT request_id, user_token, query_time, endpoint,
         row_number() OVER (PARTITION BY user_token ORDER BY query_time, request_id) AS rn
  FROM budget_requests WHERE user_token IS NOT NULL AND query_time IS NOT NULL),
ledger(rn, request_id, user_token, query_time, endpoint, granted, remaining, expires_at) AS (
  SELECT rn, request_id, user_token, query_time, endpoint, true,
         CAST(1.0 AS DOUBLE) - CAST(0.1 AS DOUBLE), query_time + INTERVAL 24 HOUR
  FROM req WHERE rn = 1
  UNION ALL
  SELECT n.rn, n.request_id, n.user_token, n.query_time, n.endpoint, {_OK},
         CASE WHEN {_OK} THEN {_BAL} - CAST(0.1 AS DOUBLE) ELSE {_BAL} END,
         CASE WHEN {_OK} THEN n.query_time + INTERVAL 24 HOUR WHEN {_LIVE} THEN l.expires_at END
  FROM ledger l JOIN req n ON n.user_token = l.user_token AND n.rn = l.rn + 1)
SELECT request_id, user_token, query_time, endpoint, granted, remaining, expires_at FROM ledger"""


def privacy_budget_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ledger over all requests and writes the privacy audit table, read back."""
    audit = P.privacy_audit(P.budget_ledger(requests(spark, base_dir)))
    path = run_dir(spark, "privacy_audit") + "/audit"
    P.write_privacy_audit(audit, path)
    return P.read_privacy_audit(spark, path)


PRIVACY_BUDGET_JOB_SQL = f"""WITH ledger AS ({BUDGET_LEDGER_SQL})
SELECT request_id, user_token, query_time, endpoint,
       CASE WHEN granted THEN CAST(0.1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS budget_consumed, remaining
FROM ledger"""


def budget_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each token's budget as of 2026-03-03 00:00 UTC with the low and exhausted flags."""
    req = requests(spark, base_dir)
    ledger = P.budget_ledger(req.where(F.col("query_time") <= F.lit(STATUS_AS_OF)))
    tokens = req.where(F.col("user_token").isNotNull()).select("user_token").distinct()
    return P.budget_status(P.remaining_budget(ledger, tokens, STATUS_AS_OF))


BUDGET_STATUS_SQL = f"""WITH ledger AS ({BUDGET_LEDGER_SQL}),
tokens AS (SELECT DISTINCT user_token FROM budget_requests WHERE user_token IS NOT NULL),
last AS (
  SELECT user_token, arg_max(remaining, (query_time, request_id)) AS remaining,
         arg_max(expires_at, (query_time, request_id)) AS expires_at
  FROM ledger WHERE query_time <= TIMESTAMPTZ '2026-03-03 00:00:00+00' GROUP BY user_token),
bal AS (
  SELECT t.user_token,
         CASE WHEN l.expires_at >= TIMESTAMPTZ '2026-03-03 00:00:00+00' THEN l.remaining ELSE CAST(1.0 AS DOUBLE) END
           AS remaining_budget
  FROM tokens t LEFT JOIN last l ON l.user_token = t.user_token)
SELECT user_token, remaining_budget, CAST(0.1 AS DOUBLE) AS per_query_cost, CAST(1.0 AS DOUBLE) AS daily_budget,
       remaining_budget < 0.2 AS low, remaining_budget < 0.1 AS exhausted
FROM bal"""


def user_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's own history while budget remains, and the trending board once it is spent."""
    return serve_histories(read_table(spark, base_dir, HISTORY_REQUESTS), read_table(spark, base_dir, PLAYBACK_EVENTS))


_HISTORY_LEDGER = BUDGET_LEDGER_SQL.replace("FROM budget_requests", "FROM (SELECT *, '' AS endpoint FROM history_requests)")

USER_HISTORY_SQL = f"""WITH ledger AS ({_HISTORY_LEDGER}),
{play_windows_cte(MINUTE_MS)},
seen AS (
  SELECT request_id, content_id, count(*) AS plays, max(timestamp_ms) AS last_played_ms
  FROM ledger l JOIN playback_events e ON e.user_id_token = l.user_token AND e.timestamp_ms * 1000 < epoch_us(l.query_time)
  WHERE granted AND event_type = 'play' AND content_id IS NOT NULL GROUP BY ALL),
histories AS (
  SELECT request_id, list({{'content_id': content_id, 'plays': plays, 'last_played_ms': last_played_ms}}
                          ORDER BY last_played_ms DESC, content_id DESC) AS history
  FROM seen GROUP BY request_id),
latest AS (
  SELECT request_id, content_id, arg_max(play_count, we) AS play_count
  FROM ledger JOIN counts ON counts.window_end <= query_time WHERE NOT granted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY play_count DESC, content_id DESC) AS rank FROM latest),
boards AS (SELECT request_id, list({{'content_id': content_id, 'count': play_count}} ORDER BY rank) AS trending
           FROM ranked WHERE rank <= 10 GROUP BY request_id)
SELECT l.request_id, user_token, query_time, granted,
       CASE WHEN granted THEN coalesce(history, []) END AS history, CASE WHEN NOT granted THEN coalesce(trending, []) END AS trending
FROM ledger l LEFT JOIN histories h ON h.request_id = l.request_id LEFT JOIN boards b ON b.request_id = l.request_id"""
