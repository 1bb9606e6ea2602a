"""Request-log and question-log jobs: latency gates, intents, tokens, tool results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import latency as L
from playlens.operators import questions as Q
from playlens.operators import trending as T
from playlens.plans.anomalies import ANOMALY_LOG_CTE, anomaly_log
from playlens.plans.sqlparts import MINUTE_MS, play_windows_cte
from playlens.sources.lasting import replace_partitions
from playlens.tables import PLAYBACK_EVENTS, QUESTIONS, REQUEST_LOG, read_table
from playlens.workspace import run_dir

SALT = "test-salt"


def latency_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint, the rank-rounded 99th-percentile latency and whether it is under 0.5 s."""
    return L.latency_gate(read_table(spark, base_dir, REQUEST_LOG), 0.99, 0.5)


LATENCY_GATE_JOB_SQL = """WITH s AS (
  SELECT endpoint, latency_s, row_number() OVER (PARTITION BY endpoint ORDER BY latency_s) AS pos,
         count(*) OVER (PARTITION BY endpoint) AS n
  FROM request_log WHERE latency_s IS NOT NULL)
SELECT endpoint, n AS samples, latency_s AS p99_s, latency_s < 0.5 AS passes
FROM s WHERE pos = greatest(1, least(n, CAST(round_even(n * 0.99, 0) AS BIGINT)))"""


def latency_p99_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 99th-percentile latency per endpoint from a quantile summary."""
    return L.latency_p99_approx(read_table(spark, base_dir, REQUEST_LOG))


def latency_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores a summary of each minute's latencies, and gates every trailing hour from these."""
    path = run_dir(spark, "latency_summaries") + "/minutes"
    summaries = L.latency_summaries(read_table(spark, base_dir, REQUEST_LOG))
    replace_partitions(summaries.withColumn("day", F.to_date("minute")), path, "day")
    return L.latency_history(spark.read.parquet(path).drop("day"))


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUESTIONS)


def question_intent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant's intent of every logged question."""
    return Q.label_intents(questions(spark, base_dir)).select("question_id", "intent")


# DuckDB lower-cases by simple case mapping; the dotted capital I is expanded
# first so that it lower-cases to i plus a combining dot, as in full mapping.
_INTENT = """CASE
    WHEN contains(lq, 'trending') OR contains(lq, 'top') THEN 'fetch_trending'
    WHEN contains(lq, 'anomaly') OR contains(lq, 'drop') THEN 'detect_anomaly'
    ELSE 'unknown' END"""
_LABELLED = f"""labelled AS (
  SELECT *, {_INTENT} AS intent
  FROM (SELECT *, lower(replace(question, 'İ', 'i' || chr(775))) AS lq FROM questions))"""

QUESTION_INTENT_JOB_SQL = f"WITH {_LABELLED} SELECT question_id, intent FROM labelled"


def intent_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many logged questions fall under each intent."""
    return Q.intent_summary(Q.label_intents(questions(spark, base_dir)))


INTENT_SUMMARY_SQL = f"WITH {_LABELLED} SELECT intent, count(*) AS questions FROM labelled GROUP BY intent"


def tokenize_question_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The question log with raw account ids replaced by salted SHA-256 tokens."""
    tokenized = Q.tokenize_users(questions(spark, base_dir), "user_id", SALT)
    return tokenized.select("question_id", "asked_at", "user_token", "question")


TOKENIZE_QUESTION_USERS_SQL = """SELECT question_id, asked_at, sha256('test-salt' || user_id) AS user_token, question
FROM questions"""


def question_tool_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each labelled question, the board or the recent alerts at the time it was asked."""
    labelled = Q.label_intents(questions(spark, base_dir))
    counts = T.play_counts(read_table(spark, base_dir, PLAYBACK_EVENTS), "1 minute")
    return Q.tool_results(labelled, counts, anomaly_log(spark, base_dir))


QUESTION_TOOL_RESULTS_SQL = f"""WITH {_LABELLED}, {play_windows_cte(MINUTE_MS)}, {ANOMALY_LOG_CTE},
asked AS (SELECT question_id, intent, asked_at FROM labelled WHERE intent <> 'unknown'),
latest AS (
  SELECT a.question_id, c.content_id, arg_max(c.play_count, c.we) AS play_count
  FROM asked a JOIN counts c ON c.we <= epoch_ms(a.asked_at)
  WHERE a.intent = 'fetch_trending' GROUP BY a.question_id, c.content_id),
tr AS (
  SELECT question_id, list({{'content_id': content_id, 'count': play_count}} ORDER BY play_count DESC, content_id DESC)[1:10] AS trending
  FROM latest GROUP BY question_id),
seen AS (
  SELECT a.question_id, l.content_id, l.drop_percent, l.detected_at, l.anomaly_id,
         row_number() OVER (PARTITION BY a.question_id ORDER BY l.detected_at DESC, l.anomaly_id) AS rank
  FROM asked a JOIN log l ON l.detected_at > a.asked_at - INTERVAL 1 HOUR AND l.detected_at <= a.asked_at
  WHERE a.intent = 'detect_anomaly'),
an AS (
  SELECT question_id, list({{'content_id': content_id, 'drop_percent': drop_percent}} ORDER BY rank) AS anomalies
  FROM seen WHERE rank <= 5 GROUP BY question_id)
SELECT a.question_id, a.intent,
       CASE WHEN a.intent = 'fetch_trending' THEN coalesce(tr.trending, []) END AS trending,
       CASE WHEN a.intent = 'detect_anomaly' THEN coalesce(an.anomalies, []) END AS anomalies
FROM asked a LEFT JOIN tr ON tr.question_id = a.question_id LEFT JOIN an ON an.question_id = a.question_id"""
