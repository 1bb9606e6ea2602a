"""Questions typed into the assistant: intent labels, tokens and tool results.

The intent rule lower-cases the question with Unicode full case mapping
(locale independent) and matches substrings; the first rule wins:
'trending' or 'top' -> fetch_trending, else 'anomaly' or 'drop' ->
detect_anomaly, else unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.events import salted_token
from playlens.operators.ordered import count_at_or_before, positions
from playlens.operators.trending import boards_at
from playlens.workspace import materialize

TRENDING_WORDS = ("trending", "top")
ANOMALY_WORDS = ("anomaly", "drop")


def intent_of(question: str | Column = "question") -> Column:
    q = F.lower(F.col(question) if isinstance(question, str) else question)

    def any_of(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | q.contains(w)
        return F.coalesce(cond, F.lit(False))

    return (
        F.when(any_of(TRENDING_WORDS), F.lit("fetch_trending"))
        .when(any_of(ANOMALY_WORDS), F.lit("detect_anomaly"))
        .otherwise(F.lit("unknown"))
    )


def label_intents(questions: DataFrame, text_col: str = "question") -> DataFrame:
    return questions.withColumn("intent", intent_of(text_col))


def intent_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("intent").agg(F.count(F.lit(1)).alias("questions"))


def tokenize_users(df: DataFrame, id_col: str, salt: str, token_col: str = "user_token") -> DataFrame:
    """Replaces raw ids with salted SHA-256 tokens and drops the raw id."""
    cols = [salted_token(id_col, salt).alias(token_col) if c == id_col else F.col(c) for c in df.columns]
    return df.select(*cols)


def alerts_at(log: DataFrame, times: DataFrame, limit: int = 5, lookback: str = "1 hour") -> DataFrame:
    """The alerts detected in the ``lookback`` up to each time of ``times`` (column ``t``), newest first.

    Alerts are numbered in the order of their detection, and the number of
    alerts up to a time names its latest ones. So a time meets ``limit``
    alerts, however many were detected in the hour before it.
    Returns ``t`` and ``anomalies``, an array of {content_id, drop_percent};
    times without alerts are absent.
    """
    log = log.where("detected_at is not null").withColumn("_log", F.lit(0))
    probes = times.where("t is not null").distinct().select(F.lit(0).alias("_log"), "t", F.unix_micros("t").alias("at"))
    numbered = positions(log, "_log", ["detected_at", F.col("anomaly_id").desc()]).drop("_log")
    latest = count_at_or_before(log, probes, "_log", "detected_at", "t", "at").select(
        F.timestamp_micros("at").alias("t"), "count", F.explode(F.array(*[F.lit(i + 1) for i in range(limit)])).alias("rank")
    )
    seen = latest.withColumn("pos", F.col("count") - F.col("rank")).join(numbered, "pos").where(
        F.col("detected_at") > F.col("t") - F.expr(f"INTERVAL {lookback}")
    )
    return seen.groupBy("t").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "content_id", "drop_percent"))),
            lambda x: F.struct(x["content_id"].alias("content_id"), x["drop_percent"].alias("drop_percent")),
        ).alias("anomalies")
    )


def tool_results(labelled: DataFrame, counts: DataFrame, log: DataFrame, k: int = 10, limit: int = 5,
                 lookback: str = "1 hour") -> DataFrame:
    """What the assistant's tool returns for each labelled question at the moment it was asked.

    Trending questions get the board at that time, which is the same for a
    whole minute; anomaly questions get the alerts detected in the hour before.
    """
    asked = materialize(labelled.where(F.col("intent") != "unknown").select("question_id", "intent", "asked_at"))
    counts = materialize(counts.select("content_id", "window_end", "play_count"))
    log = materialize(log.select("anomaly_id", "content_id", "drop_percent", "detected_at"))

    trend_q = asked.where(F.col("intent") == "fetch_trending").withColumn("t", F.date_trunc("minute", "asked_at"))
    boards = boards_at(counts, trend_q.select("t").distinct(), k)
    anomaly_q = asked.where(F.col("intent") == "detect_anomaly").withColumnRenamed("asked_at", "t")
    alerts = alerts_at(log, anomaly_q.select("t"), limit, lookback)

    no_board = F.array().cast("array<struct<content_id:string,count:bigint>>")
    no_alerts = F.array().cast("array<struct<content_id:string,drop_percent:double>>")
    trending = trend_q.join(boards, "t", "left").select("question_id", "intent", F.coalesce("trending", no_board).alias("trending"))
    anomalies = anomaly_q.join(alerts, "t", "left").select("question_id", "intent", F.coalesce("anomalies", no_alerts).alias("anomalies"))
    return trending.unionByName(anomalies, allowMissingColumns=True)
