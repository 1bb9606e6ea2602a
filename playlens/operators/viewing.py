"""Users' own viewing history, served while their privacy budget lasts.

A history is the sum of all plays before a request. Plays are counted once for
each gap between two requests of their user, and these counts are added up from
gap to gap, so a busy user's plays are never listed again for each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.events import is_counted_play
from playlens.operators.privacy import budget_ledger
from playlens.operators.trending import boards_at, play_counts

#: Tasks that share the plays of one user.
SHARES = 16

NO_HISTORY = "array<struct<content_id: string, plays: bigint, last_played_ms: bigint>>"
NO_BOARD = "array<struct<content_id: string, count: bigint>>"


def histories_before(requests: DataFrame, events: DataFrame) -> DataFrame:
    """(request_id, history): the titles that each request's user had played before it, the latest first.

    requests has distinct request_ids, and no null tokens or times. Requests
    without plays before them are absent.
    """
    until = F.ceil(F.unix_micros("query_time") / F.lit(1000).cast("decimal(4,0)")).cast("bigint").alias("until_ms")  # earlier plays count
    times = requests.groupBy("user_token").agg(F.sort_array(F.collect_list(F.struct(until, "request_id"))).alias("asked"))
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    plays = events.where(is_counted_play()).select(
        F.col("user_id_token").alias("user_token"), "content_id", "timestamp_ms", F.pmod("timestamp_ms", F.lit(SHARES)).cast("int").alias("share")
    )
    # The place of the first request after the play.
    gap = F.size(F.filter("asked", lambda r: r["until_ms"] <= F.col("timestamp_ms"))).alias("gap")
    counted = plays.join(times.select("*", share), ["user_token", "share"]).select("user_token", "content_id", "timestamp_ms", gap, F.size("asked").alias("requests"))
    counted = counted.where("gap < requests").groupBy("user_token", "content_id", "gap", "requests").agg(F.count("*").alias("plays"), F.max("timestamp_ms").alias("last_ms"))

    by_gap = Window.partitionBy("user_token", "content_id").orderBy("gap")
    so_far = counted.select(
        "user_token", "content_id", F.sum("plays").over(by_gap).alias("plays"), F.max("last_ms").over(by_gap).alias("last_played_ms"),
        "gap", F.coalesce(F.lead("gap").over(by_gap), F.col("requests")).alias("next_gap"),
    ).withColumn("place", F.explode(F.sequence("gap", F.col("next_gap") - 1)))
    titles = F.sort_array(F.collect_list(F.struct("last_played_ms", "content_id", "plays")), asc=False)
    listed = so_far.groupBy("user_token", "place").agg(F.transform(titles, lambda x: F.struct(x["content_id"], x["plays"], x["last_played_ms"])).alias("history"))
    places = times.select("user_token", F.posexplode("asked").alias("place", "r")).select("user_token", "place", "r.request_id")
    return listed.join(places, ["user_token", "place"]).select("request_id", F.col("history").cast(NO_HISTORY).alias("history"))


def serve_histories(requests: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Each request with its user's history if the budget grants it, else with the trending board of its time.

    requests has request_id, user_token and query_time; those without a token or
    a time are left out. A denied request gets no personal data.
    """
    ledger = budget_ledger(requests.withColumn("endpoint", F.lit("history")))
    decided = ledger.select("request_id", "user_token", "query_time", "granted").checkpoint()
    histories = histories_before(decided.where("granted"), events)
    # Boards change at whole minutes only.
    minute = F.date_trunc("minute", "query_time")
    boards = boards_at(play_counts(events), decided.where("not granted").select(minute.alias("t")), k)
    served = decided.withColumn("t", F.when(~F.col("granted"), minute)).join(histories, "request_id", "left").join(boards, "t", "left")
    return served.select(
        "request_id", "user_token", "query_time", "granted",
        F.when(F.col("granted"), F.coalesce("history", F.array().cast(NO_HISTORY))).alias("history"),
        F.when(~F.col("granted"), F.coalesce("trending", F.array().cast(NO_BOARD))).alias("trending"),
    )
