"""Play counts, trending boards and their reads.

Counting is one hash aggregate with partial aggregation before the shuffle,
so a title holding a large share of the plays is pre-summed on every map task
and never concentrates raw rows in one task. Boards and rankings run on the
aggregated counts, whose size is bounded by titles times windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.workspace import materialize
from playlens.functions.events import event_time, is_counted_play, is_play, millis_to_time


def filter_plays(events: DataFrame, event_type: str = "play") -> DataFrame:
    """Rows whose type equals ``event_type`` exactly; rows are kept whole."""
    if event_type == "play":
        return events.where(is_play("event_type"))
    return events.where(F.col("event_type") == F.lit(event_type))


def with_event_time(events: DataFrame, timestamp_ms: str = "timestamp_ms") -> DataFrame:
    """Adds ``event_time``, the instant ``timestamp_ms`` milliseconds after the epoch."""
    return events.withColumn("event_time", event_time(timestamp_ms))


def play_counts(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Plays per title per tumbling event-time window, epoch-aligned and half-open.

    Windows without plays have no row; repeated rows count each time.
    """
    plays = events.where(is_counted_play()).select(
        "content_id", event_time("timestamp_ms").alias("event_time")
    )
    return (
        plays.groupBy(F.window("event_time", window).alias("w"), "content_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(
            "content_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "play_count",
        )
    )


def interval_counts(events: DataFrame, interval: str = "5 seconds", arrival_col: str = "arrival_ms") -> DataFrame:
    """Plays per title per tumbling arrival interval; event time is ignored."""
    plays = events.where(is_play("event_type") & F.col("content_id").isNotNull()).select(
        "content_id", millis_to_time(arrival_col).alias("arrival_time")
    )
    return (
        plays.groupBy(F.window("arrival_time", interval).alias("w"), "content_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(
            "content_id",
            F.col("w.start").alias("interval_start"),
            F.col("w.end").alias("interval_end"),
            "play_count",
        )
    )


def latest_plays(events: DataFrame, window_ms: int, windows: int = 1, time_col: str = "timestamp_ms") -> DataFrame:
    """The events from the start of the last ``windows`` windows on, up to the one with the latest play.

    The start is looked up first and then stands in the filter as a number, which the scan uses to skip files.
    """
    plays = events.where(is_play("event_type") & F.col("content_id").isNotNull() & millis_to_time(time_col).isNotNull())
    last = plays.agg(F.max(time_col)).first()[0]
    return events if last is None else events.where(F.col(time_col) >= last - last % window_ms - (windows - 1) * window_ms)


def board_order() -> list[Column]:
    """The read order of every board: count descending, then title descending by bytes."""
    return [F.col("play_count").desc(), F.col("content_id").desc()]


def top_per_window(
    counts: DataFrame, k: int = 100, start: str = "window_start", end: str = "window_end"
) -> DataFrame:
    """The k highest counts of each window, ranked 1, 2, 3 in board order.

    Plans as a window-group limit, so only k rows per window survive the sort.
    """
    w = Window.partitionBy(start).orderBy(*board_order())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(start, end, F.col("rank").cast("int").alias("rank"), "content_id", "play_count")
    )


def latest_scores(counts: DataFrame, as_of=None, max_age: str | None = None) -> DataFrame:
    """The upsert board: each title's count in its own latest window.

    Scores are replaced, not summed, and titles idle since stay. With
    ``as_of`` only windows ending by then count; with ``max_age`` titles whose
    latest window ended before ``as_of - max_age`` are dropped.
    """
    c = counts
    if as_of is not None:
        c = c.where(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    board = c.groupBy("content_id").agg(
        F.max_by("play_count", "window_end").alias("play_count"),
        F.max("window_end").alias("window_end"),
    )
    if max_age is not None:
        if as_of is None:
            raise ValueError("max_age needs as_of")
        board = board.where(
            F.col("window_end") >= F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {max_age}")
        )
    return board


def top_trending(board: DataFrame, k: int = 10) -> DataFrame:
    """The first k titles of a board in read order, with rank 1 to k."""
    top = board.orderBy(*board_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*board_order())).cast("int").alias("rank"),
        "content_id",
        "play_count",
    )


def lookup_play_counts(spark: SparkSession, board: DataFrame, content_ids: list[str]) -> DataFrame:
    """Board score of each requested title, each listed once; 0 when not on the board."""
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(content_ids)], "content_id string")
    # The titles are named in a filter, which reaches the scan below the board's counts.
    scores = board.where(F.col("content_id").isin(content_ids)).select("content_id", "play_count")
    return wanted.join(scores, "content_id", "left").select(
        "content_id", F.coalesce("play_count", F.lit(0)).cast("bigint").alias("play_count")
    )


def leader_series(counts: DataFrame, last_n: int = 21, step_minutes: int = 1) -> DataFrame:
    """Top title and its count at each of the latest ``last_n`` window ends.

    The snapshots end at the latest window holding a play; a snapshot whose
    window has no plays shows ``'none'`` and 0.
    """
    # One row per window: the source is aggregated once and read twice from here.
    tops = materialize(
        counts.groupBy(F.col("window_end").alias("snapshot_time")).agg(
            F.max(F.struct("play_count", "content_id")).alias("top")
        )
    )
    latest = tops.select(F.max("snapshot_time")).scalar()
    span = F.expr(f"INTERVAL {(last_n - 1) * step_minutes} MINUTES")
    snapshots = counts.sparkSession.range(1).select(
        F.explode(
            F.sequence(latest - span, latest, F.expr(f"INTERVAL {step_minutes} MINUTES"))
        ).alias("snapshot_time")
    )
    return snapshots.join(tops, "snapshot_time", "left").select(
        "snapshot_time",
        F.coalesce(F.col("top.content_id"), F.lit("none")).alias("top_content"),
        F.coalesce(F.col("top.play_count"), F.lit(0)).cast("bigint").alias("play_count"),
    )


def final_interval_board(counts: DataFrame, k: int = 100) -> DataFrame:
    """The replace-mode board after replaying every interval in time order.

    Each interval with plays replaces the whole board and an empty interval
    leaves it, so the final board is the top k of the last interval holding
    a play.
    """
    counts = materialize(counts)
    last = counts.select(F.max("interval_start")).scalar()
    ranked = top_per_window(
        counts.where(F.col("interval_start") == last), k, "interval_start", "interval_end"
    )
    return ranked.select("content_id", "play_count", "interval_end")


def _minute(c):
    return F.date_trunc("minute", c)


def boards_at(counts: DataFrame, times: DataFrame, k: int = 10) -> DataFrame:
    """The upsert board as it stood at each time of ``times`` (column ``t``), top k.

    A title's score at t is its count in its latest window ending at or before
    t; windows end on whole minutes. Only minutes that hold a time or a window
    end are numbered. A score holds from its window's end to the title's next
    one, and that span is cut into blocks of 1, 2, 4, ... numbers. Each block
    keeps its k best titles, and a time merges the one block of each size that
    holds it, so rows grow with the counts and the times, not with titles times minutes.
    Returns ``t`` and ``trending``, an array of {content_id, count} in board
    order; times before any window are absent.
    """
    by_title = Window.partitionBy("content_id").orderBy("window_end")
    marks = (
        times.select(_minute("t").alias("minute"))
        .union(counts.select(_minute("window_end").alias("minute")))
        .distinct()
    )
    # One row per minute that holds a time or a window end: bounded by the time span, not the data.
    numbered = marks.select("minute", F.row_number().over(Window.orderBy("minute")).cast("bigint").alias("k"))
    last_k = numbered.select(F.max("k")).scalar()
    spans = counts.select(
        "content_id", "play_count", _minute("window_end").alias("from_minute"), _minute(F.lead("window_end").over(by_title)).alias("to_minute")
    )
    starts = numbered.select(F.col("minute").alias("from_minute"), F.col("k").alias("k_from"))
    ends = numbered.select(F.col("minute").alias("to_minute"), F.col("k").alias("k_to"))
    spans = spans.join(starts, "from_minute").join(ends, "to_minute", "left").withColumn("k_to", F.coalesce("k_to", last_k + 1))
    blocks = (
        spans.withColumn("size", F.explode(F.expr("sequence(0, length(bin(k_to - k_from)) - 1)")))
        # The whole blocks of this size inside the span; those at its odd ends are in no larger one.
        .withColumns({"first": F.expr("shiftright(k_from + shiftleft(1L, size) - 1, size)"), "end": F.expr("shiftright(k_to, size)")})
        .where("first < end")
        .withColumn("block", F.explode(F.expr("array_compact(array(if(first % 2 = 1, first, null), if(end % 2 = 1, end - 1, null)))")))
    )
    best = Window.partitionBy("size", "block").orderBy(*board_order())
    blocks = blocks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("size", "block", "content_id", "play_count")
    probes = times.select("t").distinct().join(numbered, _minute("t") == F.col("minute"))
    probes = probes.select("t", "k", F.explode(F.sequence(F.lit(0), F.length(F.bin(last_k)))).alias("size"))
    matched = probes.withColumn("block", F.expr("shiftright(k, size)")).join(blocks, ["size", "block"])
    ranked = matched.withColumn(
        "rank", F.row_number().over(Window.partitionBy("t").orderBy(*board_order()))
    ).where(F.col("rank") <= k)
    return ranked.groupBy("t").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "content_id", "play_count"))),
            lambda x: F.struct(x["content_id"].alias("content_id"), x["play_count"].alias("count")),
        ).alias("trending")
    )


def live_metrics(counts: DataFrame, active: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot time: the board's top k as {content_id, count} and the active users.

    Snapshot times are the window ends of ``counts`` and of ``active``
    (``window_end``, ``active_users``); a time before any window has an empty
    list, a time without active rows shows 0 users.
    """
    counts = materialize(counts.select("content_id", "window_end", "play_count"))
    users = materialize(active.select(F.col("window_end").alias("t"), "active_users"))
    times = counts.select(F.col("window_end").alias("t")).union(users.select("t")).distinct()
    boards = boards_at(counts, times, k)
    empty = F.array().cast("array<struct<content_id:string,count:bigint>>")
    return (
        times.join(boards, "t", "left")
        .join(users, "t", "left")
        .select(
            F.col("t").alias("snapshot_time"),
            F.coalesce("trending", empty).alias("trending"),
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        )
    )
