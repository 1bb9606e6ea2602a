"""Active users per sliding event-time window, exact and from sketches.

Windows are [start, start + 5 minutes) for every whole-minute start, so each
event falls in five windows. Both forms first reduce the events to one row
per minute (distinct tokens, or one sketch per minute) and only then fan out
to the five windows, so the fan-out works on reduced data.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.events import is_counted_play, millis_to_time, utc_day

MINUTE_MS = 60_000


def _active(events: DataFrame) -> DataFrame:
    ts = F.col("timestamp_ms")
    return events.where(ts.isNotNull() & F.col("user_id_token").isNotNull()).select(
        "user_id_token", (ts - F.pmod(ts, F.lit(MINUTE_MS))).alias("minute_ms")
    )


def _fan_out(df: DataFrame, window_minutes: int) -> DataFrame:
    starts = F.sequence(
        F.col("minute_ms") - F.lit((window_minutes - 1) * MINUTE_MS), F.col("minute_ms"), F.lit(MINUTE_MS)
    )
    return df.withColumn("start_ms", F.explode(starts))


def _window_cols(window_minutes: int):
    return [
        millis_to_time("start_ms").alias("window_start"),
        millis_to_time(F.col("start_ms") + F.lit(window_minutes * MINUTE_MS)).alias("window_end"),
    ]


def active_users_exact(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Distinct non-null tokens per window; tokens compare exactly, the empty token counts.

    Each token counts in a window at its first active minute inside it: an
    active minute m counts toward the window starts from max(m - 4, previous
    active minute + 1) to m. So every token is counted once per window without
    a second distinct over (window, token) pairs. The previous minute comes from
    a window over each token's distinct active minutes, bounded by the time span.
    """
    by_token = Window.partitionBy("user_id_token").orderBy("minute_ms")
    per_minute = _active(events).distinct().withColumn("previous_ms", F.lag("minute_ms").over(by_token))
    first = F.col("minute_ms") - F.lit((window_minutes - 1) * MINUTE_MS)
    previous = F.col("previous_ms")
    start = F.when(previous.isNull(), first).otherwise(F.greatest(first, previous + F.lit(MINUTE_MS)))
    counted = per_minute.select(
        F.explode(F.sequence(start, F.col("minute_ms"), F.lit(MINUTE_MS))).alias("start_ms")
    )
    return counted.groupBy("start_ms").agg(F.count(F.lit(1)).alias("active_users")).select(
        *_window_cols(window_minutes), F.col("active_users").cast("bigint")
    )


def sketch_input(token: str = "user_id_token"):
    """The value fed to the sketch: a prefix keeps the empty token countable."""
    return F.concat(F.lit("u"), F.col(token))


def active_users_sketch(events: DataFrame, window_minutes: int = 5, lg_k: int = 16) -> DataFrame:
    """Estimated distinct tokens per window from one mergeable HLL sketch per minute."""
    per_minute = (
        _active(events)
        .groupBy("minute_ms")
        .agg(F.hll_sketch_agg(sketch_input(), lg_k).alias("sketch"))
    )
    fanned = _fan_out(per_minute, window_minutes)
    return fanned.groupBy("start_ms").agg(F.hll_union_agg("sketch").alias("sketch")).select(
        *_window_cols(window_minutes), F.hll_sketch_estimate("sketch").cast("double").alias("estimated_users")
    )


def active_users(events: DataFrame, window_minutes: int = 5, exact: bool = False, lg_k: int = 16) -> DataFrame:
    """Distinct users per sliding window: exact counts, or sketch estimates (the default)."""
    if exact:
        return active_users_exact(events, window_minutes)
    return active_users_sketch(events, window_minutes, lg_k)


REPORT_KEYS = ("day", "all_regions", "all_devices", "region", "device_type")


def _report_levels(rows: DataFrame, *more: str):
    """Groups rows by day and every combination of region and device, the totals over either and both included."""
    sides = [["region", "device_type"], ["region"], ["device_type"], []]
    return rows.groupingSets([["day", *side, *more] for side in sides], "day", "region", "device_type", *more)


def _covers() -> list:
    return [(F.grouping(c) == 1).alias(name) for c, name in (("region", "all_regions"), ("device_type", "all_devices"))]


def audience_report(events: DataFrame) -> DataFrame:
    """Plays, distinct viewers and the leading title of each day, by region and device and in total.

    ``all_regions`` and ``all_devices`` mark totals, whose region or device is
    null; a null region or device of the events is a group of its own. Events
    are first counted by title and reduced to distinct viewers, so that the four
    levels are built from these and not from the events.
    """
    plays = events.where(is_counted_play()).select(utc_day("timestamp_ms").alias("day"), "region", "device_type", "content_id", "user_id_token")
    titles = plays.groupBy("day", "region", "device_type", "content_id").agg(F.count("*").alias("plays"))
    counted = _report_levels(titles, "content_id").agg(*_covers(), F.sum("plays").alias("plays"))
    leaders = counted.groupBy(*REPORT_KEYS).agg(F.sum("plays").alias("plays"), F.max(F.struct("plays", "content_id")).alias("top"))
    seen = plays.where("user_id_token is not null").select("day", "region", "device_type", "user_id_token").distinct()
    viewers = _report_levels(seen).agg(*_covers(), F.count_distinct("user_id_token").alias("viewers"))
    same = [leaders[c].eqNullSafe(viewers[c]) for c in REPORT_KEYS]
    return leaders.join(viewers, reduce(and_, same), "left").select(
        *[leaders[c] for c in REPORT_KEYS], "plays", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.col("top.content_id").alias("top_content"), F.col("top.plays").alias("top_plays"),
    )


#: Viewers that a summary holds exactly, as a power of two; the error for more is about 0.4 %.
VIEWERS_KEPT = 16


def hourly_viewers(events: DataFrame) -> DataFrame:
    """(hour_start, viewers): one summary of each hour's distinct users, of any event type."""
    seen = events.where("user_id_token is not null").select(F.date_trunc("hour", millis_to_time("timestamp_ms")).alias("hour_start"), sketch_input().alias("token"))
    return seen.where("hour_start is not null").groupBy("hour_start").agg(F.theta_sketch_agg("token", VIEWERS_KEPT).alias("viewers"))


def viewers_of_both(a: str, b: str):
    """The estimated number of users in both of two summaries; 0 if one is null."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_intersection(a, b)), F.lit(0))


def returning_viewers(hours: DataFrame) -> DataFrame:
    """The estimated viewers of each hour, and how many of them were there an hour and a day before."""
    def earlier(name: str, by: str) -> DataFrame:
        return hours.select((F.col("hour_start") + F.expr(f"INTERVAL {by}")).alias("hour_start"), F.col("viewers").alias(name))

    found = hours.join(earlier("hour_before", "1 HOUR"), "hour_start", "left").join(earlier("day_before", "24 HOURS"), "hour_start", "left")
    return found.select(
        "hour_start", F.theta_sketch_estimate("viewers").alias("viewers"),
        viewers_of_both("viewers", "hour_before").alias("from_hour_before"), viewers_of_both("viewers", "day_before").alias("from_day_before"),
    )
