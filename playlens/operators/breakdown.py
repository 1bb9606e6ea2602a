"""Where the plays of a drop were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.events import event_time, is_counted_play
from playlens.operators.anomalies import drop_anomalies

DIMENSIONS = ("region", "device_type")


def drop_breakdown(events: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, n: int = 5) -> DataFrame:
    """The plays of each drop alert by the values of each dimension, against their mean over the alert's ``n`` counts.

    ``lost_share`` is the part of all lost plays that a value accounts for,
    negative where its plays rose. The events are counted once, by title, minute
    and value; all else works on these counts.
    """
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])).alias("d")
    plays = events.where(is_counted_play()).select("content_id", F.window(event_time(), "1 minute")["end"].alias("minute"), values)
    counted = plays.groupBy("content_id", "minute", "d.dimension", "d.value").agg(F.count("*").alias("n_plays")).checkpoint()
    counts = counted.where(F.col("dimension") == dimensions[0]).groupBy("content_id", F.col("minute").alias("window_end")).agg(F.sum("n_plays").alias("play_count"))

    last = Window.partitionBy("content_id").orderBy("window_end").rowsBetween(1 - n, 0)
    spans = counts.select("content_id", "window_end", F.sum("play_count").over(last).alias("total"), F.collect_list("window_end").over(last).alias("minutes"))
    alerts = drop_anomalies(counts, n).select("content_id", "window_end", "play_count").join(spans, ["content_id", "window_end"])
    lost = (F.col("total") / n - F.col("play_count")).alias("lost")
    minutes = alerts.select("content_id", "window_end", lost, F.explode("minutes").alias("minute"))
    now = F.when(F.col("minute") == F.col("window_end"), F.col("n_plays")).otherwise(0)
    found = minutes.join(counted, ["content_id", "minute"]).groupBy("content_id", "window_end", "lost", "dimension", "value")
    return found.agg(F.sum(now).alias("plays"), (F.sum("n_plays") / n).alias("usual_plays")).select(
        "content_id", "window_end", "dimension", "value", "plays", "usual_plays", ((F.col("usual_plays") - F.col("plays")) / F.col("lost")).alias("lost_share")
    )
