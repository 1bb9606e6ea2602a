"""Which plays a 5-second watermark drops when events are replayed in arrival order.

For each play the watermark is the greatest event time among rows that
arrived strictly earlier, minus the delay. That is a running maximum over the
global arrival order, computed in two levels so no task sees all rows: rows
are cut into buckets of similar size at approximate quantiles of arrival
time (equal arrival times always share a bucket), each bucket's maximum is carried
forward over the small table of buckets, and inside a bucket a running
maximum over a range frame covers the earlier rows of the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.events import is_counted_play
from playlens.operators.ordered import quantile_buckets


def late_plays(
    events: DataFrame,
    delay_ms: int = 5_000,
    window_ms: int = 60_000,
    partitions: int | None = None,
) -> DataFrame:
    rows = events.select("event_id", "event_type", "content_id", "timestamp_ms", "arrival_ms")
    bucketed = quantile_buckets(rows, "arrival_ms", partitions)
    buckets = bucketed.groupBy("_b").agg(F.max("timestamp_ms").alias("bucket_max"))
    # One row per range partition: the table is as small as the partition count.
    before = buckets.select(
        "_b",
        F.max("bucket_max").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("before_bucket"),
    )
    within = Window.partitionBy("_b").orderBy("arrival_ms").rangeBetween(Window.unboundedPreceding, -1)
    with_prior = bucketed.withColumn("in_bucket", F.max("timestamp_ms").over(within)).where(is_counted_play())
    joined = with_prior.join(before, "_b", "left")
    seen = F.greatest(F.col("in_bucket"), F.col("before_bucket"))
    ts = F.col("timestamp_ms")
    window_end = ts - F.pmod(ts, F.lit(window_ms)) + F.lit(window_ms)
    return (
        joined.withColumn("watermark_ms", seen - F.lit(delay_ms))
        .where(window_end <= F.col("watermark_ms"))
        .select("event_id", "content_id", "timestamp_ms", "arrival_ms", "watermark_ms")
    )
