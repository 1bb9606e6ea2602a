"""Latency gates over an API request log.

The gate's percentile is the value at rank round-half-even(n * q), counted
from 1 in ascending order. Equal latencies are counted together before any
shuffle. The distinct ones are cut into buckets of similar size; sums over the
buckets tell which one holds the rank, and only that one is put in order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.ordered import quantile_buckets


def _samples(log: DataFrame) -> DataFrame:
    return log.where(F.col("latency_s").isNotNull()).select("endpoint", "latency_s")


def _rank(n, q: float):
    r = F.bround(n.cast("decimal(20,0)") * F.lit(Decimal(str(q))), 0).cast("bigint")
    return F.greatest(F.lit(1), F.least(r, n))


def latency_gate(log: DataFrame, q: float = 0.99, limit_s: float = 0.5) -> DataFrame:
    """Per endpoint: samples, the rank-rounded percentile and whether it is under the limit."""
    values = _samples(log).groupBy("endpoint", "latency_s").agg(F.count(F.lit(1)).alias("times"))
    values = quantile_buckets(values, "latency_s").select("endpoint", "_b", "latency_s", "times")
    sums = values.groupBy("endpoint", "_b").agg(F.sum("times").alias("in_bucket"))
    earlier = Window.partitionBy("endpoint").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("endpoint")
    sums = sums.select(
        "endpoint", "_b", "in_bucket", F.sum("in_bucket").over(every).alias("n"), F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("below")
    )
    r = _rank(F.col("n"), q)
    wanted = sums.where((F.col("below") < r) & (r <= F.col("below") + F.col("in_bucket")))
    up_to = F.sum("times").over(Window.partitionBy("endpoint").orderBy("latency_s")) + F.col("below")
    found = values.join(wanted, ["endpoint", "_b"]).withColumn("up_to", up_to).where(F.col("up_to") >= r)
    picked = found.groupBy("endpoint").agg(F.max("n").alias("n"), F.min("latency_s").alias("p"))
    return picked.select(
        "endpoint", F.col("n").cast("bigint").alias("samples"), F.col("p").alias("p99_s"), (F.col("p") < F.lit(limit_s)).alias("passes")
    )


def latency_p99_approx(log: DataFrame, q: float = 0.99, limit_s: float = 0.5, accuracy: int = 100_000) -> DataFrame:
    """The cheap form: a bounded-error quantile summary per endpoint."""
    return (
        _samples(log)
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("samples"), F.percentile_approx("latency_s", q, accuracy).alias("p99_s_approx"))
        .select("endpoint", "samples", "p99_s_approx", (F.col("p99_s_approx") < F.lit(limit_s)).alias("passes"))
    )


#: Sets the error of summaries: ranks are off by less than 0.1 % of the samples, however many are merged.
ACCURACY = 4096


def latency_summaries(log: DataFrame) -> DataFrame:
    """(endpoint, minute, samples, latencies): a mergeable summary of each endpoint's latencies in each minute."""
    timed = log.where(F.col("latency_s").isNotNull()).select("endpoint", F.date_trunc("minute", "requested_at").alias("minute"), "latency_s")
    return timed.groupBy("endpoint", "minute").agg(F.count("*").alias("samples"), F.kll_sketch_agg_double("latency_s", ACCURACY).alias("latencies"))


def _gated(n, summary, q: float, limit_s: float) -> list:
    p = F.kll_sketch_get_quantile_double(summary, F.lit(q))
    return [n.alias("samples"), p.alias("p99_s_approx"), (p < limit_s).alias("passes")]


def latency_between(summaries: DataFrame, start, end, q: float = 0.99, limit_s: float = 0.5) -> DataFrame:
    """The gate of each endpoint for the requests from ``start`` to before ``end``, both whole minutes."""
    merged = summaries.where((F.col("minute") >= start) & (F.col("minute") < end)).groupBy("endpoint")
    merged = merged.agg(F.sum("samples").alias("n"), F.kll_merge_agg_double("latencies", ACCURACY).alias("all"))
    return merged.select("endpoint", *_gated(F.col("n"), F.col("all"), q, limit_s))


def latency_history(summaries: DataFrame, minutes: int = 60, q: float = 0.99, limit_s: float = 0.5) -> DataFrame:
    """The gate of each endpoint at each whole minute, over the ``minutes`` before it, where these hold a request.

    A task merges the summaries of an endpoint's day, and of the minutes before it.
    """
    step = F.expr("INTERVAL 1 MINUTE")
    times = F.explode(F.sequence("minute", F.col("minute") + F.expr(f"INTERVAL {minutes - 1} MINUTES"), step))
    needed = summaries.select("endpoint", times.alias("minute")).distinct().join(summaries, ["endpoint", "minute"], "left")
    days = F.sequence(F.to_date("minute"), F.to_date(F.col("minute") + F.expr(f"INTERVAL {minutes - 1} MINUTES")))
    dealt = needed.withColumns({"day": F.explode(days), "at": F.unix_seconds("minute")})
    before = Window.partitionBy("endpoint", "day").orderBy("at").rangeBetween(-60 * (minutes - 1), 0)
    merged = dealt.select(
        "endpoint", "day", "minute", F.sum("samples").over(before).alias("n"), F.kll_merge_agg_double("latencies", ACCURACY).over(before).alias("all")
    ).where(F.to_date("minute") == F.col("day"))
    return merged.select("endpoint", (F.col("minute") + step).alias("window_end"), *_gated(F.col("n"), F.col("all"), q, limit_s))
