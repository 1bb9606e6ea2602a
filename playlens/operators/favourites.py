"""How many viewers each title is the favourite of, published with noise.

A viewer has one favourite a day, so taking any viewer out changes few counts by
one. Whole-number noise of a much larger spread hides that.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.events import is_counted_play, utc_day
from playlens.sources.lasting import create_table

PUBLISHED = "content_id string, published bigint, day date"


def favourite_counts(events: DataFrame) -> DataFrame:
    """(day, content_id, viewers) for every day and title with plays, 0 included; this is not for publication."""
    plays = events.where(is_counted_play()).select(utc_day("timestamp_ms").alias("day"), "content_id", "user_id_token")
    counted = plays.where("user_id_token is not null").groupBy("day", "user_id_token", "content_id").agg(F.count("*").alias("plays")).checkpoint()
    best = counted.groupBy("day", "user_id_token").agg(F.max(F.struct("plays", "content_id")).alias("best"))
    viewers = best.groupBy("day", "best.content_id").agg(F.count("*").alias("viewers"))
    pairs = counted.select("day").distinct().crossJoin(counted.select("content_id").distinct())  # these are the rows to publish
    return pairs.join(viewers, ["day", "content_id"], "left").select("day", "content_id", F.coalesce("viewers", F.lit(0)).alias("viewers"))


def drawn_noise(size: int, epsilon: float) -> np.ndarray:
    """Whole numbers k with a probability in proportion to exp(-epsilon * |k|), from the system's source of secrets."""
    bits = np.frombuffer(os.urandom(16 * size), np.uint64).reshape(2, size) >> np.uint64(11)
    one, other = np.floor(np.log((bits + 1.0) / 2**53) / -epsilon)
    return (one - other).astype(np.int64)


def publish_favourites(events: DataFrame, path: str, epsilon: float = 0.1) -> DataFrame:
    """Adds the days and titles that ``path`` lacks, and returns all that it holds.

    What was published once stays: new noise for the same count would let readers
    average it out.
    """
    if not math.isfinite(epsilon) or epsilon <= 0:
        raise ValueError("epsilon must be a positive number")

    @F.arrow_udf("bigint")
    def with_noise(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts in parts:
            yield pa.array(counts.to_numpy() + drawn_noise(len(counts), epsilon))

    spark = events.sparkSession
    create_table(spark, path, PUBLISHED, "day")
    known = spark.read.schema(PUBLISHED).parquet(path)
    new = favourite_counts(events).join(known, ["day", "content_id"], "left_anti")
    new.select("content_id", with_noise.asNondeterministic()("viewers").alias("published"), "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(PUBLISHED).parquet(path).select("day", "content_id", "published")
