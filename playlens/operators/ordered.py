"""Prefix counts and maxima over a global order without a window over a whole key.

A window partitioned by key alone puts all of a key's rows in one task. These
helpers cut each key's order into buckets by range partitioning, which
samples the sort key, so a key holding a third of all rows spreads over many
buckets of similar size whatever its time density. The partitioned rows are
checkpointed, so each row's bucket is fixed; rows are ranked inside each
(key, bucket) with a bounded window, and counts are carried across buckets by
a running sum over the small table of per-bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = Window.unboundedPreceding


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """Adds ``_b``, the range partition of each row in ``order``, fixed by a checkpoint."""
    ranged = df.repartitionByRange(_partitions(df, partitions), *order)
    return ranged.withColumn("_b", F.spark_partition_id()).checkpoint()


def quantile_buckets(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Adds ``_b``, the bucket of ``column`` between approximate quantiles.

    The bounds come from one sampling pass and are fixed in the plan, so a
    recomputed task puts every row in the same bucket without materializing
    anything. Equal values always share a bucket.
    """
    from pyspark.ml.feature import Bucketizer

    n = _partitions(df, partitions)
    probs = [i / n for i in range(1, n)]
    cuts = df.approxQuantile(column, probs, 1.0 / (10 * n)) if probs else []
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("_b", F.lit(0))
    with_value = df.withColumn("_qv", F.col(column).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_qv", outputCol="_qb", handleInvalid="keep").transform(with_value)
    return bucketed.withColumn("_b", F.col("_qb").cast("int")).drop("_qv", "_qb")


def _offsets(sizes: DataFrame, key: str) -> DataFrame:
    """Per (key, _b): the number of counted rows in the key's earlier buckets."""
    w = Window.partitionBy(key).orderBy("_b").rowsBetween(_BEFORE, -1)
    return sizes.select(key, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))


def positions(rows: DataFrame, key: str, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """Adds ``pos``: the 0-based rank of each row in its key's ``order`` (a total order)."""
    b = range_buckets(rows, [key, *order], partitions)
    local = F.row_number().over(Window.partitionBy(key, "_b").orderBy(*order)) - 1
    sizes = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    return (
        b.withColumn("_local", local)
        .join(_offsets(sizes, key), [key, "_b"])
        .withColumn("pos", F.col("_off") + F.col("_local"))
        .drop("_b", "_local", "_off")
    )


def count_at_or_before(
    rows: DataFrame, probes: DataFrame, key: str, value: str, probe_value: str, probe_id: str,
    partitions: int | None = None,
) -> DataFrame:
    """For each probe, how many of its key's rows have ``value`` at most ``probe_value``.

    Returns (key, probe_id, count). Rows and probes are merged in value order,
    rows before probes on equal values, and counted bucket by bucket.
    """
    data = rows.select(key, F.col(value).alias("_v"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_id"))
    asks = probes.select(key, F.col(probe_value).alias("_v"), F.lit(1).alias("_kind"), F.col(probe_id).cast("bigint").alias("_id"))
    merged = range_buckets(data.unionByName(asks), [key, "_v", "_kind"], partitions)
    is_row = F.lit(1) - F.col("_kind")
    within = F.sum(is_row).over(
        Window.partitionBy(key, "_b").orderBy("_v", "_kind").rowsBetween(_BEFORE, Window.currentRow)
    )
    sizes = merged.groupBy(key, "_b").agg(F.sum(is_row).alias("_n"))
    counted = merged.withColumn("_within", within).where(F.col("_kind") == 1)
    return counted.join(_offsets(sizes, key), [key, "_b"]).select(
        key, F.col("_id").alias(probe_id), (F.col("_off") + F.col("_within")).alias("count")
    )


def running_max(rows: DataFrame, key: str, pos: str, value: str, name: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Adds ``name``: the largest ``value`` among the key's rows up to and including this one.

    ``pos`` is a dense 0-based rank, so buckets of ``bucket_width`` positions
    hold at most that many rows each.
    """
    b = rows.withColumn("_b", F.floor(F.col(pos) / F.lit(bucket_width)))
    within = F.max(value).over(Window.partitionBy(key, "_b").orderBy(pos).rowsBetween(_BEFORE, Window.currentRow))
    earlier = F.max("_m").over(Window.partitionBy(key).orderBy("_b").rowsBetween(_BEFORE, -1))
    before = b.groupBy(key, "_b").agg(F.max(value).alias("_m")).select(key, "_b", earlier.alias("_before"))
    found = b.withColumn("_within", within).join(before, [key, "_b"])
    return found.withColumn(name, F.greatest("_within", "_before")).drop("_b", "_within", "_before")
