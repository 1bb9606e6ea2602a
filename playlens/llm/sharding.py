"""Stable shards by jump consistent hashing, in column expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, that jump consistent hashing gives a key.

    A key jumps from shard to shard as shards are added; where it jumps next
    depends only on the key and the shard it is in, so one more shard takes
    1 / (shards + 1) of the keys and moves no others. No ring table is needed.
    """

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        chance = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        after = F.least(F.floor((at + 1) / chance), F.lit(2**31 - 1)).cast("int")
        return F.when(at < shards, F.struct(at.alias("shard"), after.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"])


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and its slot there, with its size and checksum.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law
    ('key': doc_id and the number of shards decide), shard, slot (from 0
    without gaps in each shard) and grown_shard (with one more shard). A null
    text counts as empty; rows with equal or null doc_ids share a shard. Other
    columns are ignored.

    Slots are counted within each task's part of a shard and moved on by the
    rows of earlier tasks, so no task sees a whole shard.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
    ).checkpoint()  # fixes which task each row belongs to
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + F.col("within")).cast("bigint").alias("slot"), "grown_shard",
    )
