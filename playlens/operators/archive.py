"""Comparing a topic's archive with the topic, and mending it.

Messages are numbered along each partition of the topic. Neighbours are then
found by their numbers, so a partition is never read by one task alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordered import positions, running_max

MESSAGE = ["partition", "offset"]


def compared_messages(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Each message of the topic with its ``copies`` in the archive and its ``damage``.

    That is ``missing`` (no copy), ``altered`` (no exact one), ``repeated`` (an
    exact one among several) or null. Equal copies are counted before the join.
    """
    topic = topic.dropDuplicates(MESSAGE)
    kinds = archive.groupBy(*MESSAGE, F.col("value").alias("archived")).agg(F.count("*").alias("n"), F.min("archived_at").alias("archived_at"))
    exact = F.col("archived").eqNullSafe(F.col("value")) & F.col("n").isNotNull()
    found = topic.join(kinds, MESSAGE, "left").groupBy(*MESSAGE).agg(
        F.first("value").alias("value"), F.coalesce(F.sum("n"), F.lit(0)).alias("copies"),
        F.max(exact).alias("exact"), F.coalesce(F.min("archived_at"), F.first("timestamp")).alias("archived_at"),
    )
    damage = F.when(F.col("copies") == 0, "missing").when(~F.col("exact"), "altered").when(F.col("copies") > 1, "repeated")
    return found.select(*MESSAGE, "value", "copies", "archived_at", damage.alias("damage"))


def damaged_ranges(compared: DataFrame, partitions: int | None = None) -> DataFrame:
    """The longest runs of neighbouring messages with the same damage; offsets that the topic skips don't end a run."""
    placed = positions(compared.select(*MESSAGE, "copies", "damage"), "partition", ["offset"], partitions).where("damage is not null").checkpoint()
    before = placed.select("partition", (F.col("pos") + 1).alias("pos"), "damage", F.lit(True).alias("goes_on"))
    starts = placed.join(before, ["partition", "pos", "damage"], "left").withColumn("start", F.when(F.col("goes_on").isNull(), F.col("pos")))
    runs = running_max(starts, "partition", "pos", "start", "run")
    return runs.groupBy("partition", "run", "damage").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"), F.sum("copies").alias("copies")
    ).select("partition", "damage", "first_offset", "last_offset", "messages", "copies")


def repaired_archive(compared: DataFrame, archive: DataFrame) -> DataFrame:
    """The archive with each message of the topic once, as the topic has it, and the rows of messages that the topic no longer has."""
    older = archive.join(compared.select(*MESSAGE), MESSAGE, "left_anti")
    return compared.select(*MESSAGE, "value", "archived_at").unionByName(older.select(*MESSAGE, "value", "archived_at"))


def skipped_offsets(topic: DataFrame, partitions: int | None = None) -> DataFrame:
    """(partition, first_offset, last_offset): the ranges of offsets between a partition's messages that no message has."""
    placed = positions(topic.select(*MESSAGE).distinct(), "partition", ["offset"], partitions).checkpoint()
    before = placed.select("partition", (F.col("pos") + 1).alias("pos"), (F.col("offset") + 1).alias("first_offset"))
    return placed.join(before, ["partition", "pos"]).where("first_offset < offset").select("partition", "first_offset", (F.col("offset") - 1).alias("last_offset"))
