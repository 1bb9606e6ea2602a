"""Tables that stay in place while jobs bring them up to date.

A table is partitioned, and a job rewrites the partitions that it has rows for.
Spark writes them aside first and swaps them in at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, path: str, schema: str, by: str | None = None) -> None:
    """Makes an empty table, if there is nothing at ``path`` yet."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    (writer.partitionBy(by) if by else writer).parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Puts rows in place of the partitions that they belong to; other partitions stay as they are."""
    # One file for a small partition, several for a large one.
    rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
