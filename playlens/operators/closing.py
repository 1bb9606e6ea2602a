"""Removing the rows of users who closed their account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_tokens(closures: DataFrame) -> DataFrame:
    return closures.where("user_token is not null").select("user_token").distinct()


def without_closed(rows: DataFrame, closed: DataFrame, token: str) -> DataFrame:
    """The rows of all other users, and those without a user."""
    return rows.join(closed.withColumnRenamed("user_token", token), token, "left_anti").select(rows.columns)


def removed_rows(tables: dict[str, tuple[DataFrame, str]], closed: DataFrame) -> DataFrame:
    """For each closed token, the number of its rows in each table; tables maps a name to the rows and their token column."""
    counts = closed.select("user_token", *[F.lit(0).cast("bigint").alias(name) for name in tables])
    for name, (rows, token) in tables.items():
        found = rows.groupBy(F.col(token).alias("user_token")).agg(F.count("*").alias(name)).join(closed, "user_token", "left_semi")
        counts = counts.unionByName(found, allowMissingColumns=True)
    return counts.groupBy("user_token").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in tables])
