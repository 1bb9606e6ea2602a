"""Joining long texts with lists of ids, without shuffling the texts that no list names.

A bitmap of hashed ids, of a fixed size, goes to every task. Only rows whose
bit is set are joined with the list itself, so the results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB of bits, however long the list.
BITS = 2**24


def _flagged(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """rows with ``_listed``: false where doc_id is certainly not in ids."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    bits = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("_word"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("_bits"))
    known = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(F.broadcast(bits), "_word", "left")
    listed = F.expr("coalesce(shiftrightunsigned(_bits, cast(_place % 64 as int)) & 1L, 0L) = 1L")
    return known.withColumn("_listed", listed).drop("_word", "_place", "_bits")


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The inner join of rows and ids on doc_id."""
    return _flagged(rows, ids).where("_listed").drop("_listed").join(ids, "doc_id")


def with_found(rows: DataFrame, found: DataFrame, on: list[str]) -> DataFrame:
    """The left join of rows and found on the given columns, doc_id among them. Only rows that found may name are shuffled."""
    known, new = _flagged(rows, found), [f for f in found.schema if f.name not in on]
    rest = known.where("not _listed").select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in new])
    return rest.unionByName(known.where("_listed").drop("_listed").join(found, on, "left"))


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id isn't in ids; those without one stay."""
    known = _flagged(rows, ids)
    rest = known.where("_listed").join(ids, "doc_id", "left_anti")
    return known.where("not _listed").select(rows.columns).union(rest.select(rows.columns))
