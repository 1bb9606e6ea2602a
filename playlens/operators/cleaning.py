"""One row for each event, whatever number of times it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.events import EVENT_FIELDS

DETAILS = tuple(c for c in EVENT_FIELDS if c != "event_id")


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each event as it was first delivered, and the number of its ``deliveries``.

    Of several deliveries with the smallest ``arrival_ms``, the first in the order
    of their other columns counts, nulls first. The rows of an event are combined
    before the shuffle, so an event that was sent millions of times is no burden.
    """
    first = F.min(F.struct("arrival_ms", *DETAILS)).alias("first")
    found = events.groupBy("event_id").agg(first, F.count("*").alias("deliveries"))
    return found.select("event_id", *[F.col(f"first.{c}").alias(c) for c in (*DETAILS, "arrival_ms")], "deliveries")
