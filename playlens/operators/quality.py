"""The event schema check over a topic.

One pass counts the messages breaking each rule: valid JSON object, all seven
keys present (a null value counts as present), a known event type, and an
integer timestamp. A message may break several rules; ``passed`` counts those
breaking none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import messages as M
from playlens.functions.events import EVENT_FIELDS, EVENT_TYPES

RULES = ("valid_json", "all_keys", "known_type", "integer_timestamp")


def rule_flags(topic: DataFrame) -> DataFrame:
    """One boolean column per rule: true when the message breaks it."""
    with_obj = M.with_json_object(topic.select("value"), "value", "o")
    o = F.col("o")
    is_obj = o.isNotNull()
    missing_key = F.lit(False)
    for name in EVENT_FIELDS:
        missing_key = missing_key | ~M.has_key(o, name)
    known = M.is_string(o, "event_type") & M.string_value(o, "event_type").isin(*EVENT_TYPES)
    return with_obj.select(
        (~is_obj).alias("valid_json"),
        (is_obj & missing_key).alias("all_keys"),
        (is_obj & M.has_key(o, "event_type") & ~F.coalesce(known, F.lit(False))).alias("known_type"),
        (is_obj & M.has_key(o, "timestamp_ms") & ~M.is_integer(o, "timestamp_ms")).alias("integer_timestamp"),
    )


def validate_events(topic: DataFrame) -> DataFrame:
    """(rule, messages): violations per rule plus ``passed``; always five rows."""
    flags = rule_flags(topic)
    any_broken = F.col(RULES[0])
    for r in RULES[1:]:
        any_broken = any_broken | F.col(r)
    totals = flags.agg(
        *[F.count_if(F.col(r)).alias(r) for r in RULES],
        F.count_if(~any_broken).alias("passed"),
    )
    names = list(RULES) + ["passed"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("messages")) for n in names])
        ).alias("r")
    ).select("r.rule", "r.messages")


REJECT_REASONS = ("malformed", "missing_field", "bad_timestamp")


def decode_health(classified: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC hour of broker time: messages, accepted ones, and rejections by reason.

    ``classified`` is a topic with the decoder's ``_reason`` column (null when
    accepted). One partial aggregate per hour; hours without messages have no row.
    """
    hour = F.date_trunc("hour", F.col(time_col))
    reason = F.col("_reason")
    return (
        classified.groupBy(hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(reason.isNull()).alias("accepted"),
            *[F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS],
        )
        .select("hour_start", "messages", "accepted", *REJECT_REASONS)
    )
