"""Column expressions over playback events.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and can be reused unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY = "play"

# The event types an event message may carry.
EVENT_TYPES = ("play", "pause", "search", "click")

# The seven keys of an event message, in the order they are published.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "user_id_token",
    "content_id",
    "timestamp_ms",
    "region",
    "device_type",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(event_type: str | Column = "event_type") -> Column:
    """Exact, case-sensitive match: 'Play', 'play ' and null are not plays."""
    return col(event_type) == F.lit(PLAY)


def is_counted_play(
    event_type: str | Column = "event_type",
    content_id: str | Column = "content_id",
    timestamp_ms: str | Column = "timestamp_ms",
) -> Column:
    """A play that can be placed in an event-time window of a title."""
    return is_play(event_type) & col(content_id).isNotNull() & col(timestamp_ms).isNotNull()


#: A TIMESTAMP counts microseconds in 64 bits.
MOST_SECONDS = 9_223_372_036_854


def millis_to_time(ms: str | Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP, at millisecond precision; null beyond what one can hold."""
    return F.when(F.abs(F.try_divide(col(ms), F.lit(1000))) < MOST_SECONDS, F.timestamp_millis(col(ms)))


def time_to_millis(ts: str | Column) -> Column:
    return F.unix_millis(col(ts))


#: The last millisecond that has a four-digit year.
LAST_MS = 253_402_300_799_999


def is_possible_time(timestamp_ms: str | Column = "timestamp_ms") -> Column:
    """Whether epoch milliseconds lie in the years 1970 to 9999; others are errors of the sender."""
    return col(timestamp_ms).between(0, LAST_MS)


def event_time(timestamp_ms: str | Column = "timestamp_ms") -> Column:
    return millis_to_time(timestamp_ms)


def utc_day(ms: str | Column) -> Column:
    """The UTC date of epoch milliseconds; null beyond what a DATE can hold."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(86_400_000.0)).try_cast("int"))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone.

    It is counted from the epoch without a zone: local time is ambiguous when clocks go back.
    """
    seconds = F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000).cast("decimal(10,0)"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.substring((epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string"), 1, 19)


def hour_bucket(ts: str | Column) -> Column:
    """The 'yyyy-MM-dd-HH' bucket of a time, in UTC."""
    return F.translate(F.substring(utc_text(ts), 1, 13), " ", "-")


def iso_utc(ts: str | Column) -> Column:
    """ISO text in UTC without zone: seconds, plus six fraction digits only when non-zero."""
    micros = F.pmod(F.unix_micros(col(ts)), F.lit(1_000_000))
    base = F.translate(utc_text(ts), " ", "T")
    return F.when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def salted_token(raw_id: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of salt followed by the id."""
    return F.sha2(F.concat(F.lit(salt), col(raw_id)), 256)


def stable_id(*parts: str | Column) -> Column:
    """A deterministic text id from key columns, shaped like a UUID."""
    h = F.sha2(F.concat_ws("\u001f", *[col(p).cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
