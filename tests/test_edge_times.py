"""Payloads with text after them, times out of range, and reads that a write could hide."""

import pytest
from pyspark.sql import functions as F

from playlens.functions.events import hour_bucket, iso_utc, millis_to_time
from playlens.functions.messages import json_object
from playlens.operators.latency import latency_gate
from playlens.sources.sinks import read_trending_history, write_trending_history
from playlens.streaming.interval_board import read_interval_board


@pytest.mark.parametrize(
    "payload, whole",
    [('{"a":1}', True), (' {"a":1} ', True), ('{"a":1}]', False), ('{"a":1}] junk', False), ('{"a":1}][', False), ('{"a":1},{"a":2}', False), ('{"a":1,"a":2}', False), ("[1]", False), ("", False)],
)
def test_only_one_whole_object_is_accepted(spark, payload, whole):
    # Deliberately broken payloads, made up for this test.
    row = spark.createDataFrame([(payload,)], "value string").select(json_object("value").isNotNull()).first()
    assert row[0] is whole


def test_a_time_out_of_range_is_null(spark):
    rows = spark.createDataFrame([(0,), (2**63 - 1,), (-(2**63),)], "ms bigint").select(millis_to_time("ms")).collect()
    assert [r[0] is None for r in rows] == [False, True, True]


def test_text_is_utc_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_seconds(F.lit(1_762_065_000))  # 2025-11-02 06:30 UTC
        assert tuple(spark.range(1).select(iso_utc(at), hour_bucket(at)).first()) == ("2025-11-02T06:30:00", "2025-11-02-06")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_gate_takes_the_rounded_rank(spark):
    log = spark.range(60).select(F.lit("/v2/live").alias("endpoint"), ((F.col("id") + 1) / 100.0).alias("latency_s"))
    row = latency_gate(log).first()
    assert (row.samples, row.p99_s, row.passes) == (60, 0.59, False)


def test_a_later_write_keeps_the_hours_other_minutes(spark, scratch):
    def write(minute, plays):
        end = F.to_timestamp(F.lit(f"2026-03-02 10:{minute:02}:00"))
        write_trending_history(spark.range(1).select(F.lit("vid_0001").alias("content_id"), F.lit("2026-03-02-10").alias("date_hour"), end.alias("window_end"), F.lit(plays).alias("play_count")), scratch)

    for minute, plays in ((1, 5), (31, 7), (1, 6)):
        write(minute, plays)
    assert sorted(r.play_count for r in read_trending_history(spark, scratch).collect()) == [6, 7]


def test_a_board_never_written_is_empty(spark, scratch):
    assert read_interval_board(spark, scratch).collect() == []
