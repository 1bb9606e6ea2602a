"""Alerts from drop to recovery and their breakdown: DuckDB SQL, several batches and restarts."""

import os
from datetime import datetime, timezone

import pytest

from playlens.plans import anomalies, streams
from playlens.sources.topic import normalize_landed
from playlens.streaming import alerts as SR
from playlens.streaming.runner import run_to_end
from playlens.tables import stream_folder, table_path
from tests.compare import assert_same_rows, duck, spark_rows
from tests.conftest import DATA_DIR, sf_dir
from tests.streamutil import feed, split_table

CASES = [
    ("alert_lifecycle", streams.alert_lifecycle_stream_job, anomalies.ALERT_LIFECYCLE_SQL),
    ("drop_breakdown", anomalies.drop_breakdown_job, anomalies.DROP_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, folder, name, job, sql):
    base = os.path.join(DATA_DIR, folder)
    found = job(spark, base)
    assert_same_rows(found, duck(sql, base))
    assert folder == "odd" or not found.isEmpty()


def test_restarts_neither_lose_nor_double_alerts(spark, scratch):
    parts = split_table(table_path(sf_dir("sf0.01"), "busy_messages"), f"{scratch}/parts", 4, ["broker_ts", "partition", "offset"])
    schema = spark.read.parquet(parts[0]).schema

    def logged(name: str, runs: list[list[str]], logged_after: set[int]) -> list[tuple]:
        """The log after the parts of each run were published, one part a batch."""
        root = f"{scratch}/{name}"
        for k, chunk in enumerate(runs):
            feed(chunk, f"{root}/live")
            topic = normalize_landed(stream_folder(spark, f"{root}/live", schema, 1))
            run_to_end(SR.publish_alerts(topic, f"{root}/topic", f"{root}/publisher"))
            if k in logged_after:
                run_to_end(SR.log_alerts(spark, f"{root}/topic", f"{root}/log", f"{root}/logger"))
        return sorted(spark_rows(SR.read_alert_log(spark, f"{root}/log")), key=repr)

    whole = logged("whole", [parts], {0})
    assert whole and logged("stopped", [parts[:1], parts[1:3], [], parts[3:], []], {0, 3, 4}) == whole


def test_an_alert_is_logged_open_and_resolved_later(spark, scratch):
    def minute(k: int) -> datetime:
        return datetime(2026, 3, 2, 0, k, tzinfo=timezone.utc)

    # Counts made up for this test, one batch of closed windows after another.
    batches = [[10, 10, 10, 10, 1], [1], [2, 3], [9, 9, 0]]
    folder, log, at = f"{scratch}/topic", f"{scratch}/log", 0
    states = []
    for k, counts in enumerate(batches):
        rows = [("t", minute(at + i + 1), c) for i, c in enumerate(counts)]
        at += len(counts)
        spark.createDataFrame(rows, "content_id string, window_end timestamp, play_count bigint").coalesce(1).write.mode("append").parquet(f"{scratch}/counts")
        source = spark.readStream.schema("content_id string, window_end timestamp, play_count bigint").parquet(f"{scratch}/counts")
        with SR.rocksdb_state(spark):
            run_to_end(SR.start_file_sink(SR.alert_messages(source), folder, f"{scratch}/publisher", None, ["topic"]))
        run_to_end(SR.log_alerts(spark, folder, log, f"{scratch}/logger"))
        states.append({r.window_end.minute: r.resolved_at and r.resolved_at.minute for r in SR.read_alert_log(spark, log).collect()})
    # The drops at 5 and 6 end at counts of 3.28 and 2.56.
    assert states == [{5: None}, {5: None, 6: None}, {5: None, 6: 8}, {5: 9, 6: 8, 11: None}]
