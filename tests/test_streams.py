"""Streaming jobs against their batch forms: several micro-batches, restarts
from the checkpoint, replayed batches, and the late-row rule checked by a
brute-force replay."""

import os
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playlens.operators import anomalies as A
from playlens.operators import privacy as P
from playlens.operators import trending as T
from playlens.operators import audience as U
from playlens.sources.topic import landed_topic, normalize_landed
from playlens.streaming import anomalies as SA
from playlens.streaming import budget as SB
from playlens.streaming import counts as SC
from playlens.streaming import trending as ST
from playlens.streaming.runner import AVAILABLE_NOW, rocksdb_state, run_to_end, start_file_sink, started_with
from playlens.tables import stream_folder, table_path
from tests.compare import spark_rows
from tests.conftest import sf_dir
from tests.streamutil import feed, split_table

SF = sf_dir("sf0.01")


def _schema(spark, name, base=SF):
    return spark.read.parquet(table_path(base, name)).schema


def test_alert_log_ingest_equals_batch_log(spark, scratch):
    parts = split_table(table_path(SF, "alert_messages"), f"{scratch}/parts", 5, ["broker_ts", "partition", "offset"])
    live = f"{scratch}/live"
    feed(parts, live)
    topic = normalize_landed(stream_folder(spark, live, _schema(spark, "alert_messages"), 1))
    run_to_end(SA.run_log_ingest(topic, f"{scratch}/log", f"{scratch}/ck", AVAILABLE_NOW))
    streamed = SA.read_log(spark, f"{scratch}/log")
    batch = A.resolve_log(A.decode_alerts(landed_topic(spark, SF, "alert_messages")))
    assert sorted(spark_rows(streamed), key=repr) == sorted(spark_rows(batch), key=repr)


def _expected_bounds(parts, delay_ms=5000, window_ms=60000):
    """Brute force: per (title, window end), all plays and plays not late when read."""
    seen_max = None
    rows = []
    for p in parts:
        df = pq.read_table(p).to_pandas()
        plays = df[(df.event_type == "play") & df.content_id.notna() & df.timestamp_ms.notna()].copy()
        plays["we"] = (plays.timestamp_ms // window_ms) * window_ms + window_ms
        wm = None if seen_max is None else seen_max - delay_ms
        plays["late"] = False if wm is None else plays.we <= wm
        rows.append(plays[["content_id", "we", "late"]])
        m = df.timestamp_ms.dropna()
        if len(m):
            seen_max = m.max() if seen_max is None else max(seen_max, m.max())
    allp = pd.concat(rows)
    grouped = allp.groupby(["content_id", "we"]).agg(total=("late", "size"), late=("late", "sum"))
    grouped["not_late"] = grouped.total - grouped.late
    return grouped, seen_max


def test_stream_play_counts_between_non_late_and_all_plays(spark, scratch):
    parts = split_table(table_path(SF, "playback_events"), f"{scratch}/parts", 5, ["arrival_ms"])
    live, out = f"{scratch}/live", f"{scratch}/out"
    feed(parts, live)
    events = stream_folder(spark, live, _schema(spark, "playback_events"), 1)
    run_to_end(start_file_sink(SC.stream_play_counts(events), out, f"{scratch}/ck", AVAILABLE_NOW))
    got = spark.read.parquet(out).select("content_id", F.unix_millis("window_end").alias("we"), "play_count").toPandas()
    bounds, final_max = _expected_bounds(parts)
    assert len(got) > 0
    assert not got.duplicated(["content_id", "we"]).any()
    merged = got.merge(bounds.reset_index(), on=["content_id", "we"], how="left")
    assert merged.total.notna().all()
    assert (merged.play_count <= merged.total).all()
    assert (merged.play_count >= merged.not_late).all()
    closed = bounds.reset_index()
    closed = closed[(closed.we <= final_max - 5000) & (closed.not_late > 0)]
    missing = set(zip(closed.content_id, closed.we.astype("int64"))) - set(zip(got.content_id, got.we))
    assert not missing, sorted(missing)[:5]


def test_single_batch_stream_counts_equal_batch_counts(spark, scratch):
    events = spark.read.parquet(table_path(SF, "playback_events"))
    live = f"{scratch}/live"
    feed([table_path(SF, "playback_events")], live)
    stream = stream_folder(spark, live, events.schema)
    run_to_end(start_file_sink(SC.stream_play_counts(stream), f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch}/out")
    limit = events.select(F.max("timestamp_ms")).first()[0] - 5000
    want = T.play_counts(events).where(F.unix_millis("window_end") <= limit)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def _plays_stream(spark, scratch, batches, name):
    """Writes hand-built (title, type, second) batches as files and streams them one per trigger."""
    folder = f"{scratch}/{name}"
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        pdf = pd.DataFrame(
            [(f"e{i}-{j}", t, "tok", c, s * 1000, "US", "mac", s * 1000) for j, (c, t, s) in enumerate(batch)],
            columns=["event_id", "event_type", "user_id_token", "content_id", "timestamp_ms", "region",
                     "device_type", "arrival_ms"],
        )
        path = f"{folder}/b{i:03d}.parquet"
        pdf.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    schema = "event_id string, event_type string, user_id_token string, content_id string, timestamp_ms long, region string, device_type string, arrival_ms long"
    return stream_folder(spark, folder, schema, 1)


def test_late_plays_are_dropped_and_non_plays_advance_time(spark, scratch):
    stream = _plays_stream(spark, scratch, [[("a", "play", 10)], [("a", "play", 70)], [("b", "play", 20)],
                                           [("c", "play", 30), ("d", "play", 61)], [("z", "play", 200)]], "in1")
    run_to_end(start_file_sink(SC.stream_play_counts(stream), f"{scratch}/o1", f"{scratch}/c1", AVAILABLE_NOW))
    got = {(r.content_id, int(r.we // 1000)): r.play_count for r in
           spark.read.parquet(f"{scratch}/o1").select("content_id", (F.unix_millis("window_end")).alias("we"), "play_count").collect()}
    assert got.get(("a", 60)) == 1 and got.get(("a", 120)) == 1 and got.get(("d", 120)) == 1
    assert ("c", 60) not in got and ("z", 240) not in got
    assert got.get(("b", 60), 1) == 1

    stream = _plays_stream(spark, scratch, [[("a", "play", 10)], [("x", "pause", 200)], [("x", "pause", 300)]], "in2")
    run_to_end(start_file_sink(SC.stream_play_counts(stream), f"{scratch}/o2", f"{scratch}/c2", AVAILABLE_NOW))
    rows = spark.read.parquet(f"{scratch}/o2").collect()
    assert [(r.content_id, r.play_count) for r in rows] == [("a", 1)]


def test_trending_sinks_replay_rewrites_instead_of_duplicating(spark, scratch):
    batch = spark.createDataFrame(
        [("a", "2026-03-02-00", datetime(2026, 3, 2, 0, 1), 3), ("b", "2026-03-02-00", datetime(2026, 3, 2, 0, 2), 1)],
        "content_id string, date_hour string, window_end timestamp, play_count long",
    )
    sinks = ST.TrendingSinks(f"{scratch}/h", f"{scratch}/b", "s1")
    sinks(batch, 0)
    later = spark.createDataFrame(
        [("a", "2026-03-02-00", datetime(2026, 3, 2, 0, 5), 1)],
        "content_id string, date_hour string, window_end timestamp, play_count long",
    )
    sinks(later, 1)
    sinks(later, 1)
    hist = ST.read_history(spark, f"{scratch}/h")
    assert hist.count() == 3
    # A stream with a new checkpoint counts the same windows again.
    ST.TrendingSinks(f"{scratch}/h", f"{scratch}/b", "s2")(batch, 0)
    assert sorted(map(tuple, ST.read_history(spark, f"{scratch}/h").collect())) == sorted(map(tuple, hist.collect()))
    board = {r.content_id: r.play_count for r in ST.read_board(spark, f"{scratch}/b").collect()}
    assert board == {"a": 1, "b": 1}


def test_stream_drop_detector_over_batches(spark, scratch):
    series = [100, 100, 100, 100, 10, 10, 100, 100, 100, 100, 35, 19, 19, 19, 20, 3]
    folder = f"{scratch}/counts"
    os.makedirs(folder)
    for i in range(0, len(series), 3):
        pdf = pd.DataFrame(
            [("a", pd.Timestamp("2026-03-02", tz="UTC") + pd.Timedelta(minutes=7 * j), c) for j, c in enumerate(series) if i <= j < i + 3],
            columns=["content_id", "window_end", "play_count"],
        )
        path = f"{folder}/c{i:03d}.parquet"
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    counts = stream_folder(spark, folder, "content_id string, window_end timestamp, play_count long", 1)
    alerts = SA.detect_stream_drops(counts)
    with rocksdb_state(spark):
        query = start_file_sink(alerts, f"{scratch}/alerts", f"{scratch}/ck", AVAILABLE_NOW)
    run_to_end(query)
    got = spark.read.parquet(f"{scratch}/alerts").toPandas().sort_values("window_end")
    batch = A.drop_anomalies(spark.read.parquet(folder)).toPandas().sort_values("window_end")
    assert list(got.drop_percent) == list(batch.drop_percent) == [87.8, 84.4, 73.2, 65.2, 81.3]
    assert list(got.anomaly_id) == list(batch.anomaly_id)


def test_anomaly_stream_on_a_topic_built_from_events(spark, scratch):
    base = sf_dir("sf0.1")
    events = spark.read.parquet(table_path(base, "playback_events"))
    topic = events.select(
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.to_json(F.struct("event_id", "event_type", "user_id_token", "content_id", "timestamp_ms", "region", "device_type")).alias("value"),
        F.timestamp_millis("arrival_ms").alias("broker_ts"),
    )
    topic.write.parquet(f"{scratch}/topic")
    stream = normalize_landed(stream_folder(spark, f"{scratch}/topic", spark.read.parquet(f"{scratch}/topic").schema))
    run_to_end(SA.run_anomaly_pipeline(stream, f"{scratch}/alerts", f"{scratch}/log", f"{scratch}/ck", AVAILABLE_NOW))
    got = SA.read_alerts(spark, f"{scratch}/alerts").drop("value")
    limit = events.select(F.max("timestamp_ms")).first()[0] - 5000
    want = A.drop_anomalies(T.play_counts(events)).where(F.unix_millis("window_end") <= limit)
    assert want.count() > 100
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)
    log = SA.read_log(spark, f"{scratch}/log")
    assert log.count() == want.count()


def test_budget_stream_decisions_equal_the_ledger(spark, scratch):
    parts = split_table(table_path(SF, "budget_requests"), f"{scratch}/parts", 5, ["request_id"])
    live = f"{scratch}/live"
    feed(parts, live)
    stream = stream_folder(spark, live, _schema(spark, "budget_requests"), 1)
    run_to_end(SB.run_budget_stream(stream, f"{scratch}/audit", f"{scratch}/ck", AVAILABLE_NOW, delay="2 hours"))
    got = SB.read_decisions(spark, f"{scratch}/audit")
    ledger = P.budget_ledger(spark.read.parquet(table_path(SF, "budget_requests")))
    n = got.count()
    assert n > 2000
    expected = ledger.join(got.select("request_id"), "request_id", "left_semi")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)


def test_stream_active_users_single_batch_equals_sketch_windows(spark, scratch):
    events = spark.read.parquet(table_path(SF, "playback_events"))
    feed([table_path(SF, "playback_events")], f"{scratch}/live")
    stream = stream_folder(spark, f"{scratch}/live", events.schema)
    run_to_end(start_file_sink(SC.stream_active_users(stream), f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch}/out")
    limit = events.select(F.max("timestamp_ms")).first()[0] - 5000
    want = U.active_users_sketch(events).where(F.unix_millis("window_end") <= limit)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_stream_active_users_of_many_windows_sorts_no_rows(spark, scratch):
    events = spark.range(900).selectExpr("id * 20000 AS timestamp_ms", "CAST(id % 7 AS STRING) AS user_id_token")
    events.coalesce(1).write.parquet(f"{scratch}/events")
    stream = stream_folder(spark, f"{scratch}/events", events.schema)
    # Without a batch that only closes windows, the last one is that of the events.
    with started_with(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        query = run_to_end(SC.run_active_users(stream, f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW))
    nodes, sorted_by = [query._jsq.streamingQuery().lastExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.getClass().getSimpleName() == "ObjectHashAggregateExec":
            sorted_by.append(node.metrics().apply("numTasksFallBacked").value())
    assert sorted_by and not any(sorted_by)


def test_budget_stream_resumes_from_its_checkpoint(spark, scratch):
    parts = split_table(table_path(SF, "budget_requests"), f"{scratch}/parts", 6, ["request_id"])
    live, ck, audit = f"{scratch}/live", f"{scratch}/ck", f"{scratch}/audit"
    schema = _schema(spark, "budget_requests")
    for chunk in (parts[:3], parts[3:]):
        feed(chunk, live)
        stream = stream_folder(spark, live, schema, 1)
        run_to_end(SB.run_budget_stream(stream, audit, ck, AVAILABLE_NOW, delay="2 hours"))
    got = SB.read_decisions(spark, audit)
    assert got.count() == got.select("request_id").distinct().count() > 2000
    ledger = P.budget_ledger(spark.read.parquet(table_path(SF, "budget_requests")))
    expected = ledger.join(got.select("request_id"), "request_id", "left_semi")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)


def test_replayed_batches_add_attempts_and_delete_nothing(spark, scratch):
    from playlens.sources.sinks import read_batches, write_batch

    rows = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    write_batch(rows, f"{scratch}/t", 0)
    before = sorted(os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/t") for f in fs)
    write_batch(rows, f"{scratch}/t", 0)
    write_batch(rows.limit(1), f"{scratch}/t", 1)
    after = sorted(os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/t") for f in fs)
    assert set(before) <= set(after)
    got = sorted((r.id, r.v, r.batch_id) for r in read_batches(spark, f"{scratch}/t").collect())
    assert got == [(1, "x", 0), (1, "x", 1), (2, "y", 0)]


def test_streams_that_share_a_folder_keep_all_their_rows(spark, scratch):
    from playlens.sources.sinks import read_batches, stream_key, write_batch

    for checkpoint, ids in (("/a/detector", [1, 2, 3]), ("/a/ingest", [4, 5, 6])):
        write_batch(spark.createDataFrame([(i,) for i in ids], "id long"), f"{scratch}/t", 0, stream_key(checkpoint))
    assert sorted(r.id for r in read_batches(spark, f"{scratch}/t").collect()) == [1, 2, 3, 4, 5, 6]


def test_read_topic_batch_and_stream_give_the_same_messages(spark, scratch):
    from playlens.sources.topic import read_topic

    options = {"path": table_path(SF, "event_messages")}
    batch = read_topic(spark, "parquet", dict(options))
    stream = read_topic(spark, "parquet", dict(options), streaming=True)
    run_to_end(start_file_sink(stream, f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW))
    got = spark.read.parquet(f"{scratch}/out")
    assert got.columns == ["partition", "offset", "value", "timestamp"]
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(batch), key=repr)
    assert got.select("partition", "offset").distinct().count() == got.count()
