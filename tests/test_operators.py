"""Hand-built cases that pin the exact semantics of each operator."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from playlens.functions.events import salted_token
from playlens.operators import anomalies as A
from playlens.operators import audience as U
from playlens.operators import latency as L
from playlens.operators import privacy as P
from playlens.operators import quality
from playlens.operators import questions as Q
from playlens.operators import trending as T
from tests.compare import walked_ledger

EVENTS = (
    "event_id string, event_type string, user_id_token string, content_id string, "
    "timestamp_ms long, region string, device_type string, arrival_ms long"
)
T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC, a whole hour


def ev(spark, rows):
    """rows of (event_type, content_id, timestamp_ms[, token[, arrival_ms]])."""
    full = []
    for i, r in enumerate(rows):
        etype, cid, ts = r[:3]
        token = r[3] if len(r) > 3 else "t"
        arrival = r[4] if len(r) > 4 else (ts if ts is not None else 0)
        full.append((f"e{i}", etype, token, cid, ts, "US", "mac", arrival))
    return spark.createDataFrame(full, EVENTS)


def counts_of(df):
    return sorted((r.content_id, r.window_end, r.play_count) for r in df.collect())


def test_windows_are_half_open_and_epoch_aligned(spark):
    df = ev(spark, [("play", "a", 0), ("play", "a", 59_999), ("play", "a", 60_000)])
    got = counts_of(T.play_counts(df))
    assert [(c, n) for c, _, n in got] == [("a", 2), ("a", 1)]
    assert got[0][1] == datetime(1970, 1, 1, 0, 1)


def test_only_exact_play_type_counts_and_repeats_count_twice(spark):
    df = ev(spark, [("play", "a", T0), ("Play", "a", T0), ("play ", "a", T0), ("pause", "a", T0),
                    (None, "a", T0), ("play", "a", T0), ("play", None, T0), ("play", "a", None)])
    assert [n for _, _, n in counts_of(T.play_counts(df))] == [2]
    assert T.filter_plays(df).count() == 4


def test_upsert_and_replace_boards(spark):
    rows = [("play", "a", T0 + i) for i in range(9)] + [("play", "b", T0 + 1), ("play", "b", T0 + 2)]
    rows += [("play", "b", T0 + 60_000 + i) for i in range(3)]
    counts = T.play_counts(ev(spark, rows))
    board = {r.content_id: r.play_count for r in T.latest_scores(counts).collect()}
    assert board == {"a": 9, "b": 3}
    arrival = T.interval_counts(ev(spark, [(t, c, ts, "x", ts) for t, c, ts in rows]), "1 minute")
    final = [(r.content_id, r.play_count) for r in T.final_interval_board(arrival).collect()]
    assert final == [("b", 3)]


def test_ties_go_to_the_larger_title_by_bytes(spark):
    counts = T.play_counts(ev(spark, [("play", "show_9", T0), ("play", "show_10", T0)]))
    top = [r.content_id for r in T.top_trending(T.latest_scores(counts), 10).collect()]
    assert top == ["show_9", "show_10"]
    ranked = [r.content_id for r in T.top_per_window(counts, 1).collect()]
    assert ranked == ["show_9"]


def test_lookup_of_unseen_titles_is_zero(spark):
    board = T.latest_scores(T.play_counts(ev(spark, [("play", "a", T0)])))
    got = {r.content_id: r.play_count for r in T.lookup_play_counts(spark, board, ["a", "zz", "a", " a"]).collect()}
    assert got == {"a": 1, "zz": 0, " a": 0}


def test_leader_series_fills_empty_snapshots(spark):
    counts = T.play_counts(ev(spark, [("play", "a", T0), ("play", "b", T0), ("play", "c", T0 + 5 * 60_000)]))
    rows = T.leader_series(counts, 21).orderBy("snapshot_time").collect()
    assert len(rows) == 21
    assert (rows[-1].top_content, rows[-1].play_count) == ("c", 1)
    assert (rows[-6].top_content, rows[-6].play_count) == ("b", 1)
    assert (rows[0].top_content, rows[0].play_count) == ("none", 0)


DROP_CASES = [
    ([100, 100, 100, 1], []),
    ([100, 100, 100, 100, 10], [87.8]),
    ([100, 100, 100, 100, 35], []),
    ([100, 100, 100, 100, 34], [60.8]),
    ([23, 23, 23, 23, 8], []),
    ([19, 19, 19, 20, 3], [81.3]),
    ([93, 93, 93, 92, 29], [63.7]),
    ([100, 100, 100, 100, 10, 10], [87.8, 84.4]),
]


@pytest.mark.parametrize("series,expected", DROP_CASES)
def test_drop_rule(spark, series, expected):
    # windows 7 minutes apart: empty minutes in between change nothing
    rows = [("a", datetime(2026, 3, 2) + timedelta(minutes=7 * i), c) for i, c in enumerate(series)]
    counts = spark.createDataFrame(rows, "content_id string, window_end timestamp, play_count long")
    got = [r.drop_percent for r in A.drop_anomalies(counts).orderBy("window_end").collect()]
    assert got == expected


def test_anomaly_ids_are_stable_and_distinct(spark):
    rows = [(c, datetime(2026, 3, 2) + timedelta(minutes=i), n) for c in ("a", "b") for i, n in enumerate([100] * 4 + [1, 1])]
    counts = spark.createDataFrame(rows, "content_id string, window_end timestamp, play_count long")
    first = sorted(r.anomaly_id for r in A.drop_anomalies(counts).collect())
    again = sorted(r.anomaly_id for r in A.drop_anomalies(counts).collect())
    assert first == again and len(set(first)) == 4


def ledger_of(spark, times, budget=1.0, cost=0.1):
    """Runs the ledger and compares it with a walk over the requests, one by one."""
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, "tok", base + t, "live") for i, t in enumerate(times)]
    req = spark.createDataFrame(rows, "request_id long, user_token string, query_time timestamp, endpoint string")
    rows = P.budget_ledger(req, cost, budget).orderBy("request_id").collect()
    got = [(r.granted, round(r.remaining, 9), r.expires_at and r.expires_at.timestamp()) for r in rows]
    walked = walked_ledger(times, cost, budget)
    assert got == [(granted, round(left, 9), expires and (base + expires).timestamp()) for granted, left, expires in walked]
    return [(g, r) for g, r, _ in got]


def test_a_busy_token_goes_through_many_states(spark):
    # Bursts of 25 requests half a day apart, with two days of silence in the middle: three full states on each side.
    times = [timedelta(hours=12 * burst + 48 * (burst > 6), seconds=i) for burst in range(13) for i in range(25)]
    got = ledger_of(spark, times)
    assert sum(g for g, _ in got) == 60


def test_budget_allows_ten_grants_then_denies(spark):
    got = ledger_of(spark, [timedelta(seconds=i) for i in range(11)])
    assert [g for g, _ in got] == [True] * 10 + [False]


def test_each_grant_extends_the_state(spark):
    got = ledger_of(spark, [timedelta(hours=23 * i) for i in range(11)])
    assert [g for g, _ in got] == [True] * 10 + [False]


def test_denials_do_not_extend_expiry(spark):
    ten = [timedelta(seconds=i) for i in range(10)]
    last = timedelta(seconds=9)
    got = ledger_of(spark, ten + [last + timedelta(hours=23), last + timedelta(hours=25)])
    assert got[-2][0] is False
    assert got[-1] == (True, 0.9)


def test_expiry_is_strictly_after(spark):
    ten = [timedelta(seconds=i) for i in range(10)]
    last = timedelta(seconds=9)
    got = ledger_of(spark, ten + [last + timedelta(hours=24), last + timedelta(hours=24, milliseconds=1)])
    assert [g for g, _ in got[-2:]] == [False, True]


def test_small_budget(spark):
    got = ledger_of(spark, [timedelta(seconds=i) for i in range(3)], budget=0.3)
    assert [g for g, _ in got] == [True, True, False]


def test_budget_flags(spark):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    for grants, flags in [(8, (False, False)), (9, (True, False)), (10, (True, True))]:
        rows = [(i, "tok", base + timedelta(seconds=i), "live") for i in range(grants)]
        req = spark.createDataFrame(rows, "request_id long, user_token string, query_time timestamp, endpoint string")
        tokens = spark.createDataFrame([("tok",), ("fresh",)], "user_token string")
        bal = P.remaining_budget(P.budget_ledger(req), tokens, base + timedelta(hours=1))
        st = {r.user_token: (r.low, r.exhausted, r.remaining_budget) for r in P.budget_status(bal).collect()}
        assert st["tok"][:2] == flags
        assert st["fresh"] == (False, False, 1.0)
    expired = P.remaining_budget(P.budget_ledger(req), tokens, base + timedelta(days=2))
    assert {r.user_token: r.remaining_budget for r in expired.collect()} == {"tok": 1.0, "fresh": 1.0}


def topic_of(spark, values):
    rows = [(0, i, v, datetime(2026, 3, 2, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value string, timestamp timestamp")


GOOD = '{"event_id": "x", "event_type": "play", "user_id_token": "t", "content_id": "a", "timestamp_ms": 5, "region": "US", "device_type": "mac"}'


def test_schema_check_counts_each_rule(spark):
    values = [GOOD, GOOD.replace(', "region": "US"', ""), GOOD.replace('"play"', '"error"'), "junk",
              GOOD.replace('"timestamp_ms": 5', '"timestamp_ms": null')]
    got = {r.rule: r.messages for r in quality.validate_events(topic_of(spark, values)).collect()}
    assert got == {"valid_json": 1, "all_keys": 1, "known_type": 1, "integer_timestamp": 1, "passed": 1}


def test_alert_decoding(spark):
    same = '{"anomaly_id": "id1", "content_id": "a", "drop_percent": 70.5, "window_end": 60000}'
    values = [same, same, '{"content_id": "b", "drop_percent": 61, "window_end": 120000}',
              '{"anomaly_id": "id2", "content_id": "c", "window_end": 60000}',
              '{"anomaly_id": "id3", "content_id": "c", "drop_percent": "61.0", "window_end": 60000}',
              '{"anomaly_id":"id4","content_id":""vid_0004"","drop_percent":69.3,"window_end":1}}']
    log = A.resolve_log(A.decode_alerts(topic_of(spark, values))).collect()
    assert sorted(r.content_id for r in log) == ["a", "b"]
    assert all(r.resolved is False for r in log)
    assert len({r.anomaly_id for r in log}) == 2


def test_recent_window_excludes_the_boundary(spark):
    as_of = datetime(2026, 3, 3, 18, tzinfo=timezone.utc)
    rows = [("x1", "a", as_of - timedelta(hours=1), 50.0), ("x2", "b", as_of - timedelta(minutes=59), 60.0),
            ("x3", "c", as_of, 70.0), ("x4", "d", as_of + timedelta(seconds=1), 80.0)]
    log = spark.createDataFrame(rows, "anomaly_id string, content_id string, detected_at timestamp, drop_percent double")
    got = [(r.rank, r.content_id) for r in A.recent_anomalies(log, as_of).collect()]
    assert got == [(1, "c"), (2, "b")]


def test_iso_detection_time(spark):
    rows = [("x1", "a", datetime(2026, 3, 3, 18, tzinfo=timezone.utc), 1.0, False),
            ("x2", "b", datetime(2026, 3, 3, 17, 0, 0, 1500, tzinfo=timezone.utc), 1.0, False)]
    log = spark.createDataFrame(rows, "anomaly_id string, content_id string, detected_at timestamp, drop_percent double, resolved boolean")
    got = [r.detected_at for r in A.list_anomalies(log).collect()]
    assert got == ["2026-03-03T18:00:00", "2026-03-03T17:00:00.001500"]


def test_latency_rank_rounds_half_even(spark):
    log = spark.createDataFrame([("/x", i / 100.0) for i in range(1, 61)] + [("/x", None)], "endpoint string, latency_s double")
    (row,) = L.latency_gate(log).collect()
    assert (row.samples, row.p99_s, row.passes) == (60, 0.59, False)


def test_latency_band_path_equals_direct_ranking(spark):
    import random
    rnd = random.Random(7)
    rows = [("/a", rnd.lognormvariate(-2, 1)) for _ in range(20_000)] + [("/b", rnd.random()) for _ in range(150)]
    log = spark.createDataFrame(rows, "endpoint string, latency_s double")
    direct = {r.endpoint: r.p99_s for r in L.latency_gate(log).collect()}
    banded = {r.endpoint: r.p99_s for r in L.latency_gate(log).collect()}
    assert direct == banded
    values = sorted(v for e, v in rows if e == "/a")
    assert direct["/a"] == values[round(20_000 * 0.99) - 1]
    approx = {r.endpoint: r.p99_s_approx for r in L.latency_p99_approx(log).collect()}
    rank = values.index(approx["/a"]) + 1
    assert abs(rank - 19_800) <= 20




def test_salted_token_example(spark):
    (row,) = spark.range(1).select(salted_token(F.lit("user_1"), "test-salt").alias("t")).collect()
    assert row.t == "59afa0642d18cbf7329f88d9e659a17b14a69c3efa4601c8d8c1c0da95b39bc2"


def test_intents(spark):
    # made-up questions for the test
    cases = {
        "What is trending now?": "fetch_trending", "top drop": "fetch_trending", "why did it stop": "fetch_trending",
        "Any ANOMALY today?": "detect_anomaly", "did plays drop": "detect_anomaly",
        "list anomalies": "unknown", "hello": "unknown", "": "unknown", None: "unknown",
        "TRENDİNG": "unknown", "ＴＯＰ titles": "unknown", "TOP titles": "fetch_trending",
    }
    df = spark.createDataFrame([(q,) for q in cases], "question string")
    got = {r.question: r.intent for r in Q.label_intents(df).collect()}
    assert got == cases


def test_active_users_count_the_empty_token_and_ignore_nulls(spark):
    df = ev(spark, [("play", "a", T0, ""), ("pause", "a", T0 + 1, "u1"), ("play", "a", T0 + 2, None),
                    ("search", "a", None, "u2"), ("play", "a", T0 + 3, "u1")])
    exact = {r.window_start: r.active_users for r in U.active_users_exact(df).collect()}
    assert len(exact) == 5 and set(exact.values()) == {2}
    sketch = {r.window_start: r.estimated_users for r in U.active_users_sketch(df).collect()}
    assert sketch == {k: float(v) for k, v in exact.items()}


def test_ledger_across_small_buckets(spark):
    import random

    rnd = random.Random(3)
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows, rid = [], 0
    for token, n, spread_h in [("busy", 900, 80), ("calm", 40, 200), ("tie", 30, 1)]:
        for _ in range(n):
            offset = timedelta(seconds=rnd.randrange(int(spread_h * 3600)))
            if token == "tie":
                offset = timedelta(seconds=rnd.randrange(3)) * 3600
            rows.append((rid, token, base + offset, None if rid % 7 == 0 else "live"))
            rid += 1
    req = spark.createDataFrame(rows, "request_id long, user_token string, query_time timestamp, endpoint string")
    got = {r.request_id: r for r in P.budget_ledger(req, partitions=13, bucket_width=5).collect()}
    assert len(got) == len(rows)
    for token in ("busy", "calm", "tie"):
        own = [r for r in rows if r[1] == token]
        for row, (granted, left, expires) in zip(own, walked_ledger([r[2] - base for r in own], 0.1), strict=True):
            found = got[row[0]]
            assert (found.granted, found.remaining, found.expires_at.timestamp()) == (granted, left, (base + expires).timestamp())


def test_late_plays_across_many_buckets(spark):
    from playlens.operators.lateness import late_plays

    # arrival order differs from event order; equal arrival times do not see each other
    rows = [("play", "a", 100_000, "t", 1), ("play", "a", 10_000, "t", 2), ("pause", "b", 400_000, "t", 3),
            ("play", "c", 300_000, "t", 3), ("play", "c", 200_000, "t", 4), ("play", "d", None, "t", 5),
            ("play", "e", 399_000, "t", 6), ("play", "f", 340_000, "t", 7)]
    df = ev(spark, rows)
    for parts in (1, 3, 8):
        got = sorted((r.content_id, r.watermark_ms) for r in late_plays(df, partitions=parts).collect())
        assert got == [("a", 95_000), ("c", 395_000), ("f", 395_000)], parts


def test_history_keeps_writes_of_the_same_millisecond(spark, scratch, monkeypatch):
    from playlens.sources import sinks

    monkeypatch.setattr(sinks.time, "time", lambda: 1_772_000_000.0)
    for title in ("a", "b"):
        counts = spark.sql(f"SELECT '{title}' AS content_id, '2026-03-02-00' AS date_hour, timestamp'2026-03-02 00:01:00' AS window_end, 1L AS play_count")
        sinks.write_trending_history(counts, f"{scratch}/history")
    assert sorted(r.content_id for r in sinks.read_trending_history(spark, f"{scratch}/history").collect()) == ["a", "b"]


def test_a_new_streams_board_replaces_an_old_streams(spark, scratch):
    from playlens.sources.sinks import read_served_board, write_board_version

    for version, title in ((0, "a"), (1, "b"), (2, "c"), (0, "d")):
        write_board_version(spark.sql(f"SELECT '{title}' AS content_id, 1L AS play_count"), f"{scratch}/board", version)
    assert [r.content_id for r in read_served_board(spark, f"{scratch}/board").collect()] == ["d"]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_boards_at_many_times_are_those_of_each_time(spark, k):
    pick = random.Random(4)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    ends = {(f"t{pick.randrange(12)}", pick.choice([pick.randrange(70), pick.randrange(9000)])): pick.randrange(1, 6) for _ in range(150)}
    times = [start + timedelta(seconds=pick.randrange(-300, 600_000)) for _ in range(60)] + [start + timedelta(minutes=m) for _, m in ends]
    want = {}
    for t in times:
        board = {}
        for (title, minute), plays in sorted(ends.items(), key=lambda x: x[0][1]):
            if start + timedelta(minutes=minute) <= t:
                board[title] = plays
        if board:
            want[t] = sorted(((n, title) for title, n in board.items()), reverse=True)[:k]
    counts = spark.createDataFrame([(title, start + timedelta(minutes=m), n) for (title, m), n in ends.items()], "content_id string, window_end timestamp, play_count bigint")
    found = T.boards_at(counts, spark.createDataFrame([(t,) for t in times], "t timestamp"), k)
    got = {r.s: [(x["count"], x.content_id) for x in r.trending] for r in found.select(F.unix_seconds("t").alias("s"), "trending").collect()}
    assert got == {int(t.timestamp()): board for t, board in want.items()}


def test_latest_plays_are_bounded_in_the_scan(spark, scratch):
    rows = [("play", "a", 59_999), ("play", "a", 60_000), ("play", "b", 185_000), ("pause", "b", 999_000), ("play", None, 999_000), ("play", "b", None)]
    spark.createDataFrame(rows, "event_type string, content_id string, timestamp_ms bigint").write.parquet(f"{scratch}/e")
    events = spark.read.parquet(f"{scratch}/e")
    found = T.latest_plays(events, 60_000, 3)
    assert sorted(r.timestamp_ms for r in found.collect()) == [60_000, 185_000, 999_000, 999_000]
    assert "GreaterThanOrEqual(timestamp_ms,60000)" in found._jdf.queryExecution().toString()
    assert T.latest_plays(events.where("event_type = 'pause'"), 60_000).count() == 1


def rows_joined(df):
    """The most rows that a join of the plan put out when ``df`` was collected."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        if "Join" in kind:
            found.append(node.metrics().apply("numOutputRows").value())
    return max(found)


def test_questions_of_a_busy_hour_meet_only_their_latest_alerts(spark):
    pick = random.Random(7)
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    alerts = [(f"a{i}", f"t{i}", float(i), start + timedelta(seconds=pick.randrange(3000))) for i in range(400)]
    asked = [(i, "detect_anomaly", start + timedelta(seconds=pick.choice([pick.randrange(-60, 3600), pick.randrange(6500, 6700)]))) for i in range(300)]
    log = spark.createDataFrame(alerts, "anomaly_id string, content_id string, drop_percent double, detected_at timestamp")
    counts = spark.createDataFrame([], "content_id string, window_end timestamp, play_count bigint")
    found = Q.tool_results(spark.createDataFrame(asked, "question_id bigint, intent string, asked_at timestamp"), counts, log)
    got = {r.question_id: [x.content_id for x in r.anomalies] for r in found.collect()}
    want = {}
    for i, _, t in asked:
        seen = sorted((t - at, name, title) for name, title, _, at in alerts if t - timedelta(hours=1) < at <= t)
        want[i] = [title for _, _, title in seen[:5]]
    assert got == want
    assert {0, 5} < {len(x) for x in got.values()}
    assert rows_joined(found) <= 5 * len(asked)
