"""Properties over random inputs: counts sum to the plays, input order does not
matter, balances never go negative, and the ledger equals a walk over the requests."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.operators import privacy as P
from playlens.operators import trending as T
from tests.compare import walked_ledger

EVENTS = (
    "event_id string, event_type string, user_id_token string, content_id string, "
    "timestamp_ms long, region string, device_type string, arrival_ms long"
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

event_rows = st.lists(
    st.tuples(
        st.sampled_from(["play", "Play", "pause", None, "play "]),
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10 * 60_000)),
    ),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(rows=event_rows, seed=st.randoms())
def test_counts_sum_to_plays_in_any_order(spark, rows, seed):
    full = [(f"e{i}", t, "u", c, ts, "US", "mac", i) for i, (t, c, ts) in enumerate(rows)]
    plays = sum(1 for t, c, ts in rows if t == "play" and c is not None and ts is not None)
    shuffled = list(full)
    seed.shuffle(shuffled)
    a = T.play_counts(spark.createDataFrame(full, EVENTS))
    b = T.play_counts(spark.createDataFrame(shuffled, EVENTS).repartition(3))
    got_a = sorted(map(tuple, a.collect()))
    assert got_a == sorted(map(tuple, b.collect()))
    assert sum(r[-1] for r in got_a) == plays
    assert all(r[-1] > 0 for r in got_a)


requests = st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.integers(min_value=0, max_value=5 * 24 * 60)),
    min_size=1,
    max_size=80,
)


@SETTINGS
@given(reqs=requests, cost=st.sampled_from([0.1, 0.05, 0.3, 0.25]))
def test_ledger_equals_a_walk_and_never_goes_negative(spark, reqs, cost):
    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, tok, base + timedelta(minutes=m), "live") for i, (tok, m) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "request_id long, user_token string, query_time timestamp, endpoint string")
    got = P.budget_ledger(df, cost, partitions=4, bucket_width=7).orderBy("request_id").collect()
    assert len(got) == len(rows) and all(r.remaining >= 0 for r in got)
    for token in ("x", "y"):
        walked = walked_ledger([timedelta(minutes=m) for tok, m in reqs if tok == token], cost)
        own = [(r.granted, r.remaining, r.expires_at.timestamp()) for r in got if r.user_token == token]
        assert own == [(granted, left, (base + expires).timestamp()) for granted, left, expires in walked]
