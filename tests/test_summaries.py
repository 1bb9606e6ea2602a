"""Stored summaries and noisy counts against exact results."""

import math
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from playlens.operators import latency as L
from playlens.operators.favourites import drawn_noise, favourite_counts, publish_favourites
from playlens.plans import audience, logs
from playlens.tables import read_table
from tests.compare import duck, rows, spark_rows
from tests.conftest import DATA_DIR, sf_dir


def within(values: np.ndarray, q: float, found: float) -> bool:
    """Whether found is a value with a rank near that of the gate."""
    n, values = len(values), np.sort(values)
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    r, off = round(n * 99 / 100) if (n * 99) % 100 != 50 else 2 * round(n * 99 / 200), math.ceil(0.002 * n)
    return low <= high and low - off <= r <= high + off


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trailing_latencies_are_near_the_exact_ones(spark, folder):
    log = pd.read_parquet(os.path.join(DATA_DIR, folder, "request_log.parquet")).dropna(subset=["latency_s"])
    log["minute"] = log.requested_at.dt.floor("min").dt.tz_localize(None)
    got = logs.latency_history_job(spark, os.path.join(DATA_DIR, folder)).toPandas()
    want = {(e, m + pd.Timedelta(minutes=k)) for e, m in set(zip(log.endpoint, log.minute)) for k in range(1, 61)}
    assert len(got) == len(want) and set(zip(got.endpoint, got.window_end)) == want
    by_endpoint = {e: part.sort_values("minute") for e, part in log.groupby("endpoint")}
    for r in got.sample(400, random_state=1).itertuples():
        part = by_endpoint[r.endpoint]
        part = part[(part.minute >= r.window_end - pd.Timedelta(hours=1)) & (part.minute < r.window_end)]
        assert r.samples == len(part) and within(part.latency_s.to_numpy(), 0.99, r.p99_s_approx) and r.passes == (r.p99_s_approx < 0.5)


def test_any_range_is_answered_from_summaries(spark):
    values = np.random.default_rng(3).lognormal(size=200_000)
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    log = pd.DataFrame({"endpoint": "/a", "requested_at": [start + timedelta(seconds=k % 90_000) for k in range(len(values))], "latency_s": values})
    summaries = L.latency_summaries(spark.createDataFrame(log)).checkpoint()
    for first, last in ((0, 90_000), (600, 30_000), (60, 120)):
        found = L.latency_between(summaries, start + timedelta(seconds=first), start + timedelta(seconds=last)).first()
        part = values[[first <= k % 90_000 < last for k in range(len(values))]]
        assert found.samples == len(part) and within(part, 0.99, found.p99_s_approx)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_returning_viewers_are_near_the_exact_ones(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    got, want = sorted(spark_rows(audience.returning_viewers_job(spark, base))), sorted(rows(duck(audience.RETURNING_VIEWERS_SQL, base)))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and all(abs(a - b) <= max(1, 0.03 * w[1]) for a, b in zip(g[1:], w[1:]))


def test_favourites_are_published_once(spark, scratch):
    events = read_table(spark, sf_dir("sf0.01"), "playback_events")
    want = duck("""WITH n AS (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day, user_id_token AS u, content_id AS c, count(*) AS n FROM playback_events
        WHERE event_type = 'play' AND content_id IS NOT NULL AND timestamp_ms IS NOT NULL AND user_id_token IS NOT NULL GROUP BY ALL),
        best AS (SELECT day, arg_max(c, (n, c)) AS c FROM n GROUP BY day, u)
        SELECT d.day, t.c, count(b.c) AS viewers FROM (SELECT DISTINCT day FROM n) d CROSS JOIN (SELECT DISTINCT c FROM n) t
        LEFT JOIN best b ON b.day = d.day AND b.c = t.c GROUP BY ALL""", sf_dir("sf0.01"))
    true = {r[:2]: r[2] for r in spark_rows(favourite_counts(events).select("day", "content_id", "viewers"))}
    assert sorted((k[1], v) for k, v in true.items()) == sorted((r[1], r[2]) for r in rows(want))
    first = events.where("timestamp_ms < 1772496000000")  # before 3 March
    some = {r[:2]: r[2] for r in spark_rows(publish_favourites(first, f"{scratch}/f"))}
    found = {r[:2]: r[2] for r in spark_rows(publish_favourites(events, f"{scratch}/f"))}
    assert set(found) == set(true) and len(some) < len(found) and all(found[k] == v for k, v in some.items())
    assert spark_rows(publish_favourites(events, f"{scratch}/f").orderBy("day", "content_id")) == sorted((*k, v) for k, v in found.items())
    assert 5 < np.mean([abs(found[k] - true[k]) for k in true]) < 15


def test_noise_has_the_stated_spread():
    noise = drawn_noise(200_000, 0.1)
    assert abs(np.abs(noise).mean() - 10) < 0.2 and abs(noise.mean()) < 0.2 and np.abs(noise).max() < 400
    assert abs((noise == 0).mean() / (noise == 10).mean() / math.e - 1) < 0.1
