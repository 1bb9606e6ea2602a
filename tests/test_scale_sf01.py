"""Checks on the sf0.1 tables, where drops at minute level and large endpoints exist."""

import math
import os

import duckdb

from playlens.plans import anomalies, logs
from tests.compare import assert_same_rows, duck
from tests.conftest import DATA_DIR

BASE = os.path.join(DATA_DIR, "sf0.1")


def test_minute_drops_match_duckdb_sql(spark):
    expected = duck(anomalies.DROP_ANOMALIES_SQL, BASE)
    assert len(expected) > 100
    assert_same_rows(anomalies.drop_anomalies(spark, BASE), expected)


def test_alert_messages_match_duckdb_sql(spark):
    assert_same_rows(anomalies.anomaly_alert_messages(spark, BASE), duck(anomalies.ANOMALY_ALERT_MESSAGES_SQL, BASE))


def test_approximate_p99_is_within_the_rank_tolerance(spark):
    got = {r.endpoint: (r.samples, r.p99_s_approx, r.passes) for r in logs.latency_p99_approx(spark, BASE).collect()}
    path = os.path.join(BASE, "request_log.parquet")
    rows = duckdb.sql(f"SELECT endpoint, latency_s FROM '{path}' WHERE latency_s IS NOT NULL").fetchall()
    by_endpoint = {}
    for endpoint, latency in rows:
        by_endpoint.setdefault(endpoint, []).append(latency)
    assert set(got) == set(by_endpoint)
    for endpoint, values in by_endpoint.items():
        values.sort()
        n = len(values)
        r = round(n * 99 / 100)  # Python rounds halves to even, as the gate does
        r = min(max(r, 1), n)
        samples, approx, passes = got[endpoint]
        assert samples == n
        ranks = [i + 1 for i, v in enumerate(values) if v == approx]
        tolerance = math.ceil(0.001 * n)
        assert ranks and min(abs(x - r) for x in ranks) <= tolerance, endpoint
        assert passes == (approx < 0.5)
