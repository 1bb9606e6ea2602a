"""Users' histories against DuckDB SQL, and with one very busy user."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from playlens.operators.viewing import serve_histories
from playlens.plans import privacy
from tests.compare import assert_same_rows, duck
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_duckdb_sql(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    assert_same_rows(privacy.user_history_job(spark, base), duck(privacy.USER_HISTORY_SQL, base))


def test_a_busy_user_gets_every_play_before_each_request(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    ms = int(start.timestamp() * 1000)
    plays = [("busy" if k % 3 == 0 else f"u{k}", "play", f"t{k % 7}", ms + 1000 * k) for k in range(3000)]
    requests = [(k, "busy", start + timedelta(seconds=250 * (k // 2), microseconds=k % 2)) for k in range(14)] + [(99, "new", start), (100, None, start), (101, "busy", None)]
    got = {r.request_id: r for r in serve_histories(
        spark.createDataFrame(requests, "request_id bigint, user_token string, query_time timestamp"),
        spark.createDataFrame(plays, "user_id_token string, event_type string, content_id string, timestamp_ms bigint"),
    ).collect()}
    assert set(got) == {*range(14), 99} and [got[k].granted for k in range(14)] == [True] * 10 + [False] * 4
    for k in range(10):
        before = [p for p in plays if p[0] == "busy" and start + timedelta(milliseconds=p[3] - ms) < requests[k][2]]
        assert {h.content_id: h.plays for h in got[k].history} == Counter(p[2] for p in before) and got[k].trending is None
        assert [h.last_played_ms for h in got[k].history] == sorted({p[2]: p[3] for p in before}.values(), reverse=True)
    assert all(got[k].history is None and len(got[k].trending) == 7 for k in range(10, 14))
    assert got[99].history == []
