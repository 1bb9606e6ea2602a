"""Each job with DuckDB SQL returns exactly the rows the SQL states, on the odd
tables (nulls, repeats, repeated keys) and on the sf0.01 tables."""

import pytest

from playlens.plans import trending
from tests.compare import assert_same_rows, duck
from tests.conftest import DATA_DIR

import os


from playlens.plans import anomalies, audience

MORE = [
    ("trailing_baseline", anomalies.trailing_baseline, anomalies.TRAILING_BASELINE_SQL),
    ("drop_anomalies", anomalies.drop_anomalies, anomalies.DROP_ANOMALIES_SQL),
    ("drop_anomalies_hourly", anomalies.drop_anomalies_hourly, anomalies.DROP_ANOMALIES_HOURLY_SQL),
    ("anomaly_log", anomalies.anomaly_log, anomalies.ANOMALY_LOG_SQL),
    ("recent_anomalies", anomalies.recent_anomalies, anomalies.RECENT_ANOMALIES_SQL),
    ("list_anomalies", anomalies.list_anomalies, anomalies.LIST_ANOMALIES_SQL),
    ("active_users_exact", audience.active_users_exact, audience.ACTIVE_USERS_EXACT_SQL),
    ("live_metrics_job", audience.live_metrics_job, audience.LIVE_METRICS_JOB_SQL),
    ("late_plays", audience.late_plays, audience.LATE_PLAYS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_duckdb_sql(spark, folder, name, job, sql):
    base = os.path.join(DATA_DIR, folder)
    assert_same_rows(job(spark, base), duck(sql, base))


from playlens.plans import logs, privacy

LOGS = [
    ("budget_ledger", privacy.budget_ledger, privacy.BUDGET_LEDGER_SQL),
    ("privacy_budget_job", privacy.privacy_budget_job, privacy.PRIVACY_BUDGET_JOB_SQL),
    ("budget_status", privacy.budget_status, privacy.BUDGET_STATUS_SQL),
    ("latency_gate_job", logs.latency_gate_job, logs.LATENCY_GATE_JOB_SQL),
    ("question_intent_job", logs.question_intent_job, logs.QUESTION_INTENT_JOB_SQL),
    ("intent_summary", logs.intent_summary, logs.INTENT_SUMMARY_SQL),
    ("tokenize_question_users", logs.tokenize_question_users, logs.TOKENIZE_QUESTION_USERS_SQL),
    ("question_tool_results", logs.question_tool_results, logs.QUESTION_TOOL_RESULTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", LOGS, ids=[c[0] for c in LOGS])
def test_log_jobs_match_duckdb_sql(spark, folder, name, job, sql):
    base = os.path.join(DATA_DIR, folder)
    assert_same_rows(job(spark, base), duck(sql, base))



@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ledger_over_many_partitions_matches_duckdb_sql(spark, folder):
    from playlens.operators import privacy as P
    from playlens.tables import read_table

    base = os.path.join(DATA_DIR, folder)
    ledger = P.budget_ledger(read_table(spark, base, "budget_requests"), partitions=50)
    assert_same_rows(ledger, duck(privacy.BUDGET_LEDGER_SQL, base))
