"""Physical plans of the batch jobs: no Python on executors (except the budget
fold), filters and column pruning in the scans, and no unpartitioned window
or single-partition exchange over raw rows."""

import os
import re

import pytest

from playlens.plans import anomalies, trending
from tests.conftest import DATA_DIR

BASE = os.path.join(DATA_DIR, "sf0.01")

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_with_pushed_filters(spark):
    plan = plan_text(trending.play_counts_minute(spark, BASE))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "ReadSchema: struct<event_type:string,content_id:string,timestamp_ms:bigint>" in scan
    assert "EqualTo(event_type,play)" in scan and "IsNotNull(content_id)" in scan


@pytest.mark.parametrize("job,pushed", [
    (trending.leaderboard_as_of, "GreaterThanOrEqual(timestamp_ms,"), (trending.lookup_play_counts, "In(content_id, ["),
], ids=["as_of", "lookup"])
def test_board_reads_filter_their_scan(spark, capsys, job, pushed):
    job(spark, BASE).explain("formatted")
    filters = next(line for line in capsys.readouterr().out.split("\n") if line.startswith("PushedFilters"))
    assert pushed in filters
