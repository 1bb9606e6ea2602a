"""Jobs that keep stored tables right, against DuckDB SQL and over interrupted and repeated runs."""

import os
from datetime import date, datetime

import pytest

from playlens.operators import refresh as R
from playlens.operators import trending as T
from playlens.operators.cleaning import first_deliveries
from playlens.plans import audience, upkeep
from playlens.tables import PLAYBACK_EVENTS, read_table
from tests.compare import assert_same_rows, duck, spark_rows
from tests.conftest import DATA_DIR, sf_dir

CASES = [
    ("clean_events", upkeep.clean_events_job, upkeep.CLEAN_EVENTS_SQL),
    ("history_refresh", upkeep.history_refresh_job, upkeep.HISTORY_REFRESH_SQL),
    ("archive_repair", upkeep.archive_repair_job, upkeep.ARCHIVE_REPAIR_SQL),
    ("skipped_offsets", upkeep.skipped_topic_offsets, upkeep.SKIPPED_OFFSETS_SQL),
    ("purge_accounts", upkeep.purge_accounts_job, upkeep.PURGE_ACCOUNTS_SQL),
    ("audience_report", audience.audience_report_job, audience.AUDIENCE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, folder, name, job, sql):
    base = os.path.join(DATA_DIR, folder)
    assert_same_rows(job(spark, base), duck(sql, base))


def test_cleaning_clean_events_changes_none(spark):
    events = read_table(spark, sf_dir("sf0.001"), PLAYBACK_EVENTS)
    once = first_deliveries(events)
    again = first_deliveries(once.drop("deliveries"))
    assert sorted(spark_rows(again.drop("deliveries")), key=repr) == sorted(spark_rows(once.drop("deliveries")), key=repr)
    assert again.where("deliveries > 1").isEmpty()


def same(a, b) -> bool:
    columns = ["content_id", "window_end", "play_count"]
    return sorted(spark_rows(a.select(columns))) == sorted(spark_rows(b.select(columns)))


@pytest.mark.parametrize("stops_before", ["aside", "aside again", "history", "board"])
def test_an_interrupted_refresh_neither_loses_nor_doubles_plays(spark, scratch, monkeypatch, stops_before):
    events = read_table(spark, sf_dir("sf0.001"), PLAYBACK_EVENTS)
    store = R.HistoryStore(spark, f"{scratch}/store")
    store.refresh(events, date(2026, 3, 2))
    written, whole = [], R.replace_partitions

    def stopping(rows, path, by):
        name = os.path.basename(path)
        written.append(name)
        if stops_before == name or stops_before == "aside again" and written == ["aside", "aside"]:
            raise InterruptedError
        whole(rows, path, by)

    monkeypatch.setattr(R, "replace_partitions", stopping)
    with pytest.raises(InterruptedError):
        store.refresh(events, date(2026, 3, 3))
    monkeypatch.setattr(R, "replace_partitions", whole)
    again = R.HistoryStore(spark, f"{scratch}/store")  # as a later process finds it
    report = R.refresh_days(again, events)
    counts = T.play_counts(events)
    assert same(again.history(), counts) and same(again.board(), T.latest_scores(counts))
    assert_same_rows(report, duck(upkeep.HISTORY_REFRESH_SQL, sf_dir("sf0.001")))
    before = sorted(os.listdir(f"{scratch}/store/history"))
    assert spark_rows(R.refresh_days(again, events).orderBy("run_day")) == spark_rows(report.orderBy("run_day"))
    assert sorted(os.listdir(f"{scratch}/store/history")) == before and same(again.history(), counts)


def test_only_hours_with_arrivals_are_rewritten(spark, scratch):
    events = read_table(spark, sf_dir("sf0.001"), PLAYBACK_EVENTS)
    store = R.HistoryStore(spark, f"{scratch}/store")
    store.refresh(events, date(2026, 3, 2))
    files = lambda: {h: sorted(os.listdir(f"{scratch}/store/history/{h}")) for h in os.listdir(f"{scratch}/store/history") if "=" in h}
    before = files()
    late = events.where("event_type = 'play' and content_id is not null and timestamp_ms > 0").limit(1).selectExpr("*").toPandas()
    late["arrival_ms"] = 20_600 * R.DAY_MS
    store.refresh(spark.createDataFrame(late, events.schema), date(2026, 5, 27))
    after = files()
    assert sum(before.get(h) != after[h] for h in after) == 1
    assert [r.plays for r in store.report().orderBy("run_day").collect()][-1] == 1


def test_a_repaired_archive_has_no_damage(spark, scratch):
    topic = spark.createDataFrame([(0, 10 * k, None if k == 3 else f"m{k}", datetime(2026, 3, 2)) for k in range(12)], "partition int, offset bigint, value string, timestamp timestamp")
    copies = [(0, 10 * k, f"m{k}") for k in (0, 1, 1, 4, 5, 5, 11)] + [(0, 30, None), (0, 20, "m2 "), (0, 20, "m"), (0, 5, "old"), (0, 5, "old"), (1, 0, "gone")]
    archive = spark.createDataFrame([(*c, datetime(2026, 3, 3)) for c in copies], "partition int, offset bigint, value string, archived_at timestamp")
    found = upkeep.repair_archive(topic, archive, f"{scratch}/archive")
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, "altered", 20, 20, 1, 2), (0, "missing", 60, 100, 5, 0), (0, "repeated", 10, 10, 1, 2), (0, "repeated", 50, 50, 1, 2)
    ]
    repaired = spark.read.parquet(f"{scratch}/archive")
    assert repaired.count() == 12 + 3
    assert upkeep.repair_archive(topic, repaired, f"{scratch}/again").collect() == []
    assert sorted(spark_rows(spark.read.parquet(f"{scratch}/again")), key=repr) == sorted(spark_rows(repaired), key=repr)


def test_a_purge_leaves_all_other_rows(spark, scratch):
    folder = os.path.join(DATA_DIR, "odd")
    tables = ["closed_accounts", "playback_events", "budget_requests", "history_requests"]
    rows = {name: read_table(spark, folder, name) for name in tables}
    removed = upkeep.purge_accounts(*rows.values(), f"{scratch}/purged").toPandas().sum(numeric_only=True)
    left = {name: read_table(spark, f"{scratch}/purged", name).drop("day") for name in tables[1:]}
    for name, gone in zip(tables[1:], removed, strict=True):
        assert gone and left[name].count() + gone == rows[name].count() and left[name].exceptAll(rows[name]).isEmpty()
    again = upkeep.purge_accounts(rows["closed_accounts"], *left.values(), f"{scratch}/again").toPandas().sum(numeric_only=True)
    assert list(again) == [0, 0, 0]
