"""Merging each day's arrivals into the lasting play-count history and board.

Plays can arrive days after they happened. A day's run counts the plays that
arrived on it and adds them to the hours they belong to, so only those hours are
rewritten. A run first stores its new hours and titles aside and notes that they
are complete; then it puts them in place. One that was interrupted is thus either
begun anew, with the tables untouched, or finished from what it had stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.events import hour_bucket, utc_day
from playlens.operators.trending import play_counts
from playlens.sources.lasting import create_table, replace_partitions

DAY_MS = 86_400_000

HISTORY = "content_id string, window_end timestamp, play_count bigint, date_hour string"
BOARD = "content_id string, play_count bigint, window_end timestamp, shelf int"
REPORT = "run_day date, plays bigint, new_windows bigint, restated_windows bigint, history_rows bigint, board_titles bigint"
RUNS = f"{REPORT}, finished boolean"

#: Parts of the board; a run rewrites those that hold its titles.
SHELVES = 16


@dataclass(frozen=True)
class HistoryStore:
    """The history, the board and the notes on runs, in fixed folders below ``root``.

    One run at a time may change a store.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        create_table(self.spark, f"{self.root}/history", HISTORY, "date_hour")
        create_table(self.spark, f"{self.root}/board", BOARD, "shelf")
        create_table(self.spark, f"{self.root}/runs", RUNS)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def history(self) -> DataFrame:
        """The play count of each title and minute, with the hour it is stored under."""
        return self._read("history", HISTORY)

    def board(self) -> DataFrame:
        """The count of each title in its latest minute with plays."""
        return self._read("board", BOARD).drop("shelf")

    def report(self) -> DataFrame:
        """What each finished run changed."""
        return self._read("runs", RUNS).where("finished").drop("finished")

    def _note(self, report: tuple, finished: bool) -> None:
        self.spark.createDataFrame([(*report, finished)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def refresh(self, events: DataFrame, day: date) -> None:
        """Merges the plays that arrived on ``day``, unless a run has done so already."""
        runs = [tuple(r) for r in self._read("runs", RUNS).collect()]  # two rows a day at most
        finished = {r[0] for r in runs if r[-1]}
        for run in runs:
            if run[0] not in finished:  # at most one: stored aside completely, but not in place yet
                self._put_in_place(run[:-1])
                finished.add(run[0])
                runs.append((*run[:-1], True))
        if day in finished:
            return
        report = self._store_aside(events, day, max((r[4] for r in runs), default=0), max((r[5] for r in runs), default=0))
        self._note(report, False)
        self._put_in_place(report)

    def _store_aside(self, events: DataFrame, day: date, history_rows: int, board_titles: int) -> tuple:
        start = (day - date(1970, 1, 1)).days * DAY_MS
        arrived = events.where((F.col("arrival_ms") >= start) & (F.col("arrival_ms") < start + DAY_MS))
        added = play_counts(arrived, "1 minute").select("content_id", "window_end", hour_bucket("window_start").alias("date_hour"), F.col("play_count").alias("added")).checkpoint()
        hours = [r[0] for r in added.select("date_hour").distinct().collect()]  # named, so that only their folders are read
        before = self.history().where(F.col("date_hour").isin(hours)).withColumnRenamed("play_count", "earlier")
        merged = before.join(added, ["content_id", "window_end", "date_hour"], "full").select(
            "content_id", "window_end", (F.coalesce("earlier", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("play_count"),
            "date_hour", "earlier", "added", F.lit(day).alias("run_day"), F.lit("history").alias("of"),
        )
        replace_partitions(merged, f"{self.root}/aside", "of")

        merged = self._aside("history", day)
        newest = F.max(F.struct("window_end", F.lit(1).alias("new"), "play_count")).alias("s")
        shelf = F.pmod(F.xxhash64("content_id"), F.lit(SHELVES)).cast("int").alias("shelf")
        latest = merged.where("added is not null").groupBy("content_id").agg(newest).select("content_id", shelf, "s")
        touched = F.broadcast(latest.select("shelf").distinct())  # SHELVES rows at most
        known = self._read("board", BOARD).join(touched, "shelf").select("content_id", "shelf", F.struct("window_end", F.lit(0).alias("new"), "play_count").alias("s"))
        titles = known.union(latest).groupBy("content_id", "shelf").agg(F.max("s").alias("s"), (F.min("s.new") == 1).alias("new_title"))
        rows = titles.select("content_id", "s.window_end", "s.play_count", "shelf", "new_title", F.lit(day).alias("run_day"), F.lit("board").alias("of"))
        replace_partitions(rows, f"{self.root}/aside", "of")

        plays, new, restated = merged.agg(F.sum("added"), F.expr("count_if(earlier is null)"), F.expr("count_if(earlier is not null and added is not null)")).first()
        new_titles = self._aside("board", day).where("new_title").count()
        return day, plays or 0, new, restated, history_rows + new, board_titles + new_titles

    def _aside(self, of: str, day: date) -> DataFrame:
        schema = "content_id string, window_end timestamp, play_count bigint, date_hour string, earlier bigint, added bigint, shelf int, new_title boolean, run_day date, of string"
        return self._read("aside", schema).where((F.col("of") == of) & (F.col("run_day") == day))

    def _put_in_place(self, report: tuple) -> None:
        history, board = self._aside("history", report[0]), self._aside("board", report[0])
        replace_partitions(history.select("content_id", "window_end", "play_count", "date_hour"), f"{self.root}/history", "date_hour")
        replace_partitions(board.select("content_id", "play_count", "window_end", "shelf"), f"{self.root}/board", "shelf")
        self._note(report, True)


def refresh_days(store: HistoryStore, events: DataFrame) -> DataFrame:
    """Runs every day on which events arrived, in order, and returns what each run changed."""
    for (day,) in events.select(utc_day("arrival_ms").alias("day")).where("day is not null").distinct().orderBy("day").collect():
        store.refresh(events, day)
    return store.report()
