"""Writers: JSON messages, committed batches, the trending history and boards.

Parquet has no upsert, and nothing here deletes or overwrites existing
output. Every write goes to a new ``attempt=`` folder and is then recorded
by appending a commit marker under ``_commits`` (Spark skips folders whose
names start with an underscore when it lists a table). Readers take exactly
one committed attempt per key: for a micro-batch any committed attempt
(replays write the same rows), for a whole-table rewrite the latest. So a
replayed batch or a rerun job never duplicates rows, and a failed attempt
that never committed is ignored.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def to_json_value(columns: list[str | Column]) -> Column:
    """Compact JSON object of the columns in order; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))


def publish_json(
    messages: DataFrame,
    format: str,
    path: str | None = None,
    options: dict | None = None,
    key: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Writes messages with a ``value`` column (and optional key) to a topic or folder.

    ``format`` is ``kafka`` (``options`` names servers and topic), ``text``
    (one value per line), ``parquet``/``json`` (key and value columns), or
    ``console``. Folders are written new (or appended to with ``mode='append'``).
    """
    cols = ([F.col(key).cast("string").alias("key")] if key else []) + [F.col("value")]
    out = messages.select(*cols)
    if format == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
    elif format == "text":
        out.select("value").write.mode(mode).text(path)
    elif format == "console":
        out.show(truncate=False)
    else:
        out.write.mode(mode).format(format).options(**(options or {})).save(path)


def commit_write(df: DataFrame, path: str, keys: dict, partition_by: list[str] | None = None) -> str:
    """Appends ``df`` as a new attempt under ``path`` and records its commit; returns the attempt id."""
    attempt = "a" + uuid.uuid4().hex
    base = path.rstrip("/")
    out = df.select("*", *[F.lit(v).alias(k) for k, v in keys.items()], F.lit(attempt).alias("attempt"))
    out.write.mode("append").partitionBy(*(partition_by or []), *keys, "attempt").parquet(base)
    # The marker keeps the written schema, so readers need no inference and an
    # empty write still reads back as an empty table.
    marker = df.sparkSession.range(1).select(
        *[F.lit(v).alias(k) for k, v in keys.items()],
        F.lit(attempt).alias("attempt"),
        F.lit(int(time.time() * 1000)).alias("committed_ms"),
        F.lit(out.schema.json()).alias("schema_json"),
    )
    marker.write.mode("append").parquet(f"{base}/{COMMITS}")
    return attempt


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def read_committed(
    spark: SparkSession, path: str, keys: list[str], pick: str = "first", schema: str | None = None
) -> DataFrame:
    """Rows of one committed attempt per key combination, with the key columns kept.

    ``pick='first'`` takes the lowest attempt id (replays wrote the same rows);
    ``pick='latest'`` takes the most recently committed one.
    """
    commits = _commits(spark, path)
    if commits is None:
        if schema is None:
            raise FileNotFoundError(f"no committed writes under {path}")
        return spark.createDataFrame([], schema)
    if pick == "first":
        chosen = commits.groupBy(*keys).agg(F.min("attempt").alias("attempt"))
    elif pick == "latest":
        chosen = commits.groupBy(*keys).agg(F.max_by("attempt", "committed_ms").alias("attempt"))
    else:
        raise ValueError(f"pick must be 'first' or 'latest', not {pick!r}")
    written = StructType.fromJson(json.loads(commits.orderBy(F.col("committed_ms").desc()).first()["schema_json"]))
    data = spark.read.schema(written).parquet(path)
    return data.join(chosen, [*keys, "attempt"], "left_semi").drop("attempt")


def stream_key(checkpoint: str) -> str:
    """Names the stream that keeps its progress in ``checkpoint``: batch numbers are its own."""
    return "s" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:32]


def write_batch(df: DataFrame, path: str, batch_id: int, stream: str = "s0", partition_by: list[str] | None = None) -> None:
    """Stores one micro-batch's rows under its stream and batch id, so that streams can share a folder."""
    commit_write(df, path, {"stream": stream, "batch_id": int(batch_id)}, partition_by)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batches under ``path`` as one table with a ``batch_id`` column."""
    return read_committed(spark, path, ["stream", "batch_id"], "first", schema and f"{schema}, stream string").drop("stream")


def write_trending_history(counts: DataFrame, path: str) -> None:
    """Window counts partitioned by ``date_hour``; of a title's window, readers see the latest write."""
    commit_write(
        counts.select("content_id", "date_hour", "window_end", "play_count").repartition("date_hour"),
        path,
        # Two writes in the same millisecond are told apart by their second key.
        {"run": int(time.time() * 1000), "write": "w" + uuid.uuid4().hex},
        partition_by=["date_hour"],
    )


def read_trending_history(spark: SparkSession, path: str) -> DataFrame:
    """Each title's windows as the latest write that has them left them."""
    rows = read_committed(spark, path, ["run", "write"], "first").withColumn("date_hour", F.col("date_hour").cast("string"))
    latest = rows.groupBy("content_id", "date_hour", "window_end").agg(F.max_by("play_count", F.struct("run", "write")).alias("play_count"))
    return latest.select("content_id", "date_hour", "window_end", "play_count")


def write_board_version(board: DataFrame, path: str, version: int) -> None:
    """Stores a whole board; the one written last is served, so that a new stream's first versions replace an old stream's last."""
    commit_write(board.coalesce(1), path, {"version": int(version), "written_ms": int(time.time() * 1000)})


def read_served_board(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The board written last (the replace-mode board); with ``schema``, empty if there is none."""
    boards = read_committed(spark, path, ["version", "written_ms"], "first", schema and f"{schema}, version bigint, written_ms bigint")
    place = F.struct("written_ms", "version")
    newest = boards.select(F.max(place)).scalar()
    return boards.where(place == newest).drop("version", "written_ms")


def write_table(df: DataFrame, path: str) -> None:
    """Writes a whole table as a new committed run; readers see the latest run."""
    commit_write(df, path, {"run": int(time.time() * 1000)})


def read_table_latest(spark: SparkSession, path: str) -> DataFrame:
    rows = read_committed(spark, path, ["run"], "latest")
    newest = rows.select(F.max("run")).scalar()
    return rows.where(F.col("run") == newest).drop("run")


def write_leaderboard(board: DataFrame, path: str, mode: str, version: int, stream: str = "s0") -> None:
    """Keeps the served board.

    ``'upsert'`` stores each title's latest score of this update, and readers
    take every title's newest score; ``'replace'`` swaps the whole board for
    this one, except that an empty board leaves the old one served.
    """
    if mode == "upsert":
        write_batch(board.select("content_id", "play_count", "window_end"), path, version, stream)
    elif mode == "replace":
        if not board.isEmpty():
            write_board_version(board, path, version)
    else:
        raise ValueError(f"mode must be 'upsert' or 'replace', not {mode!r}")


def read_leaderboard(spark: SparkSession, path: str, mode: str) -> DataFrame:
    """The served board of ``write_leaderboard``."""
    if mode == "replace":
        return read_served_board(spark, path)
    rows = read_batches(spark, path, "content_id string, play_count bigint, window_end timestamp, batch_id bigint")
    return rows.groupBy("content_id").agg(
        F.max_by("play_count", "window_end").alias("play_count"), F.max("window_end").alias("window_end")
    )
