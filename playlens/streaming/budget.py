"""Deciding budget requests on a stream, in event-time order per token.

Requests may arrive out of order, so each one waits in the token's list
state until the event-time watermark has passed it; an event-time timer set
just after the request's time fires then, and every waiting request older
than the watermark is decided in (query_time, request_id) order by the
ledger rule. Requests behind the watermark when read are dropped by Spark as
late. The token's balance and expiry live in value state; once the watermark
passes the expiry, a timer clears it, so state expires by event time and not
by the wall clock.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from playlens.operators.privacy import LEDGER_COLUMNS, grants_per_state
from playlens.streaming.runner import rocksdb_state, start_file_sink

# The stateful processor below runs in Python workers; shipping this module by
# value lets executors run it without the package installed on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTPUT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_token", T.StringType()),
        T.StructField("t_us", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("granted", T.BooleanType()),
        T.StructField("remaining", T.DoubleType()),
        T.StructField("expires_us", T.LongType()),
    ]
)
_OUTPUT_COLUMNS = [f.name for f in _OUTPUT.fields]


class BudgetProcessor(StatefulProcessor):
    """Per token: waiting requests, the live balance and expiry, and one decision timer.

    The decision timer is set just after the earliest waiting request, so each
    request is decided in the first batch whose watermark has passed it, with a
    single timer per token instead of one per request.
    """

    def __init__(self, cost: float, budget: float, ttl_us: int):
        self.cost = cost
        self.budget = budget
        self.ttl_us = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.balance = handle.getValueState(
            "balance",
            T.StructType([T.StructField("remaining", T.DoubleType()), T.StructField("expires_us", T.LongType())]),
        )
        self.pending = handle.getListState(
            "pending",
            T.StructType(
                [
                    T.StructField("request_id", T.LongType()),
                    T.StructField("t_us", T.LongType()),
                    T.StructField("endpoint", T.StringType()),
                ]
            ),
        )
        self.next_timer = handle.getValueState("next_timer", T.StructType([T.StructField("ms", T.LongType())]))

    def _arm(self, earliest_us: int) -> None:
        """Keeps one decision timer, at the earliest waiting request."""
        due = earliest_us // 1000 + 1
        current = self.next_timer.get() if self.next_timer.exists() else None
        if current is not None and current[0] <= due:
            return
        if current is not None:
            self.handle.deleteTimer(current[0])
        self.handle.registerTimer(due)
        self.next_timer.update((due,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        waiting = []
        for pdf in rows:
            for rid, t, endpoint in zip(pdf["request_id"], pdf["t_us"], pdf["endpoint"]):
                waiting.append((int(rid), int(t), None if pd.isna(endpoint) else str(endpoint)))
        if waiting:
            self.pending.appendList(waiting)
            self._arm(min(p[1] for p in waiting))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        fired = expiredTimerInfo.getExpiryTimeInMs()
        current = self.next_timer.get() if self.next_timer.exists() else None
        if current is not None and current[0] == fired:
            self.next_timer.clear()
        waiting = list(self.pending.get()) if self.pending.exists() else []
        ready = sorted((p for p in waiting if p[1] < watermark_us), key=lambda p: (p[1], p[0]))
        later = [p for p in waiting if p[1] >= watermark_us]
        state = self.balance.get() if self.balance.exists() else None
        remaining, expires = (state[0], state[1]) if state is not None else (self.budget, None)
        out = []
        for rid, t, endpoint in ready:
            if expires is not None and t > expires:
                remaining, expires = self.budget, None
            if expires is None:
                remaining = self.budget
            if remaining >= self.cost:
                remaining = remaining - self.cost
                expires = t + self.ttl_us
                granted = True
            else:
                granted = False
            out.append((rid, key[0], t, endpoint, granted, remaining, expires))
        if ready:
            if later:
                self.pending.put(later)
            else:
                self.pending.clear()
        if later:
            self._arm(min(p[1] for p in later))
        if expires is not None and expires < watermark_us and not later:
            self.balance.clear()
        elif expires is not None:
            self.balance.update((remaining, expires))
            if not later:
                self.handle.registerTimer(expires // 1000 + 1)
        if out:
            frame = pd.DataFrame(out, columns=_OUTPUT_COLUMNS)
            frame["expires_us"] = frame["expires_us"].astype("Int64")
            yield frame

    def close(self) -> None:
        pass


def stream_budget_ledger(
    requests: DataFrame, cost: float = 0.1, budget: float = 1.0, ttl_seconds: int = 86_400, delay: str = "1 hour"
) -> DataFrame:
    """Ledger rows of a request stream, each emitted once the watermark has passed its time."""
    grants_per_state(cost, budget)
    valid = (
        requests.withWatermark("query_time", delay)
        .where(F.col("user_token").isNotNull() & F.col("query_time").isNotNull())
        .select("request_id", "user_token", F.unix_micros("query_time").alias("t_us"), "endpoint", "query_time")
    )
    decided = valid.groupBy("user_token").transformWithStateInPandas(
        statefulProcessor=BudgetProcessor(cost, budget, ttl_seconds * 1_000_000),
        outputStructType=_OUTPUT,
        outputMode="Append",
        timeMode="EventTime",
    )
    return decided.select(
        "request_id",
        "user_token",
        F.timestamp_micros("t_us").alias("query_time"),
        "endpoint",
        "granted",
        "remaining",
        F.timestamp_micros("expires_us").alias("expires_at"),
    )


def run_budget_stream(requests: DataFrame, audit_path: str, checkpoint: str, trigger: dict | None = None,
                      delay: str = "1 hour") -> StreamingQuery:
    """Appends every decision to the audit folder through the exactly-once file sink."""
    with rocksdb_state(requests.sparkSession):
        return start_file_sink(stream_budget_ledger(requests, delay=delay), audit_path, checkpoint, trigger)


def read_decisions(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.parquet(audit_path).select(*LEDGER_COLUMNS)
