"""The per-user privacy budget: ledger, audit rows and status.

Each request spends ``cost`` from a balance that starts at ``budget``; a
request is granted when the balance is at least the cost, and each grant moves
the expiry to ``ttl`` after the request. A token whose expiry has passed
(strictly) starts again at the full budget; denials change nothing. This is
budget accounting only: no noise is added to any result.

Each decision depends on all earlier ones, yet the start of the next live state
can be told for every request on its own. So the states that a token really went
through are found by following these pointers, and no task needs a token's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordered import count_at_or_before, positions, running_max
from playlens.sources.sinks import read_table_latest, write_table

LEDGER_COLUMNS = ("request_id", "user_token", "query_time", "endpoint", "granted", "remaining", "expires_at")


def grants_per_state(cost: float, budget: float) -> int:
    """How many grants one live state allows, by repeated double subtraction."""
    if cost <= 0:
        raise ValueError("cost must be positive")
    balance, grants = budget, 0
    while balance >= cost:
        balance -= cost
        grants += 1
    return grants


def balances_after_grants(cost: float, budget: float) -> list[float]:
    """The balance after 0, 1, ..., G grants of one live state, by repeated subtraction."""
    out = [budget]
    for _ in range(grants_per_state(cost, budget)):
        out.append(out[-1] - cost)
    return out


def _valid(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("user_token").isNotNull() & F.col("query_time").isNotNull()).select(
        "request_id", "user_token", F.unix_micros("query_time").alias("t_us"), "endpoint"
    )


def _state_starts(ranked: DataFrame, grants: int, ttl_us: int, partitions: int | None) -> DataFrame:
    """(user_token, pos) of the requests that begin a live state.

    A state that starts at request s grants s to s + grants - 1 and ends with the
    first request more than the ttl after its last grant. A token's first request
    and any after a gap longer than the ttl always start one. The others are
    found from these by jumps over 1, 2, 4, ... states.
    """
    key = "user_token"
    previous = ranked.select(key, (F.col("pos") + 1).alias("pos"), F.col("t_us").alias("t_prev"))
    gaps = ranked.join(previous, [key, "pos"]).where(F.col("t_us") - F.col("t_prev") > ttl_us).select(key, "pos").checkpoint()
    starts = ranked.where("pos = 0").select(key, "pos").unionByName(gaps).checkpoint()

    # Only a state that uses up its grants has a later end to look for; gaps end the rest.
    probes = ranked.select(key, "pos", (F.col("t_us") + ttl_us).alias("x"))
    after_ttl = count_at_or_before(ranked, probes, key, "t_us", "x", "pos", partitions)
    following = after_ttl.select(key, (F.col("pos") - (grants - 1)).alias("pos"), F.col("count").alias("next")).where("pos >= 0")
    first = F.greatest(F.col("pos") - (grants - 1), F.lit(0))
    cut = gaps.select(key, F.explode(F.sequence(first, F.col("pos") - 1)).alias("pos")).distinct() if grants > 1 else gaps.limit(0)
    known = gaps.withColumnRenamed("pos", "next")
    jumps = [following.join(cut, [key, "pos"], "left_anti").join(known, [key, "next"], "left_anti").checkpoint()]
    while not jumps[-1].join(starts, [key, "pos"], "left_semi").isEmpty():
        again = jumps[-1].select(key, F.col("pos").alias("next"), F.col("next").alias("after"))
        jumps.append(jumps[-1].join(again, [key, "next"]).select(key, "pos", F.col("after").alias("next")).checkpoint())
    for jump in reversed(jumps[:-1]):
        starts = starts.unionByName(starts.join(jump, [key, "pos"]).select(key, F.col("next").alias("pos"))).checkpoint()
    return starts


def budget_ledger(
    requests: DataFrame,
    cost: float = 0.1,
    budget: float = 1.0,
    ttl_seconds: int = 86_400,
    partitions: int | None = None,
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """Grants or denies every request with a token and a time, in (query_time, request_id) order.

    No task handles more than ``bucket_width`` requests of a token in one piece.
    Calling this runs jobs: the steps that find the live states are checkpointed.
    """
    grants, ttl_us = grants_per_state(cost, budget), ttl_seconds * 1_000_000
    key, valid = "user_token", _valid(requests)
    if grants:
        ranked = positions(valid, key, ["t_us", "request_id"], partitions).checkpoint()
        starts = _state_starts(ranked, grants, ttl_us, partitions).withColumn("start", F.col("pos"))
        since = running_max(ranked.join(starts, [key, "pos"], "left"), key, "pos", "start", "started", bucket_width)
        spent = F.col("pos") - F.col("started")
        balances = F.array(*[F.lit(float(b)) for b in balances_after_grants(cost, budget)])
        decided = since.withColumns({
            "granted": spent < grants, "remaining": F.get(balances, F.least(spent + 1, F.lit(grants)).cast("int")),
            "grant_us": F.when(spent < grants, F.col("t_us")),
        })
        # Denials follow the last grant of their own state.
        decided = running_max(decided, key, "pos", "grant_us", "last_us", bucket_width).withColumn("expires_us", F.col("last_us") + ttl_us)
    else:
        decided = valid.withColumns({"granted": F.lit(False), "remaining": F.lit(float(budget)), "expires_us": F.lit(None).cast("bigint")})
    return decided.select(
        "request_id",
        "user_token",
        F.timestamp_micros("t_us").alias("query_time"),
        "endpoint",
        "granted",
        "remaining",
        F.timestamp_micros("expires_us").alias("expires_at"),
    )


def privacy_audit(ledger: DataFrame, cost: float = 0.1) -> DataFrame:
    """One audit row per request: epsilon consumed (0 when denied) and epsilon left."""
    return ledger.select(
        "request_id",
        "user_token",
        "query_time",
        "endpoint",
        F.when(F.col("granted"), F.lit(float(cost))).otherwise(F.lit(0.0)).alias("budget_consumed"),
        "remaining",
    )


def write_privacy_audit(audit: DataFrame, path: str) -> None:
    """Writes the audit table as a new committed run; a rerun replaces it on read, never adds rows."""
    write_table(audit, path)


def read_privacy_audit(spark, path: str) -> DataFrame:
    return read_table_latest(spark, path)


def remaining_budget(ledger: DataFrame, tokens: DataFrame, as_of, budget: float = 1.0) -> DataFrame:
    """Balance of each token at ``as_of`` without spending: full budget if unseen or expired."""
    t = F.lit(as_of).cast("timestamp")
    last = (
        ledger.where(F.col("query_time") <= t)
        .groupBy("user_token")
        .agg(F.max_by(F.struct("remaining", "expires_at"), F.struct("query_time", "request_id")).alias("s"))
    )
    return tokens.join(last, "user_token", "left").select(
        "user_token",
        F.when(F.col("s.expires_at") >= t, F.col("s.remaining")).otherwise(F.lit(float(budget))).alias(
            "remaining_budget"
        ),
    )


def budget_status(balances: DataFrame, cost: float = 0.1, budget: float = 1.0,
                  low_below: float = 0.2, exhausted_below: float = 0.1) -> DataFrame:
    """Balance, cost, allowance and the low and exhausted flags of each token."""
    r = F.col("remaining_budget")
    return balances.select(
        "user_token",
        "remaining_budget",
        F.lit(float(cost)).alias("per_query_cost"),
        F.lit(float(budget)).alias("daily_budget"),
        (r < F.lit(low_below)).alias("low"),
        (r < F.lit(exhausted_below)).alias("exhausted"),
    )
