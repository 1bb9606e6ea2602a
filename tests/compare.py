"""Comparing Spark results with DuckDB results of the jobs' SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta, timezone

import duckdb
import numpy as np
import pandas as pd

from playlens.tables import TABLES


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (v - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    if isinstance(v, date):
        return (v - date(1970, 1, 1)) // timedelta(microseconds=1)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def spark_rows(sdf) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in sdf.collect()]


def _key(t):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_rows(spark_df)
    want = rows(expected)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def walked_ledger(times, cost, budget=1.0):
    """(granted, balance, expiry) of one token's requests at ``times`` (timedeltas), decided one after another."""
    found, balance, expires = {}, budget, None
    for i, t in sorted(enumerate(times), key=lambda x: (x[1], x[0])):
        if expires is not None and t > expires:
            balance, expires = budget, None
        granted = balance >= cost
        if granted:
            balance, expires = balance - cost, t + timedelta(days=1)
        found[i] = (granted, balance, expires)
    return [found[i] for i in range(len(times))]
