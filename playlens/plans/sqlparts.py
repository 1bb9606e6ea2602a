"""Fragments shared by the DuckDB queries of the jobs."""


def utc_ms(expr: str) -> str:
    """DuckDB: epoch milliseconds as a UTC timestamp with time zone."""
    return f"(epoch_ms({expr}) AT TIME ZONE 'UTC')"


def floor_ms(expr: str, width_ms: int) -> str:
    """DuckDB: the epoch-aligned start of the window of ``width_ms`` holding ``expr``."""
    return f"({expr} - ((({expr}) % {width_ms}) + {width_ms}) % {width_ms})"


def play_windows_cte(width_ms: int, name: str = "counts") -> str:
    """DuckDB CTE ``name``(content_id, ws, we, window_start, window_end, play_count)."""
    ws = floor_ms("timestamp_ms", width_ms)
    return f"""{name} AS (
  SELECT content_id, ws, ws + {width_ms} AS we,
         {utc_ms('ws')} AS window_start, {utc_ms(f'ws + {width_ms}')} AS window_end,
         count(*) AS play_count
  FROM (SELECT content_id, {ws} AS ws FROM playback_events
        WHERE event_type = 'play' AND content_id IS NOT NULL AND timestamp_ms IS NOT NULL)
  GROUP BY content_id, ws)"""


MINUTE_MS = 60_000
HOUR_MS = 3_600_000
