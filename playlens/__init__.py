"""Playback analytics on Spark.

Batch and Structured Streaming jobs over media playback events: decoding and
validating event topics, play counts in event-time windows, trending boards,
active-user estimates, drop detection with an alert log, salted user tokens,
per-user privacy budgets with an audit trail, and API latency gates.

Every operator takes and returns DataFrames; the jobs in ``playlens.plans``
read the six tables of the service from a folder and compose the operators.
"""

__version__ = "0.1.0"
