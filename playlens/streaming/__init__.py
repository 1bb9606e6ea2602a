"""Structured Streaming forms of the jobs.

Each job is a function that builds the streaming plan from a source
DataFrame, starts it with a checkpoint and returns the StreamingQuery.
Outputs are idempotent: file sinks keep their own commit log, and
``foreachBatch`` writers append a committed attempt under the batch id, of
which readers take one, so a replayed batch never duplicates rows.
"""
