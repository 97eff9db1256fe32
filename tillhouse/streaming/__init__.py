"""Structured Streaming jobs. Each takes a streaming DataFrame and returns the running query.

Each micro-batch is committed in a single warehouse publication that also records the batch ID,
which gives exactly-once semantics across restarts and failures.
"""
