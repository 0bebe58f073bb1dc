"""Structured Streaming jobs.

Each job takes a streaming DataFrame, a target and a checkpoint directory, and returns the started query.
If ``every`` is set, the job keeps running at that trigger interval; otherwise it processes the available data and stops.
Restarting a job from the same checkpoint neither loses nor duplicates records.
"""
