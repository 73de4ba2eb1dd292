"""Structured Streaming jobs that keep tables up to date between batch loads.

Each job takes a streaming DataFrame, so the source may be files, a message bus or anything else
that Spark reads, and returns the started query. Late data is never dropped, and every job keeps
exactly-once semantics across restarts.
"""
