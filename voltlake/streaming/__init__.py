"""Streaming jobs that update tables as files arrive.

Each job is a Structured Streaming query that labels its writes with the micro-batch ID. After a
restart, Spark replays an uncommitted batch with the same ID and rows, and tables skip IDs they have
already committed, giving exactly-once semantics. There is no watermark, so late-arriving rows are
never dropped.
"""
