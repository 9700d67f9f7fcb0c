"""Streaming jobs. Each takes streams from ``sources.feeds.read_feed_stream`` and returns its query.

Append-only jobs use Spark's file sink. The others must update results for rows that arrive a day
or more late, so no watermark could safely evict Spark's built-in state. They keep their state in
the tables they maintain instead. A micro-batch either appends its changes or overwrites only the
affected date partitions. The batch ID is committed with the data, so retries after a crash are
idempotent.
"""
