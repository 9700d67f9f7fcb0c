"""Session-level size thresholds at which operators switch strategy. They never affect results."""

from pyspark.sql import DataFrame

MAX_TASK_ROWS = "spark.skyledger.maxTaskRows"
MAX_SORT_ROWS = "spark.skyledger.maxSortRows"
MAX_BROADCAST_BYTES = "spark.skyledger.maxBroadcastBytes"


def max_task_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task processes."""
    return int(df.sparkSession.conf.get(MAX_TASK_ROWS, "100000"))


def max_sort_rows(df: DataFrame) -> int:
    """Return roughly how many rows, across all its groups, a task sorts for a time-based join."""
    return int(df.sparkSession.conf.get(MAX_SORT_ROWS, "250000"))


def max_broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))
