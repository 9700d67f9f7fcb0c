"""Skew-resistant joins, prefix sums and equivalence classes for data with hot keys.

Callers pass narrow tables with their own column names; none may begin with an underscore.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.scratch import materialize

_BUCKET_ROWS = 100_000
_MIN_BUCKETS = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a ``lookup`` of any size that has one row per ``key``.

    Rows are salted by a hash of ``spread_by``. A lookup row is replicated only for the salts that
    occur with its key, so a rare key needs one copy while a hot key is spread across all tasks.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), 4 * get_shuffle_partitions(df))
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def deduplicate_by_identity(df: DataFrame, identity: Column) -> DataFrame:
    """Return each distinct ``identity``, with one of its rows as the struct ``row``.

    Each task deduplicates locally before the shuffle, which a later join on ``identity`` reuses.
    """
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    wrapped = df.select(F.struct("*").alias("row"), identity.alias("identity"))
    return (
        wrapped.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")
    )


def hash_bucket(hash_value: Column, num_rows: int) -> Column:
    """Map a hash to one of enough buckets to split even a group of ``num_rows`` into small parts."""
    return F.pmod(hash_value, F.lit(max(_MIN_BUCKETS, num_rows // _BUCKET_ROWS)))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    bucket: Column,
    order_by: Sequence,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the preceding rows with the same ``group_col``.

    Rows are ordered by ``bucket``, then by ``order_by``. Each bucket is summed separately and then
    offset by the totals of the preceding buckets, so no task processes a whole group. Null keys
    form their own group. ``df`` is scanned twice.
    """
    bucketed = df.withColumn(
        "_cell", F.struct(F.col(group_col).alias("group"), bucket.alias("bucket"))
    )
    group_window = Window.partitionBy("_cell.group").orderBy("_cell.bucket")
    bucket_offsets = (
        bucketed.groupBy("_cell")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_cell",
            (F.sum("_total").over(group_window) - F.col("_total")).alias("_shift"),
        )
    )
    bucket_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_shift") + F.sum(value).over(bucket_window) - value
    return (
        bucketed.join(bucket_offsets, "_cell")
        .withColumn(output_col, prefix_sum)
        .drop("_cell", "_shift")
    )


def linked_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``least`` with the minimum over its connected component.

    ``edges`` has the columns ``a`` and ``b``. ``nodes`` has one row per 64-bit ``node``; its other
    columns are preserved.
    """
    members = materialize(
        connected_components(edges).join(nodes.select("node", "least"), "node")
    )
    component_mins = members.groupBy("component").agg(F.min("least").alias("smallest"))
    node_mins = salted_left_join(
        members, component_mins, "component", spread_by="node"
    ).select("node", "smallest")
    joined = nodes.join(node_mins, "node", "left")
    return joined.withColumn("least", F.coalesce("smallest", "least")).drop("smallest")
