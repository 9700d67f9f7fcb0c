"""Skew-resistant joins that keep tasks balanced in the presence of hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from skyledger.functions.times import period_start, seconds_interval
from skyledger.limits import max_broadcast_bytes, max_sort_rows, max_task_rows
from skyledger.scratch import materialize

# Keys outside the top 100,000 hold too small a share of the rows to be worth salting.
_MAX_SALTED_KEYS = 100_000

_ROW_ID_COLUMNS = ("payload_id", "response_id", "reply_id")

_HASH_TABLE_BYTES_PER_ROW = 32
_TOLERANCES_PER_BLOCK = 6


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Force a shuffle on a join input that was aggregated or ranked by the join keys.

    AQE splits a skewed key only if both sides come directly from a shuffle. An input that is
    already partitioned by the join keys would skip its shuffle, leaving the whole key in one task.
    """
    return df.hint("rebalance")


def _row_hash(df: DataFrame) -> Column:
    """Hash the row ID columns, or all atomic non-variant columns if there are none.

    The hash is deterministic across partitionings and task retries.
    """
    atomic_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]
    return F.xxhash64(
        *(
            [name for name in atomic_columns if name in _ROW_ID_COLUMNS]
            or atomic_columns
        )
    )


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted into task-sized buckets. Supports inner and all left join types.

    Fact rows are counted per key first, so only hot-key lookup rows are replicated, once per salt.
    """
    keys = list(keys)
    required_salts = F.ceil(F.count("*") / max_task_rows(facts)).alias("_pieces")
    hot_keys = facts.groupBy(*keys).agg(required_salts).filter(F.col("_pieces") > 1)
    top_hot_keys = F.broadcast(
        materialize(hot_keys.orderBy(F.desc("_pieces")).limit(_MAX_SALTED_KEYS))
    )

    num_salts = F.coalesce("_pieces", F.lit(1))
    row_salt = F.pmod(_row_hash(facts), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_facts, replicated_lookup = (
        df.join(top_hot_keys, keys, "left").withColumn("_salt", salt).drop("_pieces")
        for df, salt in ((facts, row_salt), (lookup, all_salts))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``lookup`` table with one row per key. Supports inner and all left join types.

    The lookup is read twice, first to estimate its size. It is broadcast if small enough;
    otherwise this falls back to :func:`join_salted`.
    """
    # JSON length works for any column type, and tends to overestimate as it repeats column names.
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    row_bytes = F.octet_length(row_json) + _HASH_TABLE_BYTES_PER_ROW
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how)


def with_station_columns(
    facts: DataFrame, stations: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Add ``columns`` from the station registry; by default they are null for unknown stations."""
    return join_lookup(
        facts, stations.select("station_id", *columns), ["station_id"], how
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: Column,
    right_time: str,
    tolerance_s: int,
    prefer: Column,
    nearest: bool = False,
) -> DataFrame:
    """Add ``match``: the latest right row with the same keys, at most ``tolerance_s`` earlier.

    With ``nearest``, later rows also qualify and ties go to the earlier row. Among right rows with
    the same timestamp, the one with the highest ``prefer`` is chosen. Unmatched left rows get null.

    Both sides are unioned and sorted within time blocks, which avoids enumerating candidate pairs
    and spreads a hot key across tasks. If any block is too large, each side is first deduplicated
    by key and timestamp. The partition count scales with the row count to bound each task's sort.
    Computing these sizes reads the inputs again, so materialize expensive ones first.
    """
    keys = list(keys)
    block_s = max(tolerance_s, 1) * _TOLERANCES_PER_BLOCK
    probes = left.withColumn("_time", left_time)
    candidates = right.dropna(subset=keys).select(
        *keys,
        F.col(right_time).alias("_time"),
        prefer.alias("_preference"),
        F.struct(*(c for c in right.columns if c not in keys)).alias("match"),
    )

    timestamps = probes.select(*keys, "_time").union(candidates.select(*keys, "_time"))
    block_sizes = timestamps.groupBy(*keys, period_start("_time", block_s)).count()
    max_block_rows, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    num_partitions = math.ceil((total_rows or 0) / max_sort_rows(timestamps))
    if (max_block_rows or 0) <= max_task_rows(timestamps):
        matches = _asof_join_in_blocks(
            probes, candidates, keys, tolerance_s, block_s, nearest, num_partitions
        )
        return matches.drop("_time")

    best_candidates = candidates.groupBy(*keys, "_time").agg(
        F.max("_preference").alias("_preference"),
        F.max_by("match", "_preference").alias("match"),
    )
    distinct_probes = probes.select(*keys, "_time").distinct()
    matches = _asof_join_in_blocks(
        distinct_probes,
        best_candidates,
        keys,
        tolerance_s,
        block_s,
        nearest,
        num_partitions,
    )
    joined = join_salted(probes, matches, [*keys, "_time"], "left")
    return joined.select(*left.columns, "match")


def _asof_join_in_blocks(
    probes: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    tolerance_s: int,
    block_s: int,
    nearest: bool,
    num_partitions: int,
) -> DataFrame:
    time, block = F.col("_time"), F.col("_block")
    tolerance = seconds_interval(tolerance_s)
    block_length = seconds_interval(block_s)

    # Replicate candidates near a block boundary into the adjacent block.
    target_blocks = [
        block,
        F.when(time + tolerance >= block + block_length, block + block_length),
    ]
    if nearest:
        target_blocks.append(F.when(time - tolerance < block, block - block_length))
    replicated_candidates = candidates.withColumn(
        "_block", period_start(time, block_s)
    ).select(
        *keys,
        "_time",
        "_preference",
        F.struct("_time", "match").alias("_offer"),
        F.explode(F.array(*target_blocks)).alias("_block"),
    )
    combined = probes.withColumn("_block", period_start(time, block_s)).unionByName(
        replicated_candidates.filter(block.isNotNull()), allowMissingColumns=True
    )
    if num_partitions > 1:
        # AQE would size partitions by compressed bytes, but these rows need far more memory to sort.
        parallelism = combined.sparkSession.sparkContext.defaultParallelism
        combined = combined.repartition(
            max(num_partitions, parallelism), *keys, "_block"
        )

    def last_candidate(time_order: Column) -> Column:
        sort_keys = [time_order, F.col("_offer").isNull(), "_preference"]
        window = Window.partitionBy(*keys, "_block").orderBy(*sort_keys)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last("_offer", ignorenulls=True).over(running_window)

    best_match = last_candidate(time.asc())
    if nearest:
        forward_match = last_candidate(time.desc())
        is_closer = best_match.isNull() | (
            forward_match["_time"] - time < time - best_match["_time"]
        )
        best_match = F.when(is_closer, forward_match).otherwise(best_match)
    match = F.when(
        F.abs(F.col("_chosen._time") - time) <= tolerance, F.col("_chosen.match")
    )
    return (
        combined.withColumn("_chosen", best_match)
        .filter(F.col("_offer").isNull())
        .select(*probes.columns, match.alias("match"))
    )
