"""Skew-resistant lag/lead, run-length encoding and row numbering within ordered groups.

A window partitioned by station would sort all of a high-volume gateway's rows in one task. These
operators split each group into consecutive blocks and process the blocks in parallel. Only block
boundaries are passed to the next coarser level, and finally to a window over the whole group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR_S, period_start, seconds_interval
from skyledger.limits import max_task_rows

BLOCK_S = 3 * HOUR_S

_ID_BLOCK_SHIFT_BITS = 16


def has_oversized_block(df: DataFrame, keys: Sequence[str], block: Column) -> bool:
    """Return whether any block of any group exceeds the per-task row limit."""
    block_sizes = df.groupBy(*keys, block).count()
    return (block_sizes.agg(F.max("count")).first()[0] or 0) > max_task_rows(df)


@dataclass(frozen=True)
class Ordering:
    """Group ``keys``, sort ``columns`` and consecutive ``blocks``, listed from coarse to fine."""

    keys: Sequence[str]
    columns: Sequence[str]
    blocks: Sequence[Column]

    @classmethod
    def by_time(cls, keys: Sequence[str], time_column: str) -> "Ordering":
        """Order by time. Assumes at most one row per group and second, which bounds block size."""
        return cls(keys, [time_column], [period_start(time_column, BLOCK_S)])

    @classmethod
    def by_id(cls, keys: Sequence[str], id_column: str) -> "Ordering":
        """Order by a sequential id. Assumes at most one row per group and id."""
        return cls(keys, [id_column], [F.shiftright(id_column, _ID_BLOCK_SHIFT_BITS)])

    @classmethod
    def by_arrival(
        cls, df: DataFrame, time_column: str, id_column: str, within: Sequence[str] = ()
    ) -> "Ordering":
        """Order by time and id, grouping by station and the ``within`` columns.

        Any number of rows may share a timestamp, so ``df`` is first checked for skew. Only if a
        block is oversized are blocks subdivided, by second and then by id range per timestamp.
        """
        blocks = [period_start(time_column, BLOCK_S)]
        if has_oversized_block(df, ["station_id"], blocks[0]):
            id_range = F.shiftright(id_column, _ID_BLOCK_SHIFT_BITS).alias("ids")
            blocks += [period_start(time_column, 1), F.struct(time_column, id_range)]
        return cls(["station_id", *within], [time_column, id_column], blocks)

    @property
    def block_names(self) -> list[str]:
        """Names of the columns that :meth:`with_blocks` adds."""
        return [f"_block{depth}" for depth in range(len(self.blocks))]

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add a column for each level of blocks."""
        for name, block in zip(self.block_names, self.blocks):
            df = df.withColumn(name, block)
        return df

    def levels(self) -> list[list[str]]:
        """Return the partition keys of each level, from the finest blocks to the whole group."""
        depths = range(len(self.blocks), -1, -1)
        return [[*self.keys, *self.block_names[:depth]] for depth in depths]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_adjacent_rows(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding ``columns`` of the adjacent rows, if any."""
    current = F.struct(*columns)
    typed_null = F.when(F.lit(False), current)
    pending = ordering.with_blocks(df).withColumns(
        {"previous": typed_null, "next": typed_null}
    )
    is_resolved = F.col("previous").isNotNull() & F.col("next").isNotNull()
    resolved_dfs = []
    for depth, partition_keys in enumerate(ordering.levels()):
        if depth:
            resolved_dfs.append(pending.filter(is_resolved))
            pending = pending.filter(~is_resolved)
        window = Window.partitionBy(*partition_keys).orderBy(*ordering.columns)
        pending = pending.withColumns(
            {
                "previous": F.coalesce("previous", F.lag(current).over(window)),
                "next": F.coalesce("next", F.lead(current).over(window)),
            }
        )
    return reduce(DataFrame.union, [*resolved_dfs, pending]).drop(*ordering.block_names)


def _merge_partial_runs(
    partial_runs: DataFrame, window: WindowSpec, value: Column
) -> DataFrame:
    """Merge adjacent partial runs within each block and flag the block's first and last runs."""
    # Completed runs may lie between the first and last runs of a finer block, so only that block's
    # first run can extend the preceding partial run.
    opens_block = F.col("_opens")
    cumulative_length = F.col("_through")
    merges_with_previous = opens_block & value.eqNullSafe(F.lag(value).over(window))
    merges_with_next = value.eqNullSafe(F.lead(F.when(opens_block, value)).over(window))
    flagged = partial_runs.withColumns(
        {
            "_starts": ~merges_with_previous,
            "_ends": ~merges_with_next,
            "_closes": F.lead(value).over(window).isNull(),
            "_through": F.sum("length").over(_cumulative_window(window)),
        }
    )
    # Use the last partial run to represent the merged run, which avoids a second sort.
    head = F.struct("first", (cumulative_length - F.col("length")).alias("preceded_by"))
    run_head = F.last(F.when(F.col("_starts"), head), ignorenulls=True).over(
        _cumulative_window(window)
    )
    merged_columns = {
        "first": F.col("_head.first"),
        "length": cumulative_length - F.col("_head.preceded_by"),
        "_opens": F.col("_head.preceded_by") == 0,
    }
    return (
        flagged.withColumn("_head", run_head)
        .filter("_ends")
        .withColumns(merged_columns)
    )


def collapse_runs(
    df: DataFrame, ordering: Ordering, value_column: str, *, inner_runs: bool = True
) -> DataFrame:
    """Run-length encode ``value_column``: one row per run with ``first``, ``last`` and ``length``.

    ``first`` and ``last`` are structs of the ordering columns, and ``value_column`` must not
    contain nulls. Callers that only need runs at least as long as a block can set
    ``inner_runs=False`` to skip runs in the interior of a block.
    """
    position = F.struct(*ordering.columns)
    pending = ordering.with_blocks(df).withColumns(
        {"first": position, "length": F.lit(1), "_opens": F.lit(True)}
    )
    output_columns = [
        *ordering.keys,
        value_column,
        "first",
        position.alias("last"),
        "length",
    ]
    is_boundary = F.col("_opens") | F.col("_closes")
    inner_dfs = []
    for depth, partition_keys in enumerate(ordering.levels()):
        if depth:
            inner_dfs.append(pending.filter(~is_boundary).select(output_columns))
            pending = pending.filter(is_boundary)
        window = Window.partitionBy(*partition_keys).orderBy(*ordering.columns)
        pending = _merge_partial_runs(pending, window, F.col(value_column))
    return reduce(
        DataFrame.union,
        [pending.select(output_columns), *(inner_dfs if inner_runs else [])],
    )


def _block_offsets(df: DataFrame, levels: list[list[str]]) -> DataFrame:
    """Count the rows in the group that precede each block of ``levels[0]``, as ``_before``."""
    block_keys, parent_keys, *coarser_levels = levels
    running_count = F.sum("count").over(
        _cumulative_window(Window.partitionBy(*parent_keys).orderBy(block_keys[-1]))
    )
    offsets = (
        df.groupBy(*block_keys)
        .count()
        .withColumn("_in_parent", running_count - F.col("count"))
    )
    if not coarser_levels:
        return offsets.select(*block_keys, F.col("_in_parent").alias("_before"))
    total_offset = (F.col("_before") + F.col("_in_parent")).alias("_before")
    return offsets.join(_block_offsets(df, levels[1:]), parent_keys).select(
        *block_keys, total_offset
    )


def with_row_number(df: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add a 1-based row number per group as ``name``. The input is scanned once per level."""
    blocked = ordering.with_blocks(df)
    levels = ordering.levels()
    block_row_number = F.row_number().over(
        Window.partitionBy(*levels[0]).orderBy(*ordering.columns)
    )
    with_offsets = blocked.join(_block_offsets(blocked, levels), levels[0])
    return with_offsets.select(
        *df.columns, (F.col("_before") + block_row_number).alias(name)
    )


def sessionize(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add a ``session`` id shared by spans (``start``, ``end``) at most ``gap_s`` apart.

    Events in the same tumbling window of ``gap_s`` always share a session. Callers pre-aggregate
    to those windows, so partition size is bounded by the time range rather than by event volume.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_starts", F.col("start") > max_previous_end + seconds_interval(gap_s)
        )
        .withColumn("session", F.count_if("_starts").over(window))
        .drop("_starts")
    )
