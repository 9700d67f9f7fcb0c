"""Incremental recomputation of affected keys, without overwriting unchanged date partitions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.scratch import cached
from skyledger.sources.table import Table, collect_distinct_dates


@contextmanager
def revision(
    table: Table,
    new: DataFrame,
    key: str,
    since: str,
    recompute: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the full updated contents of the partitions that ``new`` changes, and their dates.

    ``recompute`` turns rows with the columns of ``new`` into distinct table rows. It receives the
    new rows together with the stored rows that share their ``key``, from the date ``since`` onward.
    """
    schema_template = recompute(new)
    affected_keys = new.select(key).distinct()
    existing = table.read(table.days(since), like=schema_template).join(
        affected_keys, key, "left_semi"
    )
    with cached(recompute(new.union(existing.select(new.columns)))) as recomputed:
        row_counts = (
            recomputed.unionByName(existing).groupBy(recomputed.columns).count()
        )
        changed_days = collect_distinct_dates(
            row_counts.filter(F.col("count") == 1), table.day_column
        )
        unaffected_rows = table.read(changed_days, like=schema_template).join(
            affected_keys, key, "left_anti"
        )
        affected_rows = recomputed.filter(
            F.col(table.day_column).cast("string").isin(changed_days)
        )
        yield affected_rows.unionByName(unaffected_rows), changed_days
