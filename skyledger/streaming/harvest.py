"""Streaming job that updates the image store as harvest runs arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.downloads import with_download_status
from skyledger.operators.links import (
    DEFAULT_RULES,
    PAGE_RANKS,
    LinkRule,
    harvest_links_from_sources,
    scan_pages,
)
from skyledger.scratch import cached
from skyledger.sources.image_store import ImageStore
from skyledger.sources.table import Load, Table
from skyledger.streaming.runner import DEFAULT_INTERVAL_S, start_stream


def _pair_pages(
    new_pages: DataFrame, pending_table: Table, in_range: Column
) -> DataFrame:
    """Return the deduplicated pages of the batch's runs, with ``is_new`` and ``is_paired`` flags."""
    pending_pages = (
        pending_table.read(like=new_pages)
        .filter(in_range)
        .join(new_pages, "run_id", "left_semi")
    )
    page = F.first(F.struct(*new_pages.columns)).alias("page")
    is_paired = F.count("*").over(Window.partitionBy("run_id")) == len(PAGE_RANKS)
    return (
        new_pages.withColumn("is_new", F.lit(True))
        .unionByName(pending_pages.withColumn("is_new", F.lit(False)))
        .groupBy("run_id", "page_rank")
        .agg(page, F.every("is_new").alias("is_new"))
        .select("page.*", "is_new", is_paired.alias("is_paired"))
    )


def harvest_stream(
    pages: DataFrame,
    read_replies: Callable[[], DataFrame],
    store: str,
    checkpoint: str,
    rules: tuple[LinkRule, ...] = DEFAULT_RULES,
    interval_s: float | None = DEFAULT_INTERVAL_S,
) -> StreamingQuery:
    """Merge a run's images into the store as soon as both of its pages have arrived.

    An unpaired page is reduced to its image sources and buffered under the checkpoint directory.
    It is written once, and read back only when a batch contains a page from the same run.
    ``read_replies`` is called for each batch to pick up newly landed responses.
    """

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        pending_table = Table(
            batch_df.sparkSession, f"{checkpoint}/waiting_pages", day_column=None
        )
        min_run_id, max_run_id = batch_df.agg(F.min("run_id"), F.max("run_id")).first()
        in_range = F.col("run_id").between(min_run_id, max_run_id)
        with cached(batch_df), cached(
            _pair_pages(batch_df, pending_table, in_range)
        ) as run_pages:
            responses = read_replies().filter(in_range)
            downloads = with_download_status(
                harvest_links_from_sources(run_pages.filter("is_paired"), rules),
                responses,
            )
            ImageStore(batch_df.sparkSession, store).merge(
                downloads, responses, write_id
            )
            pending_table.append(
                run_pages.filter("is_new AND NOT is_paired").select(batch_df.columns),
                write_id,
            )

    scanned_pages = scan_pages(pages.filter(F.col("page_rank").isin(*PAGE_RANKS)))
    return start_stream(scanned_pages, process_batch, checkpoint, interval_s)
