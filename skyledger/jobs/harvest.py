"""Image feed jobs: fetch pages and images, and maintain the image store and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import dated
from skyledger.operators.downloads import with_download_status, is_saved, with_content
from skyledger.operators.harvest_health import page_failures, version_history
from skyledger.operators.links import (
    DEFAULT_RULES,
    LINK_ORDER,
    PAGE_RANKS,
    LinkRule,
    harvest_links,
)
from skyledger.scratch import materialize
from skyledger.sources.files import write_files
from skyledger.sources.image_store import ImageStore
from skyledger.sources.table import Table, rebalance_by_day
from skyledger.sources.web import HttpClient, fetch_urls, assign_request_ids

_MAX_FILE_NAME_BYTES = 255


def configured_sites(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched URL of each site's chart page and satellite page."""
    return (
        pages.filter(F.col("page_rank").isin(*PAGE_RANKS))
        .groupBy("site_id", "page_rank")
        .agg(F.max_by("url", "run_id").alias("url"))
    )


def fetch_sites(
    sites: DataFrame,
    page_landing: str,
    reply_landing: str,
    client: HttpClient,
    rules: tuple[LinkRule, ...] = DEFAULT_RULES,
) -> None:
    """Run one harvest per site: fetch its two pages, then the images that they link to.

    ``sites`` has one ``url`` per ``site_id`` and ``page_rank``. Response statuses and bodies are
    landed as plain Parquet for :func:`harvest_images`. Links are deduplicated within each run.
    Pages are written last, so that a stream that reads a page can always find its replies.
    """
    site_pages = F.collect_list(F.struct("page_rank", "url"))
    runs = sites.groupBy("site_id").agg(F.sort_array(site_pages).alias("pages"))
    requests = assign_request_ids(runs, "run_id", client).select(
        "run_id", "site_id", F.inline("pages")
    )
    pages = materialize(
        fetch_urls(requests, client, text=True, dealt=True)
        .withColumn("html", F.col("content").cast("string"))
        .drop("content")
    )
    links = harvest_links(pages, rules).select("run_id", "url").dropna().distinct()
    replies = fetch_urls(
        assign_request_ids(links, "reply_id", client), client, dealt=True
    )
    for df, landing_path in ((replies, reply_landing), (pages, page_landing)):
        dated(df, "fetched_at").write.mode("append").partitionBy("utc_date").parquet(
            landing_path
        )


def adopt_images(stored_images: DataFrame, store: str) -> None:
    """Initialize the image store from the files of an existing image directory."""
    ImageStore(stored_images.sparkSession, store).adopt(stored_images)


def harvest_images(
    pages: DataFrame,
    replies: DataFrame,
    store: str,
    reports: str,
    rules: tuple[LinkRule, ...] = DEFAULT_RULES,
) -> None:
    """Upsert the images downloaded by successful runs into the image store, keyed by file name.

    Runs with a failed page are recorded in the table ``<reports>/skipped_runs``, and links that
    were not saved in ``<reports>/failed_downloads``. The job is idempotent.
    """
    spark = pages.sparkSession
    downloads = materialize(
        dated(
            with_download_status(harvest_links(pages, rules), replies), "fetched_at"
        ).select(
            *LINK_ORDER, "url", "file_name", "status", "outcome", "reply_id", "utc_date"
        )
    )
    ImageStore(spark, store).merge(downloads, replies)

    skipped_runs = dated(page_failures(pages), "fetched_at").filter(
        F.col("failure").isNotNull()
    )
    failed_downloads = downloads.filter(~is_saved())
    Table(spark, f"{reports}/skipped_runs").append_new(
        rebalance_by_day(skipped_runs), ["run_id"]
    )
    Table(spark, f"{reports}/failed_downloads").append_new(
        rebalance_by_day(failed_downloads), LINK_ORDER
    )


def keep_image_history(
    pages: DataFrame,
    replies: DataFrame,
    versions: str,
    contents: str,
    rules: tuple[LinkRule, ...] = DEFAULT_RULES,
) -> None:
    """Rebuild each URL's version history and append new, deduplicated images to ``contents``.

    Versions reference images by ``content_sha256``. Images are written first, so that a version
    never references a missing image.
    """
    spark = pages.sparkSession
    saved_downloads = materialize(
        with_download_status(harvest_links(pages, rules), replies)
        .filter(is_saved())
        .select(
            "url", "run_id", "outcome", "reply_id", "content_sha256", "content_bytes"
        )
    )
    distinct_images = saved_downloads.groupBy("content_sha256").agg(
        F.min("reply_id").alias("reply_id")
    )
    contents_table = Table(spark, contents, day_column=None)
    new_images = with_content(
        contents_table.unseen(distinct_images, ["content_sha256"]), replies
    )
    contents_table.append(new_images.sortWithinPartitions("content_sha256"))
    Table(spark, versions, day_column=None).replace(version_history(saved_downloads))


def compact_images(spark: SparkSession, store: str) -> None:
    """Compact the image store, removing superseded images."""
    ImageStore(spark, store).compact()


def export_images(spark: SparkSession, store: str, folder: str) -> int:
    """Export the store's current images to a new directory, one file each, and return the count.

    Invalid file names are replaced with their SHA-256.
    """
    name = F.col("file_name")
    is_invalid_name = name.rlike(r"\A\.{0,2}\z|[/\x00]") | (
        F.octet_length(name) > _MAX_FILE_NAME_BYTES
    )
    path = F.when(is_invalid_name, F.sha2(name, 256)).otherwise(name)
    return write_files(ImageStore(spark, store).read().withColumn("path", path), folder)
