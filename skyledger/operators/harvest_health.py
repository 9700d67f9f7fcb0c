"""Health reports for the image harvest: failed runs, overwritten versions and corrupt images."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR_S,
    period_start,
    seconds_interval,
    seconds_between,
)
from skyledger.operators.downloads import content, is_saved
from skyledger.operators.links import (
    CHART_PAGE,
    LINK_ORDER,
    SATELLITE_PAGE,
    filter_healthy_run_pages,
    is_page_loaded,
)
from skyledger.operators.sequences import (
    Ordering,
    collapse_runs,
    with_row_number,
    with_adjacent_rows,
)
from skyledger.scratch import materialize

# Magic bytes at the start and end of complete PNG and JPEG files.
_PNG_SIGNATURE = bytes.fromhex("89504E470D0A1A0A")
_PNG_TRAILER = bytes.fromhex("49454E44AE426082")
_JPEG_SIGNATURE = bytes.fromhex("FFD8FF")
_JPEG_TRAILER = bytes.fromhex("FFD9")


def page_failures(pages: DataFrame) -> DataFrame:
    """Return each run's start time and ``failure`` reason, which is null if both pages loaded."""
    failure = F.when(~F.bool_or(is_page_loaded(CHART_PAGE)), "chart_page_failed").when(
        ~F.bool_or(is_page_loaded(SATELLITE_PAGE)), "satellite_page_failed"
    )
    return pages.groupBy("run_id").agg(
        F.min("fetched_at").alias("fetched_at"), failure.alias("failure")
    )


def run_report(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Summarize each run's page load status and its counts of links found and saved."""
    totals = downloads.groupBy("run_id").agg(
        F.count_if(F.col("page_rank") == CHART_PAGE).alias("chart_links"),
        F.count_if(F.col("page_rank") == SATELLITE_PAGE).alias("satellite_links"),
        F.count_if(is_saved()).alias("saved"),
        F.count_if(~is_saved()).alias("not_saved"),
        F.sum("content_bytes").alias("bytes_saved"),
    )
    run_status = F.coalesce(
        "failure", F.when(F.isnull("saved"), "no_links").otherwise("ok")
    )
    return (
        page_failures(pages)
        .join(totals, "run_id", "left")
        .select("run_id", run_status.alias("verdict"), *totals.columns[1:])
        .fillna(0)
    )


def version_history(downloads: DataFrame) -> DataFrame:
    """Return one numbered version per sequence of runs in which a URL served identical content."""
    ordering = Ordering.by_id(["url"], "run_id")
    fingerprint = F.struct("content_sha256", "content_bytes").alias("picture")
    snapshots = (
        downloads.filter(is_saved()).select("url", "run_id", fingerprint).distinct()
    )
    versions = collapse_runs(snapshots, ordering, "picture").select(
        "url",
        "first.run_id",
        F.col("last.run_id").alias("last_run_id"),
        "length",
        "picture",
    )
    numbered = with_row_number(materialize(versions), ordering, "version")
    return with_adjacent_rows(numbered, ordering, "run_id").select(
        "url",
        F.col("version").cast("int"),
        F.col("run_id").alias("first_run_id"),
        "last_run_id",
        F.col("length").alias("runs"),
        "picture.*",
        F.col("next.run_id").alias("replaced_by_run_id"),
    )


def find_name_collisions(downloads: DataFrame) -> DataFrame:
    """Find file names shared by multiple URLs, whose downloads overwrite each other."""
    # Pre-aggregate to one row per distinct image so the two distinct counts expand fewer rows.
    distinct_images = (
        downloads.filter(is_saved())
        .groupBy("file_name", "url", "content_sha256")
        .agg(
            F.count("*").alias("downloads"), F.max(F.struct(*LINK_ORDER)).alias("last")
        )
    )
    return (
        distinct_images.groupBy("file_name")
        .agg(
            F.sum("downloads").alias("downloads"),
            F.count_distinct("url").alias("urls"),
            F.count_distinct("content_sha256").alias("contents"),
            F.max_by("url", "last").alias("winning_url"),
        )
        .filter(F.col("urls") > 1)
    )


def audit_image_integrity(replies: DataFrame) -> DataFrame:
    """Check that each successful reply contains a complete image matching its URL's extension."""
    data, url = F.col("content"), F.lower("url")
    is_png = F.startswith(data, F.lit(_PNG_SIGNATURE))
    is_jpeg = F.startswith(data, F.lit(_JPEG_SIGNATURE))
    is_complete = F.endswith(
        data, F.when(is_png, F.lit(_PNG_TRAILER)).otherwise(F.lit(_JPEG_TRAILER))
    )
    has_jpeg_extension = url.endswith(".jpg") | url.endswith(".jpeg")
    integrity_status = (
        F.when(F.length(data) == 0, "empty")
        .when(~is_png & ~is_jpeg, "not_image")
        .when(~is_complete, "truncated")
        .when(
            (is_png & has_jpeg_extension) | (is_jpeg & url.endswith(".png")),
            "wrong_extension",
        )
        .otherwise("ok")
    )
    return (
        replies.filter(F.col("status") == 200)
        .withColumn("content", content())
        .select(
            "reply_id",
            "url",
            F.length(data).cast("long").alias("content_bytes"),
            F.when(is_png, "png").when(is_jpeg, "jpeg").alias("image_format"),
            integrity_status.alias("verdict"),
        )
    )


def find_missed_slots(pages: DataFrame, slot_s: int = 6 * HOUR_S) -> DataFrame:
    """Find each site's gaps between schedule slots that have a healthy run."""
    covered_slots = (
        filter_healthy_run_pages(
            pages.select("run_id", "page_rank", "status", "site_id", "fetched_at")
        )
        .filter(F.col("page_rank") == CHART_PAGE)
        .select("site_id", period_start("fetched_at", slot_s).alias("slot"))
        .distinct()
    )
    # Each site's window partition has one row per slot, regardless of the number of runs.
    next_slot = F.lead("slot").over(Window.partitionBy("site_id").orderBy("slot"))
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        covered_slots.withColumns(
            {
                "gap_start": F.col("slot") + seconds_interval(slot_s),
                "gap_end": next_slot,
            }
        )
        .filter(end > start)
        .withColumn("missed_slots", F.floor(seconds_between(start, end) / slot_s))
        .drop("slot")
    )
