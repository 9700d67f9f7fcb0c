"""Join harvested links to their HTTP replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.links import LINK_ORDER


def content() -> Column:
    """Return a reply's ``content``, treating null as empty bytes."""
    return F.coalesce("content", F.lit(b""))


def content_digest_columns(data: Column) -> dict[str, Column]:
    """Return the ``content_bytes`` and ``content_sha256`` columns for binary data."""
    return {
        "content_bytes": F.length(data).cast("long"),
        "content_sha256": F.sha2(data, 256),
    }


def with_download_status(links: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each link's ``outcome``, based on the latest reply for its run and URL.

    Reply content is reduced to size and digest before the shuffle. :func:`with_content` joins the
    bytes back on ``reply_id`` for the few rows that need to be stored.
    """
    digest_columns = content_digest_columns(F.when(F.col("status") == 200, content()))
    latest_replies = (
        replies.withColumns(digest_columns)
        .groupBy("run_id", "url")
        .agg(F.max(F.struct("reply_id", "status", *digest_columns)).alias("reply"))
        .select("run_id", "url", "reply.*")
    )
    outcome = (
        F.when(F.isnull("url"), "bad_url")
        .when(F.isnull("status"), "no_reply")
        .when(F.col("status") == 200, "saved")
        .otherwise("failed")
    )
    return links.join(latest_replies, ["run_id", "url"], "left").withColumn(
        "outcome", outcome
    )


def is_saved() -> Column:
    """Return whether a download succeeded."""
    return F.col("outcome") == "saved"


def latest_per_file_name(images: DataFrame) -> DataFrame:
    """Return the last row per ``file_name`` in download order. Null ``run_id`` values sort first."""
    row = F.struct(*(column for column in images.columns if column != "file_name"))
    latest = images.groupBy("file_name").agg(
        F.max_by(row, F.struct(*LINK_ORDER)).alias("row")
    )
    return latest.select("file_name", "row.*")


def with_content(downloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Replace ``reply_id`` with the ``content`` of that reply."""
    contents = replies.select("reply_id", content().alias("content"))
    return downloads.join(contents, "reply_id").drop("reply_id")


def latest_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download per file name, with the ``reply_id`` of its content."""
    saved = downloads.filter(is_saved())
    return latest_per_file_name(
        saved.select("file_name", *LINK_ORDER, "url", "reply_id")
    )
