"""Image store that tracks the latest image for each file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.downloads import (
    content_digest_columns,
    latest_per_file_name,
    latest_successful_downloads,
    with_content,
)
from skyledger.operators.links import LINK_ORDER
from skyledger.scratch import cached
from skyledger.sources.table import Load, Table

_DOWNLOAD_COLUMN_TYPES = {
    "run_id": "bigint",
    "page_rank": "int",
    "img_pos": "int",
    "url": "string",
}


class ImageStore:
    """Images keyed by file name. The latest version is chosen by link order, not arrival order.

    Rewriting stored data to replace a few images is too expensive, so the store is merge-on-read:
    a merge appends only images newer than the stored ones, and reads deduplicate by file name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, day_column=None)

    def adopt(self, stored_images: DataFrame) -> None:
        """Import an existing image directory once. Any download supersedes an imported image."""
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in _DOWNLOAD_COLUMN_TYPES.items()
        }
        self._append(stored_images.withColumns(null_columns), Load("adopted folder"))

    def merge(
        self, downloads: DataFrame, replies: DataFrame, write_id: Load | None = None
    ) -> None:
        """Append the content of successful downloads that are newer than the stored versions."""
        with cached(latest_successful_downloads(downloads)) as latest_df:
            self._append(with_content(self._unbeaten(latest_df), replies), write_id)

    def listing(self) -> DataFrame:
        """Return each file's source, size and digest without reading the image content."""
        latest_df = latest_per_file_name(self._table.read().drop("content"))
        return latest_df.select(
            "file_name", "run_id", "url", "content_bytes", "content_sha256"
        )

    def read(self) -> DataFrame:
        """Return the latest ``content`` for each ``file_name``."""
        versions_df = self._table.read().select("file_name", *LINK_ORDER, "content")
        return latest_per_file_name(versions_df).select("file_name", "content")

    def compact(self) -> None:
        """Rewrite the store, dropping superseded images."""
        self._table.replace(latest_per_file_name(self._table.read()))

    def _unbeaten(self, downloads: DataFrame) -> DataFrame:
        """Filter to downloads that have no stored version or are newer than it.

        Only compares stored rows with matching file names, from the earliest incoming run onward.
        """
        if not self._table.exists():
            return downloads
        sort_key = F.struct(*LINK_ORDER)
        min_run_id = downloads.agg(F.min("run_id")).first()[0]
        existing_df = (
            self._table.read()
            .filter(F.col("run_id") >= min_run_id)
            .join(downloads, "file_name", "left_semi")
            .groupBy("file_name")
            .agg(F.max(sort_key).alias("held"))
        )
        is_newer = F.isnull("held") | (sort_key > F.col("held"))
        return downloads.join(existing_df, "file_name", "left").filter(is_newer)

    def _append(self, images: DataFrame, write_id: Load | None) -> None:
        df = images.select("file_name", *_DOWNLOAD_COLUMN_TYPES, "content")
        self._table.append(
            df.withColumns(content_digest_columns(F.col("content"))), write_id
        )
