"""Queries on harvested pressure charts and satellite images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import harvest
from skyledger.operators import harvest_health, links
from skyledger.operators.downloads import content_digest_columns, with_download_status
from skyledger.operators.links import LINK_ORDER
from skyledger.scratch import new_scratch_path
from skyledger.sources.feeds import Network
from skyledger.sources.files import read_files
from skyledger.sources.image_store import ImageStore
from skyledger.sources.table import Table


def downloads_of(network: Network) -> DataFrame:
    """Return every harvested link with its download status."""
    return with_download_status(links.harvest_links(network.pages()), network.replies())


def _build_image_store(network: Network) -> str:
    store_path = new_scratch_path(network.spark, "images")
    reports_path = new_scratch_path(network.spark, "reports")
    harvest.adopt_images(network.stored_images(), store_path)
    harvest.harvest_images(network.pages(), network.replies(), store_path, reports_path)
    return store_path


def harvest_images(spark: SparkSession, folder: str) -> DataFrame:
    """List the image store after all runs, with the latest successful download per file name."""
    return ImageStore(spark, _build_image_store(Network(spark, folder))).listing()


def export_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Export the image store and return the size and digest of each exported file."""
    export_path = new_scratch_path(spark, "image-folder")
    harvest.export_images(
        spark, _build_image_store(Network(spark, folder)), export_path
    )
    files_df = read_files(spark, export_path).withColumns(
        content_digest_columns(F.col("content"))
    )
    return files_df.select(
        F.col("path").alias("file_name"), "content_bytes", "content_sha256"
    )


def page_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``src`` of every image element in the fetched pages, in document order."""
    return links.page_images(Network(spark, folder).pages()).select(*LINK_ORDER, "src")


def harvest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered absolute image URLs of each healthy run."""
    links_df = links.harvest_links(Network(spark, folder).pages())
    return links_df.select(*LINK_ORDER, "link_no", "src", "url", "file_name")


def download_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the download outcome of each link."""
    return downloads_of(Network(spark, folder)).select(
        *LINK_ORDER,
        "url",
        "file_name",
        "status",
        "outcome",
        "content_bytes",
        "content_sha256"
    )


def harvest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run's pages loaded and how many links it found and saved."""
    network = Network(spark, folder)
    return harvest_health.run_report(network.pages(), downloads_of(network))


def image_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each URL, which overwriting by file name would lose."""
    network = Network(spark, folder)
    versions_path = new_scratch_path(spark, "image-versions")
    contents_path = new_scratch_path(spark, "image-contents")
    harvest.keep_image_history(
        network.pages(), network.replies(), versions_path, contents_path
    )
    return Table(spark, versions_path).read()


def image_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find file names shared by different URLs, whose downloads overwrite each other."""
    return harvest_health.find_name_collisions(downloads_of(Network(spark, folder)))


def image_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each successful HTTP response contains a complete image."""
    return harvest_health.audit_image_integrity(Network(spark, folder).replies())


def missed_harvest_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the six-hour windows in which a site had no healthy run."""
    return harvest_health.find_missed_slots(Network(spark, folder).pages())
