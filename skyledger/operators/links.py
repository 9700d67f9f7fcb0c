"""Build each harvest run's ordered list of image downloads from its fetched pages.

A run fetches two pages from one site: the pressure chart page and the satellite image page.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import once
from skyledger.functions.markup import extract_image_sources, named_entities
from skyledger.functions.urls import PART_NAMES, file_name, resolve_url, split_url

CHART_PAGE = 0
SATELLITE_PAGE = 1
PAGE_RANKS = (CHART_PAGE, SATELLITE_PAGE)

# Download order, which also determines the order in which files overwrite each other.
LINK_ORDER = ("run_id", "page_rank", "img_pos")


@dataclass(frozen=True)
class LinkRule:
    """Selects a page's images by ``suffix`` (any case) and case-sensitive file name ``prefix``."""

    page_rank: int
    suffix: str
    prefix: str = ""

    def matches(self) -> Column:
        """Return whether a row from :func:`explode_images` matches. ``src`` is not trimmed."""
        src = F.col("src")
        return (
            (F.col("page_rank") == self.page_rank)
            & F.lower(src).endswith(self.suffix.lower())
            & file_name(src).startswith(self.prefix)
        )


CHART_RULE = LinkRule(CHART_PAGE, ".png", "IDY")
SATELLITE_RULE = LinkRule(SATELLITE_PAGE, ".jpg")
DEFAULT_RULES = (CHART_RULE, SATELLITE_RULE)


def is_page_loaded(page_rank: int) -> Column:
    """Return whether the row has the given page rank and HTTP status 200."""
    return (F.col("page_rank") == page_rank) & F.col("status").eqNullSafe(200)


def scan_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with an array of its image ``sources`` to avoid shuffling page text."""
    return (
        pages.withColumn("_entities", named_entities(pages.sparkSession))
        .withColumn("sources", extract_image_sources(F.col("html"), F.col("_entities")))
        .drop("html", "_entities")
        .withColumn("sources", once(F.col("sources")))
    )


def filter_healthy_run_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages of runs in which both pages loaded, dropping other runs."""
    page = F.struct(*(column for column in pages.columns if column != "run_id"))
    chart, satellite = (
        F.first(F.when(is_page_loaded(rank), page), True) for rank in PAGE_RANKS
    )
    return (
        pages.filter(is_page_loaded(CHART_PAGE) | is_page_loaded(SATELLITE_PAGE))
        .groupBy("run_id")
        .agg(chart.alias("chart"), satellite.alias("satellite"))
        .dropna()
        .select("run_id", F.inline(F.array("chart", "satellite")))
    )


def explode_images(scanned_pages: DataFrame) -> DataFrame:
    """Explode scanned pages into one row per image, with ``src`` and a zero-based ``img_pos``."""
    return scanned_pages.select(
        "*", F.posexplode("sources").alias("img_pos", "src")
    ).drop("sources")


def page_images(pages: DataFrame) -> DataFrame:
    """Return the images of every distinct page, regardless of HTTP status."""
    return explode_images(scan_pages(pages).dropDuplicates(["run_id", "page_rank"]))


def filter_links(
    images: DataFrame, rules: tuple[LinkRule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Keep images matching any rule, including duplicates, numbered per run by ``link_no``."""
    matches_any_rule = F.array_contains(
        F.array(*(rule.matches() for rule in rules)), True
    )
    run_window = Window.partitionBy("run_id").orderBy("page_rank", "img_pos")
    return images.filter(matches_any_rule).withColumn(
        "link_no", F.row_number().over(run_window)
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    parts = split_url(F.col(url_col))
    return df.withColumns({f"_{url_col}_{name}": part for name, part in parts.items()})


def _with_page_url_parts(df: DataFrame) -> DataFrame:
    return _with_url_parts(df.withColumnRenamed("url", "page_url"), "page_url")


def _resolve_from_parts(links: DataFrame) -> DataFrame:
    page_parts, link_parts = (
        {n: F.col(f"_{url_col}_{n}") for n in PART_NAMES}
        for url_col in ("page_url", "src")
    )
    resolved = _with_url_parts(links, "src").withColumn(
        "url", once(resolve_url(page_parts, link_parts))
    )
    return resolved.drop(*page_parts.values(), *link_parts.values())


def resolve_urls(links: DataFrame) -> DataFrame:
    """Resolve ``src`` to an absolute ``url``, renaming the page's own URL to ``page_url``."""
    return _resolve_from_parts(_with_page_url_parts(links))


def with_asset_paths(links: DataFrame, prefix: str = "") -> DataFrame:
    """Add the storage ``file_name`` for each ``url`` and its ``path`` under ``prefix``."""
    name = file_name(F.col("url"))
    folder = prefix and f"{prefix.rstrip('/')}/"
    return links.withColumns({"file_name": name, "path": F.concat(F.lit(folder), name)})


def harvest_links_from_sources(
    scanned_pages: DataFrame, rules: tuple[LinkRule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`harvest_links`, but for pages already processed by :func:`scan_pages`.

    Each page URL is split once, before the page is exploded into one row per image.
    """
    images = explode_images(
        _with_page_url_parts(filter_healthy_run_pages(scanned_pages).drop("status"))
    )
    return with_asset_paths(_resolve_from_parts(filter_links(images, rules))).drop(
        "path"
    )


def harvest_links(
    pages: DataFrame, rules: tuple[LinkRule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Build the download list for every healthy run, with one shuffle of only the image sources."""
    return harvest_links_from_sources(scan_pages(pages), rules)


def count_links(
    pages: DataFrame, rules: tuple[LinkRule, ...] = DEFAULT_RULES
) -> DataFrame:
    """Count ``links`` per healthy run, including duplicates. Runs with no links get 0."""
    link_counts = (
        harvest_links(pages, rules).groupBy("run_id").agg(F.count("*").alias("links"))
    )
    healthy_runs = (
        filter_healthy_run_pages(pages.select("run_id", "page_rank", "status"))
        .select("run_id")
        .distinct()
    )
    return healthy_runs.join(link_counts, "run_id", "left").fillna(0)
