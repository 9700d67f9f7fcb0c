"""Readers for landed feeds and manually maintained reference tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sensors import FieldDictionary
from skyledger.sources.table import Table

# A field dictionary or catalog describes one table's columns, so this bounds the rows collected.
MAX_COLUMNS = 10_000

# Approximate micro-batch size limit for a stream that is catching up on a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_feed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, or a :class:`Table` written by a job, with an explicit schema."""
    table = Table(spark, path)
    expected_schema = StructType.fromDDL(schema)
    df = (
        table.read()
        if table.exists()
        else spark.read.schema(expected_schema).parquet(path)
    )
    return df.to(expected_schema)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, reading each path once.

    ``maxFileAge`` is raised because, by default, Spark skips files a week older than the newest
    one and stops tracking them.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    ).load(folder, "parquet", schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive parsing.

    Text compresses so well that one small file can take minutes to parse. Large inputs already
    have enough partitions and are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def _collect_column_metadata(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"A table cannot have more than {MAX_COLUMNS} columns")
    return rows


def collect_field_dictionary(sensor_fields: DataFrame) -> FieldDictionary:
    """Return a mapping from sensor key to column name."""
    return dict(
        sorted(
            _collect_column_metadata(sensor_fields.select("sensor_key", "column_name"))
        )
    )


def collect_valid_ranges(
    sensor_fields: DataFrame,
) -> dict[str, tuple[float | None, float | None]]:
    """Return the strictest valid range for each column. Null and NaN bounds become None."""
    ranges_df = sensor_fields.groupBy("column_name").agg(
        F.max(F.nanvl("min_valid", F.lit(None))),
        F.min(F.nanvl("max_valid", F.lit(None))),
    )
    return {
        column: (low, high) for column, low, high in _collect_column_metadata(ranges_df)
    }


def collect_catalog_columns(catalog: DataFrame, table_name: str) -> list[str]:
    """Return the distinct column names in a database catalog for ``table_name`` (exact match)."""
    names_df = (
        catalog.filter(F.col("table_name") == table_name)
        .select("column_name")
        .distinct()
    )
    return sorted(row.column_name for row in _collect_column_metadata(names_df))


@dataclass(frozen=True)
class Network:
    """Reader for one station network's tables, stored in one directory as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def messages(self) -> DataFrame:
        """Read the raw ``key=value`` messages pushed by loggers."""
        return spread(self._read("station_messages", schemas.MESSAGES_SCHEMA))

    def responses(self) -> DataFrame:
        """Read the raw JSON responses from polled loggers."""
        return spread(self._read("logger_responses", schemas.RESPONSES_SCHEMA))

    def archive(self) -> DataFrame:
        """Read the historical readings, which are typed but not validated."""
        return self._read("observation_archive", schemas.ARCHIVE_SCHEMA)

    def pages(self) -> DataFrame:
        """Read the chart and satellite pages fetched by harvest runs."""
        return self._read("chart_pages", schemas.PAGES_SCHEMA)

    def replies(self) -> DataFrame:
        """Read the HTTP responses to image requests."""
        return self._read("image_replies", schemas.REPLIES_SCHEMA)

    def stored_images(self) -> DataFrame:
        """Read the snapshot of the image directory from before the first harvest run."""
        return self._read("stored_images", schemas.STORED_IMAGES_SCHEMA)

    def stations(self) -> DataFrame:
        """Read the station registry."""
        return self._read("stations", schemas.STATIONS_SCHEMA)

    def sensor_fields(self) -> DataFrame:
        """Read the sensor keys with their column names, units and valid ranges."""
        return self._read("sensor_fields", schemas.SENSOR_FIELDS_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the column catalog of the target database."""
        return self._read("target_columns", schemas.CATALOG_SCHEMA)

    def dictionary(self) -> FieldDictionary:
        """Return the network's mapping from sensor key to column name."""
        return collect_field_dictionary(self.sensor_fields())

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return read_feed(self.spark, f"{self.folder}/{table_name}.parquet", schema)
