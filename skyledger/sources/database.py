"""Read and write observations in a relational database over JDBC."""

import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from skyledger.scratch import cached

OBSERVATION_TABLE = "weather_10sec"

_PRIMARY_KEY = "payload_id"
_NON_FINITE_COLUMN = "non_finite"
_SQL_TYPES = {
    "bigint": "BIGINT NOT NULL",
    "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR(4000)",
}
_MAX_ATTEMPTS = 3
_ROWS_PER_BATCH = 5000


@dataclass(frozen=True)
class Database:
    """Target database settings. ``properties`` are JDBC connection properties, such as the user."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str = OBSERVATION_TABLE
    connections: int = 8

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        """Build PostgreSQL connection settings from the standard ``PG*`` environment variables."""
        host = environment["PGHOST"]
        port = environment.get("PGPORT", "5432")
        credentials = {
            "user": environment.get("PGUSER"),
            "password": environment.get("PGPASSWORD"),
        }
        return cls(
            f"jdbc:postgresql://{host}:{port}/{environment['PGDATABASE']}",
            {
                "reWriteBatchedInserts": "true",
                **{k: v for k, v in credentials.items() if v},
            },
        )

    @property
    def stores_non_finite(self) -> bool:
        """Whether the database supports NaN and infinity in double columns."""
        return self.url.startswith("jdbc:postgresql:")


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It runs in the driver JVM and opens no port, so it only works with a local Spark session.
    """
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(url, {"create": "true"})
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, url, {"drop": "true"})


def _jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    return spark.read.format("jdbc").options(
        **database.properties,
        url=database.url,
        fetchsize=_ROWS_PER_BATCH,
        preferTimestampNTZ=True,
    )


def ensure_table(observations: DataFrame, database: Database) -> list[str]:
    """Create the table from the schema of ``observations`` if missing, and return its columns.

    Uses explicit DDL because Spark's JDBC writer cannot create a table with a primary key.
    """
    spark = observations.sparkSession
    extra_dtypes = (
        [] if database.stores_non_finite else [(_NON_FINITE_COLUMN, "string")]
    )
    columns_ddl = ", ".join(
        f'"{name}" {_SQL_TYPES[dtype]}'
        for name, dtype in observations.dtypes + extra_dtypes
    )
    with _connect(spark, database.url, database.properties) as connection:
        statement = connection.createStatement()
        try:
            statement.executeQuery(
                f"SELECT 1 FROM {database.table} WHERE 1 = 0"
            ).close()
        except Py4JJavaError:
            statement.execute(
                f'CREATE TABLE {database.table} ({columns_ddl}, PRIMARY KEY ("{_PRIMARY_KEY}"))'
            )
    columns = _jdbc_reader(spark, database).load(dbtable=database.table).columns
    if missing_columns := sorted(
        {_PRIMARY_KEY, "station_id", *dict(extra_dtypes)} - set(columns)
    ):
        raise ValueError(
            f"Add the columns {', '.join(missing_columns)} to {database.table}"
        )
    return columns


def get_key_range(
    spark: SparkSession, database: Database, after: int | None = None
) -> tuple[int, int] | None:
    """Return the min and max primary key, above ``after`` if given, or None if no rows match."""
    range_query = f'SELECT MIN("{_PRIMARY_KEY}") AS low, MAX("{_PRIMARY_KEY}") AS high FROM {database.table}'
    where_clause = "" if after is None else f' WHERE "{_PRIMARY_KEY}" > {after:d}'
    min_key, max_key = (
        _jdbc_reader(spark, database)
        .option("query", range_query + where_clause)
        .load()
        .first()
    )
    return None if min_key is None else (min_key, max_key)


def read_observations(
    spark: SparkSession, database: Database, keys: tuple[int, int] | None = None
) -> DataFrame:
    """Read the table, or the inclusive key range ``keys``, over parallel JDBC connections."""
    reader = _jdbc_reader(spark, database).option("dbtable", database.table)
    if not (keys := keys or get_key_range(spark, database)):
        return reader.load().limit(0)
    min_key, max_key = keys
    partitioned_reader = reader.options(
        partitionColumn=_PRIMARY_KEY,
        lowerBound=min_key,
        upperBound=max_key,
        numPartitions=database.connections,
    )
    return partitioned_reader.load().filter(
        F.col(_PRIMARY_KEY).between(min_key, max_key)
    )


def _encode_non_finite(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, and record them in ``non_finite`` as 'vp=NaN,...'."""
    finite_columns, non_finite_entries = {}, []
    for name, dtype in observations.dtypes:
        if dtype == "double":
            value = F.col(name)
            is_finite = F.abs(name) < math.inf
            finite_columns[name] = F.when(is_finite, value)
            non_finite_entries.append(
                F.when(~is_finite, F.concat(F.lit(f"{name}="), value))
            )
    return observations.withColumns(
        {**finite_columns, _NON_FINITE_COLUMN: F.concat_ws(",", *non_finite_entries)}
    )


def append_observations(observations: DataFrame, database: Database) -> None:
    """Insert the observations whose ``payload_id`` is not yet in the table, which must exist.

    Each connection commits once. If an executor is lost just after committing, the retried task
    fails on the primary key, and the next attempt inserts only the rows that are still missing.
    """
    df = (
        observations if database.stores_non_finite else _encode_non_finite(observations)
    )
    with cached(df):
        min_key, max_key = df.agg(F.min(_PRIMARY_KEY), F.max(_PRIMARY_KEY)).first()
        if min_key is None:
            return
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            existing_df = read_observations(
                df.sparkSession, database, (min_key, max_key)
            )
            new_df = df.join(
                existing_df.select(_PRIMARY_KEY), _PRIMARY_KEY, "left_anti"
            )
            try:
                new_df.write.format("jdbc").mode("append").options(
                    **database.properties,
                    url=database.url,
                    dbtable=database.table,
                    batchsize=_ROWS_PER_BATCH,
                    numPartitions=database.connections,
                ).save()
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise
