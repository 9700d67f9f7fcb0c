"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.scratch import new_scratch_path, concurrent_output_writers
from skyledger.sources.feeds import read_feed_stream
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.table import Load

# Loggers produce a record every ten seconds.
DEFAULT_INTERVAL_S = 10

# Jobs that overwrite date partitions amortize that cost over larger batches.
MERGE_INTERVAL_S = 300

# Each open file buffers a row group, so beyond a few files sorting uses less memory.
_MAX_OPEN_FILES = 4


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval_s: float | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if interval_s is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval_s} seconds").start()


def start_sink(
    outcomes: DataFrame, target: str, checkpoint: str, interval_s: float | None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet sink partitioned by ``status`` and ``utc_date``.

    The file sink treats a previously seen batch ID as a retry and skips it, so using a new
    checkpoint with an existing target raises ``FileExistsError``.
    """
    spark = outcomes.sparkSession
    sink_metadata_files = FileSystem(spark, target).names(f"{target}/_spark_metadata")
    if sink_metadata_files and not FileSystem(spark, checkpoint).names(
        f"{checkpoint}/offsets"
    ):
        raise FileExistsError(
            f"{target} was written with another checkpoint than {checkpoint}"
        )
    writer = outcomes.writeStream.format("parquet").partitionBy("status", "utc_date")
    return _start_query(writer.option("path", target), checkpoint, interval_s)


def read_sink(
    spark: SparkSession,
    target: str,
    feed_schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the rows committed by :func:`start_sink`.

    The schema is derived by applying ``transform`` to an empty feed, so an empty sink is readable.
    """
    schema = transform(spark.createDataFrame([], feed_schema).limit(0)).schema
    return spark.read.schema(schema).parquet(target)


def start_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Load], None],
    checkpoint: str,
    interval_s: float | None,
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, resuming from ``checkpoint``.

    The query triggers every ``interval_s`` seconds. Without an interval, it processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable for the life of the checkpoint, so batch IDs only increase under it.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Load(query_id or checkpoint, batch_id))

    return _start_query(
        stream.writeStream.foreachBatch(process_batch), checkpoint, interval_s
    )


def replay(
    job: Callable[..., StreamingQuery], feeds: Sequence[DataFrame], parts: int = 3
) -> None:
    """Replay stored ``feeds`` through a streaming job, to rebuild its tables or to test it.

    Each row is delivered once, in one of ``parts`` random splits that ignore event-time order. The
    job stops after each split and restarts from its checkpoint for the next. It is called as
    ``job(*streams, checkpoint=..., interval_s=None)``.
    """
    spark = feeds[0].sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, scratch_dir)
    streams, moves_by_part = [], defaultdict(list)
    for index, feed in enumerate(feeds):
        staging_dir = f"{scratch_dir}/waiting/{index}"
        input_dir = f"{scratch_dir}/inbox/{index}"
        split_feed = feed.withColumn("part", F.floor(F.rand(index) * parts))
        with concurrent_output_writers(spark, min(parts, _MAX_OPEN_FILES)):
            split_feed.write.partitionBy("part").parquet(staging_dir)
        if not fs.names(staging_dir, "part="):
            # Produce one batch even for an empty feed, so that the job creates its tables.
            feed.write.parquet(f"{staging_dir}/part=0")
        for part in fs.names(staging_dir, "part="):
            moves_by_part[part].append((f"{staging_dir}/{part}", f"{input_dir}/{part}"))
        fs.make_folder(input_dir)
        streams.append(read_feed_stream(spark, input_dir, feed.schema.toDDL()))

    for part in sorted(moves_by_part):
        for source, target in moves_by_part[part]:
            fs.move(source, target)
        job(
            *streams, checkpoint=f"{scratch_dir}/checkpoint", interval_s=None
        ).awaitTermination()
