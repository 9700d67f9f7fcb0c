"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema, including extra columns, and return an empty DataFrame
for empty input. Stages that can modify the text recompute ``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.language import drop_language_outliers
from skyledger.llm.mixing import mix_sources, mixed_documents
from skyledger.llm.queries import rotating_weights, sequence_layout
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.scratch import new_scratch_path, small_arrow_batches, stored
from skyledger.sources.feeds import spread


def _recompute_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, leaving it unchanged where the count or the text is null."""
    text_length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
    return docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The models are trained on documents that have a ``lang`` and predict it for the rest. A labeled
    document is never scored by a model that was trained on its text.
    """
    return drop_language_outliers(spread(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping each group's lowest id."""
    with small_arrow_batches(spark):
        return drop_near_duplicates(spread(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text without dropping any rows."""
    with small_arrow_batches(spark):
        return _recompute_counts(
            redact_secrets(spread(docs), new_scratch_path(spark, "ledger"))
        )


def reweight_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source's word count matches its weight.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return _recompute_counts(
        mixed_documents(mix_sources(spread(docs), rotating_weights))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence position to each chunk of each row, including duplicates and null texts."""
    with small_arrow_batches(spark):
        return sequence_layout(spread(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each),
    ("secret_scan", remove_secrets),
    ("source_mixing", reweight_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
