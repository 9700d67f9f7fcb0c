"""Predefined queries over a corpus directory whose tables are stored as ``<table>.parquet``."""

import os
from importlib.resources import files
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.hamming_search import find_nearest_codes, sign_code
from skyledger.llm.interpolation import fit_interpolated_model, score_texts
from skyledger.llm.language import identify_languages, train_language_models
from skyledger.llm.mixing import mix_sources, document_usage
from skyledger.llm.packing import pack_pieces
from skyledger.llm.quality import fit_quality_model, quality_score
from skyledger.llm.secret_scan import BASE_RULES, scan_versions
from skyledger.llm.simhash import near_duplicate_classes
from skyledger.llm.subspace_join import embedding_classes
from skyledger.llm.text_features import text_features
from skyledger.llm.tokenizing import tokenize_into_pieces
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.feeds import spread

SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 10
QUERY_EVERY = 20
DUPLICATE_COSINE = 0.93
GOOD_SCORE = 0.3
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "word_bpe_49k.json"

# Independent brute-force reference implementations of two of the queries, in DuckDB SQL.
HAMMING_NEIGHBOURS_SQL = (files(__package__) / "sql/hamming_neighbours.sql").read_text(
    "utf-8"
)
EMBEDDING_DUPLICATES_SQL = (
    files(__package__) / "sql/embedding_duplicates.sql"
).read_text("utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with enough partitions to use all cores."""
    return spread(spark.read.parquet(f"{folder}/{name}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def rotating_weights(sources: list) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words used from each document in a reweighted mix the same size as the corpus."""
    return document_usage(
        mix_sources(read_table(spark, folder, "documents"), rotating_weights)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, 3)
    models = train_language_models(documents.filter(~is_held_out))
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, models, keep_text=False)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's likelihood under a trigram model trained on 90% of the documents."""
    documents = read_table(spark, folder, "documents")
    return score_texts(fit_interpolated_model(documents, is_training=~_in_fold(0, 10)))


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance of sign bits."""
    embeddings = read_table(spark, folder, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return find_nearest_codes(
        codes.filter(F.col("vec_id") % QUERY_EVERY == 0), codes, NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links to near-duplicates with the same label, and its cluster."""
    embeddings = read_table(spark, folder, "embeddings")
    return embedding_classes(embeddings, DUPLICATE_COSINE, label_col="label")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the documents.

    Training documents labelled good are the positives; the full training split is the unlabelled set.
    """
    features = text_features(F.col("text")).alias("features")
    documents = read_table(spark, folder, "documents")
    features_df = materialize(
        documents.select("doc_id", _in_fold(0, 5).alias("held_out"), features)
    )
    train_df = features_df.filter(~F.col("held_out"))
    positive_labels = spark.read.parquet(f"{folder}/labels.parquet").filter(
        F.col("quality") == 1
    )
    model = fit_quality_model(
        materialize(train_df.join(positive_labels, "doc_id", "left_semi")), train_df
    )
    score = quality_score(model, F.col("features")).alias("score")
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return features_df.select("doc_id", "held_out", score).withColumn(
        "predicted", predicted
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of ``BASE_RULES`` findings, plus all finding spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = scan_versions(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "ledger")
    )
    return scanned.select(
        "path.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate cluster."""
    clusters = near_duplicate_classes(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, returning each piece's placement and token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_TEXT, by_word=True
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        pieces, SEQUENCE_TOKENS, key_cols=["doc_id", "piece", "ids_crc32"]
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences using the minimum bin slack heuristic."""
    return sequence_layout(read_table(spark, folder, "documents"))
