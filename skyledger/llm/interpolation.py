"""Score texts with a deleted-interpolation word n-gram model (Jelinek and Mercer 1980).

A token's probability mixes a uniform distribution with the maximum-likelihood estimates for every
n-gram size. The mixture weights depend on a bucket, defined by the size of the longest context
seen in training and the binary exponent of its count. They are fitted by expectation-maximisation
on leave-one-out counts: each training text in turn is removed from the counts and predicted from
the remaining texts.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_offsets
from skyledger.llm.ngram_counts import (
    COUNT_TABLE_SCHEMA,
    CountedCorpus,
    Occurrences,
    Shard,
    Totals,
    count_ngrams,
    build_count_table,
    look_up_ngrams,
)
from skyledger.llm.words import text_or_empty
from skyledger.scratch import eager_shuffle_cleanup
from skyledger.sources.filesystem import FileSystem

MAX_ORDER = 4

# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

_BUCKETS_PER_SIZE = 64

# Held-out tokens are counted by their estimates, quantised to half a bit, so that the histogram
# grows only logarithmically with corpus size. The last level represents an estimate of zero.
_LEVELS_PER_BIT = 2
_LEVELS = 128

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7

# Each saved hash range is a single row of several megabytes, and readers load rows in batches.
_RANGES_PER_FILE = 16


@dataclass(frozen=True)
class InterpolatedModel:
    """N-gram counts and one row of mixture weights per bucket: uniform first, then by size."""

    corpus: CountedCorpus
    weights: np.ndarray


def _compute_ml_estimates(
    shard: Shard, counts: list[np.ndarray], num_texts: int, token_totals: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each position's bucket and its maximum-likelihood estimate for every n-gram size.

    Every word is followed by a token, so a context's count equals that of the shorter n-gram
    ending one position earlier.
    """
    context_counts = [
        token_totals,
        *(shard.preceding(count, num_texts) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(token_totals), np.int64)
    for size, context_count in enumerate(context_counts, start=1):
        np.copyto(
            buckets,
            size * _BUCKETS_PER_SIZE + np.frexp(context_count)[1],
            where=context_count > 0,
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _within_text_counts(
    ngram_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    sorted_keys = np.sort(ngram_indices << 32 | np.arange(len(ngram_indices)))
    positions = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(run_offsets(sorted_keys >> 32, text_indices[positions]))
    counts = np.empty(len(ngram_indices), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _count_held_out(
    shard: Shard, occurrences: list[Occurrences], totals: Totals
) -> pa.Table:
    """Count training tokens by their leave-one-out bucket and quantised estimates."""
    text_indices = np.repeat(np.arange(len(shard.lengths)), shard.lengths)
    leave_one_out_counts = [
        occ.count - _within_text_counts(occ.which, text_indices) for occ in occurrences
    ]
    token_totals = totals.tokens - shard.lengths[text_indices]
    keys, estimates = _compute_ml_estimates(
        shard, leave_one_out_counts, totals.texts - 1, token_totals
    )
    for estimate in estimates:
        bits = -np.log2(np.maximum(estimate, 2.0**-_LEVELS))
        levels = np.minimum(np.rint(bits * _LEVELS_PER_BIT), _LEVELS - 1)
        keys = keys * _LEVELS + levels.astype(np.int64)
    keys, counts = np.unique(keys[shard.is_training[text_indices]], return_counts=True)
    buckets, levels = np.divmod(keys, _LEVELS ** len(occurrences))
    return pa.table({"bucket": buckets, "levels": levels, "tokens": counts})


def maximise_likelihood(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates``, weighting rows by ``token_counts``.

    Each column gets a pseudocount of one, so that no weight becomes zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights of every bucket.

    A bucket without held-out tokens falls back to the next lower-count bucket of the same size,
    or to uniform weights if there is none.
    """
    order, totals = corpus.order, corpus.totals

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("levels"), histogram["bucket"][0].as_py()
        levels = np.column_stack(
            np.unravel_index(histogram["levels"].to_numpy(), [_LEVELS] * order)
        )
        estimates = np.where(
            levels == _LEVELS - 1, 0, np.exp2(-levels / _LEVELS_PER_BIT)
        )
        components = estimates[:, : bucket // _BUCKETS_PER_SIZE]
        components = np.insert(components, 0, 1 / (totals.vocabulary + 1), axis=1)
        fitted_weights = maximise_likelihood(components, histogram["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [fitted_weights]})

    with eager_shuffle_cleanup(corpus.shards.sparkSession):
        histograms = corpus.map_shards(
            lambda shard, occurrences: _count_held_out(shard, occurrences, totals),
            "bucket long, levels long, tokens long",
        )
        histograms = histograms.groupBy("bucket", "levels").agg(
            F.sum("tokens").alias("tokens")
        )
        weights_df = histograms.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, weights array<double>"
        )
        weights_by_bucket = dict(weights_df.collect())

    weights = np.zeros(((order + 1) * _BUCKETS_PER_SIZE, order + 1))
    for size in range(order + 1):
        fallback = 1 / (size + 1)
        for bucket in range(size * _BUCKETS_PER_SIZE, (size + 1) * _BUCKETS_PER_SIZE):
            weights[bucket, : size + 1] = fallback = weights_by_bucket.get(
                bucket, fallback
            )
    return weights


def fit_interpolated_model(
    documents: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
) -> InterpolatedModel:
    """Fit a model on the rows where ``is_training`` is true, and prepare all rows for scoring.

    Tokens are a text's words, with A to Z lower-cased, plus one end-of-text token. Null texts are
    treated as empty, texts are never truncated, and duplicate rows are each counted. Other columns
    are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        text_or_empty(text_col).alias("text"),
    )
    corpus = count_ngrams(texts, order)
    return InterpolatedModel(corpus, _fit_weights(corpus))


def score_texts(model: InterpolatedModel, id_col: str = "doc_id") -> DataFrame:
    """Score every row of the model's corpus, including rows with null or duplicate ids.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under the baseline.
    ``n_known`` of its ``n_tokens`` occur among the ``train_tokens``; all out-of-vocabulary words
    map to one unknown token. Without training data, every token is unknown and every score is 0.
    """
    weights = model.weights
    totals = model.corpus.totals

    def score_shard(shard: Shard, occurrences: list[Occurrences]) -> pa.Table:
        counts = [occ.count for occ in occurrences]
        token_totals = np.full(len(counts[0]), totals.tokens)
        buckets, estimates = _compute_ml_estimates(
            shard, counts, totals.texts, token_totals
        )
        estimates.insert(0, 1 / (totals.vocabulary + 1))
        mixture_probs = sum(
            column[buckets] * estimate for column, estimate in zip(weights.T, estimates)
        )
        smoothed_total = totals.tokens + BASE_SMOOTHING * (totals.vocabulary + 1)
        baseline_probs = (counts[0] + BASE_SMOOTHING) / smoothed_total
        return pa.table(
            {
                "id": shard.ids,
                "held_out": ~shard.is_training,
                "n_tokens": shard.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, shard.starts, dtype=np.int64),
                "train_tokens": np.full(len(shard.lengths), totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), shard.starts),
                "score": np.add.reduceat(np.log10(mixture_probs), shard.starts),
            }
        )

    id_type = model.corpus.shards.schema["ids"].dataType.elementType.simpleString()
    schema = (
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return model.corpus.map_shards(score_shard, schema).withColumnRenamed("id", id_col)


def save_model(model: InterpolatedModel, folder: str) -> None:
    """Write the counts and weights, but no text, to a ``folder`` that contains no model yet.

    The weights are written last, so a partially written model cannot be loaded by mistake.
    """
    corpus = model.corpus
    writer = build_count_table(corpus).write.option(
        "maxRecordsPerFile", _RANGES_PER_FILE
    )
    writer.parquet(f"{folder}/counts", partitionBy="size")
    metadata = {
        "order": corpus.order,
        "ranges": corpus.ranges,
        "totals": asdict(corpus.totals),
        "weights": model.weights.tolist(),
    }
    fs = FileSystem(corpus.shards.sparkSession, folder)
    fs.create_text(f"{folder}/model.json", json.dumps(metadata))


def score_with_saved_model(
    documents: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score documents as held-out data under a saved model, with the output of ``score_texts``.

    Null texts are treated as empty, every row is scored regardless of its id, and other columns
    are ignored.
    """
    spark = documents.sparkSession
    metadata = json.loads(FileSystem(spark, folder).read_text(f"{folder}/model.json"))
    count_table = spark.read.schema(COUNT_TABLE_SCHEMA).parquet(f"{folder}/counts")
    texts = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    totals = Totals(**metadata["totals"])
    corpus = look_up_ngrams(
        texts, count_table, metadata["order"], metadata["ranges"], totals
    )
    return score_texts(InterpolatedModel(corpus, np.array(metadata["weights"])), id_col)
