"""Unpruned interpolated Kneser-Ney character models (Chen and Goodman 1998) of any size.

Models are stored as sorted hash arrays in a grid of shards. The shard key is the two symbols
before the predicted one. Lower-order n-grams are replicated across the grid, so an n-gram's whole
backoff chain is in a single shard.

The costs (negative log probabilities) of a bounded number of frequent n-grams are precomputed and
broadcast. Those n-grams are scored map-side, and only the rest are shuffled to their shards. Costs
are fixed-point integers, so a text's total is the same whichever path scores its n-grams.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import bounded_slices, lengths_to_offsets, release_memory
from skyledger.llm.character_ngrams import (
    CHUNK_SIZE,
    count_ngrams,
    is_padding,
    ngram_hashes,
    iter_ngram_chunks,
    ngram_symbols,
    text_symbols,
)
from skyledger.scratch import (
    materialize,
    eager_shuffle_cleanup,
    small_arrow_batches,
    stored,
)

COST_PER_BIT = 2**30

# Every text gets one cost per language, so exceeding this limit raises an error.
MAX_LANGUAGES = 10_000

# Maps each grid axis to the position, from the end of the n-gram, of the symbol hashed onto it.
_GRID_AXES = {"across": 2, "down": 3}

_COSTS_PER_TASK = 2**21
_BANDS_PER_DOUBLING = 16

# Sorted hashes, and a value or a row of values for each hash.
HashArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CharacterModels:
    """One model per language in ``languages`` (sorted), trained with ``fold`` held out.

    ``shards`` has one row per fold, language and ``grid`` cell, holding the discounted
    probabilities of its n-grams and the backoff weights of its contexts. ``frequent`` holds the
    precomputed per-language costs of frequent n-grams.
    """

    fold: int
    order: int
    alphabet: int
    languages: list[str]
    grid: int
    shards: DataFrame
    frequent: HashArray | None = None


def _kneser_ney_counts(labelled_df: DataFrame, order: int, num_folds: int) -> DataFrame:
    """Compute the ``count`` of n-grams of every ``size``, per ``lang`` and held-out ``fold``.

    The highest order uses occurrence counts. Lower orders use continuation counts: the number of
    distinct symbols that precede the n-gram.
    """
    ngram = F.col("ngram")
    size = F.col("size")
    occurrences = F.col("seen")
    fold_counts = {
        f"outside_{fold}": F.when(F.col("fold") != fold, occurrences)
        for fold in range(num_folds)
    }
    fold_counts["in_all"] = occurrences
    counts = (
        F.when(size == order, F.sum(name)).otherwise(F.count(name))
        for name in fold_counts
    )
    return (
        count_ngrams(labelled_df, order)
        .groupBy("lang", "ngram")
        .agg(*(F.sum(count).alias(name) for name, count in fold_counts.items()))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("lang", "size", F.right(ngram, size + 1).alias("wider"))
        .agg(*(F.sum(name).alias(name) for name in fold_counts))
        .groupBy("lang", "size", F.right("wider", size).alias("ngram"))
        .agg(F.array(*counts).alias("counts"))
        .select("lang", "size", "ngram", F.posexplode("counts").alias("fold", "count"))
        .filter(F.col("count") > 0)
    )


def _grid_coordinate(axis: str, grid_size: int) -> Column:
    return F.pmod(
        F.xxhash64(F.substring("ngram", -_GRID_AXES[axis], 1)), grid_size
    ).cast("int")


def _index_range(stop: int) -> Column:
    return F.sequence(F.lit(0), F.lit(stop - 1))


def _build_hash_arrays(counts: pa.Table, order: int) -> pa.Table:
    """Pack one model shard into one row. A context's backoff weight is its discounted mass."""
    ngrams = ngram_symbols(counts["ngram"], order)
    count = counts["count"].to_numpy()
    hashes = ngram_hashes(ngrams)
    discount = counts["discount"].to_numpy()
    contexts, first_idx, context_idx, num_successors = np.unique(
        ngram_hashes(ngrams[:, :-1]), True, True, True
    )
    totals = np.bincount(context_idx, count)
    sort_idx = np.argsort(hashes)
    probs = (count - discount) / totals[context_idx]
    arrays = (
        hashes[sort_idx],
        probs[sort_idx],
        contexts,
        discount[first_idx] * num_successors / totals,
    )
    shard_key = counts.select(["fold", "lang", *_GRID_AXES])[:1]
    return shard_key.append_column(
        "arrays", pa.array([[array.tobytes() for array in arrays]])
    )


def _build_shards(counts_df: DataFrame, order: int, grid_size: int) -> DataFrame:
    discount_keys = ["fold", "lang", "size"]
    n1, n2 = (F.count_if(F.col("count") == k) + 1 for k in (1, 2))
    discounts_df = counts_df.groupBy(*discount_keys).agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    sharded_df = counts_df.join(F.broadcast(discounts_df), discount_keys)
    for axis, min_size in _GRID_AXES.items():
        coordinate = F.when(
            F.col("size") >= min_size, F.array(_grid_coordinate(axis, grid_size))
        )
        sharded_df = sharded_df.withColumn(
            axis, F.explode(F.coalesce(coordinate, _index_range(grid_size)))
        )
    schema = "fold int, lang string, across int, down int, arrays array<binary>"
    grouped = sharded_df.groupBy("fold", "lang", *_GRID_AXES)
    return grouped.applyInArrow(lambda group: _build_hash_arrays(group, order), schema)


def _search_sorted(
    hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in the sorted ``hashes``, and the matching indices."""
    indices = np.searchsorted(hashes, keys)
    found = indices < len(hashes)
    found[found] = hashes[indices[found]] == keys[found]
    return found, indices[found]


def _lookup_values(
    hash_array: HashArray, keys: np.ndarray, default: float
) -> np.ndarray:
    found, indices = _search_sorted(hash_array[0], keys)
    values = np.full(len(keys), default)
    values[found] = hash_array[1][indices]
    return values


def _probabilities(
    ngrams: np.ndarray, shard: pa.Table, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield, per language, the probability of each n-gram's last symbol given its context."""
    levels = [
        [
            np.unique(ngram_hashes(symbols), return_inverse=True)
            for symbols in (suffix, suffix[:, :-1])
        ]
        for suffix in (ngrams[:, start:] for start in reversed(range(ngrams.shape[1])))
    ]
    for buffers in shard.sort_by("lang")["arrays"]:
        arrays = tuple(map(np.frombuffer, buffers.as_py(), [np.uint64, np.float64] * 2))
        discounted_probs = arrays[:2]
        backoff_weights = arrays[2:]
        probability = 1 / alphabet_size
        for (suffixes, suffix_idx), (contexts, context_idx) in levels:
            backoff = _lookup_values(backoff_weights, contexts, 1.0)[context_idx]
            probability = (
                _lookup_values(discounted_probs, suffixes, 0.0)[suffix_idx]
                + backoff * probability
            )
        yield probability


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_shard_costs(
    queries: pa.Table, shard: pa.Table, order: int, alphabet_sizes: dict[int, int]
) -> pa.Table:
    alphabet_size = alphabet_sizes[
        (queries if len(queries) else shard)["fold"][0].as_py()
    ]
    owners, ngrams = (
        queries[c].combine_chunks().dictionary_encode() for c in ("owner", "ngram")
    )
    symbols = ngram_symbols(ngrams.dictionary, order)
    costs = np.zeros((len(owners.dictionary), len(shard)), np.int64)
    for total, probability in zip(
        costs.T, _probabilities(symbols, shard, alphabet_size)
    ):
        cost = np.rint(-np.log2(probability) * COST_PER_BIT).astype(np.int64)
        np.add.at(total, owners.indices.to_numpy(), cost[ngrams.indices.to_numpy()])
    return pa.table({"owner": owners.dictionary, "costs": _to_list_array(costs)})


def _costs_by_fold(
    queries_df: DataFrame, models: Sequence[CharacterModels]
) -> DataFrame:
    """Compute n-gram costs per shard, salting by owner so the hottest shard's tasks stay small."""
    order = models[0].order
    alphabet_sizes = {model.fold: model.alphabet for model in models}
    queries_df = queries_df.withColumns(
        {axis: _grid_coordinate(axis, models[0].grid) for axis in _GRID_AXES}
    )
    (max_queries,) = (
        queries_df.groupBy("fold", *_GRID_AXES)
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()
    )
    num_blocks = (
        max_queries * max(len(model.languages) for model in models) // _COSTS_PER_TASK
        + 1
    )
    shards_df = models[0].shards.filter(F.col("fold").isin(*alphabet_sizes))
    replicated_df = shards_df.withColumn("block", F.explode(_index_range(num_blocks)))
    schema = (
        f"owner {queries_df.schema['owner'].dataType.simpleString()}, costs array<long>"
    )
    return (
        queries_df.withColumn(
            "block", F.pmod(F.xxhash64("owner"), num_blocks).cast("int")
        )
        .groupBy("fold", *_GRID_AXES, "block")
        .cogroup(replicated_df.groupBy("fold", *_GRID_AXES, "block"))
        .applyInArrow(
            lambda queries, shard: _compute_shard_costs(
                queries, shard, order, alphabet_sizes
            ),
            schema,
        )
    )


def ngram_costs(queries_df: DataFrame, models: CharacterModels) -> DataFrame:
    """Return the per-language ``costs`` of ``ngram`` values, summed per ``owner`` and shard."""
    return _costs_by_fold(queries_df.withColumn("fold", F.lit(models.fold)), [models])


def _most_frequent_ngrams(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top n-grams, selecting whole frequency bands to avoid a sort."""
    band = F.floor(F.log2(F.sum("count")) * _BANDS_PER_DOUBLING).alias("band")
    banded_df = stored(counts_df.groupBy("ngram").agg(band), "ngram-bands")
    histogram = sorted(banded_df.groupBy("band").count().collect(), reverse=True)
    bands, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    return banded_df.filter(
        F.col("band") > int(bands[np.cumsum(sizes) > limit].max(initial=-1))
    )


def _with_frequent_ngrams(
    models: CharacterModels, ngrams_df: DataFrame
) -> CharacterModels:
    table = ngram_costs(
        ngrams_df.select(F.col("ngram").alias("owner"), "ngram"), models
    ).toArrow()
    hashes = ngram_hashes(ngram_symbols(table["owner"], models.order))
    costs = table["costs"].combine_chunks().flatten().to_numpy()
    costs = costs.reshape(len(table), len(models.languages))
    sort_idx = np.argsort(hashes)
    return replace(models, frequent=(hashes[sort_idx], costs[sort_idx]))


def fit_character_models(
    labelled_df: DataFrame,
    order: int,
    num_folds: int,
    broadcast_costs: int,
    shard_ngrams: int,
) -> list[CharacterModels]:
    """Fit a model per ``lang`` on ``text``, holding out each ``fold`` below ``num_folds`` in turn.

    The last entry, whose ``fold`` is ``num_folds``, is trained on all rows. Texts are read once.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    with eager_shuffle_cleanup(labelled_df.sparkSession), small_arrow_batches(
        labelled_df.sparkSession
    ):
        counts_df = stored(
            _kneser_ney_counts(labelled_df, order, num_folds), "character-counts"
        )
    max_models = (num_folds + 1) * MAX_LANGUAGES
    model_sizes = counts_df.groupBy("fold", "lang").count().take(max_models + 1)
    final_sizes = [size for fold, _, size in model_sizes if fold == num_folds]
    if len(final_sizes) > MAX_LANGUAGES or len(model_sizes) > max_models:
        raise ValueError(f"There cannot be more than {MAX_LANGUAGES} languages")
    grid_size = math.isqrt(sum(final_sizes) // shard_ngrams) + 1
    shards_df = stored(_build_shards(counts_df, order, grid_size), "character-models")
    symbols_df = counts_df.filter(F.col("size") == 1).select("fold", "ngram").distinct()
    alphabet_sizes = dict(symbols_df.groupBy("fold").count().collect())
    highest_order_df = counts_df.filter(
        (F.col("fold") == num_folds) & (F.col("size") == order)
    )
    frequent_df = _most_frequent_ngrams(
        highest_order_df, broadcast_costs // max(len(final_sizes), 1)
    )

    def build_fold_models(fold: int) -> CharacterModels:
        languages = sorted(row.lang for row in model_sizes if row.fold == fold)
        models = CharacterModels(
            fold,
            order,
            alphabet_sizes.get(fold, 0) + 1,
            languages,
            grid_size,
            shards_df,
        )
        return _with_frequent_ngrams(models, frequent_df)

    return [build_fold_models(fold) for fold in range(num_folds + 1)]


def _compute_frequent_costs(
    texts: pa.Array, frequent: HashArray, order: int
) -> pa.Array:
    """Return each text's ``length``, frequent n-gram ``costs`` and the ``rest`` concatenated."""
    (symbols, offsets), (hashes, frequent_costs) = text_symbols(texts, order), frequent
    costs = np.zeros((len(texts), frequent_costs.shape[1]), np.int64)
    unmatched_starts = [np.empty(0, np.int64)]
    for start, ngrams, ngram_idx in iter_ngram_chunks(symbols, order):
        found, indices = _search_sorted(hashes, ngram_hashes(ngrams))
        bounds = np.clip(offsets - start, 0, len(ngram_idx))
        cost = np.zeros(len(ngrams), np.int64)
        for total, lang_costs in zip(costs.T, frequent_costs.T):
            cost[found] = lang_costs[indices]
            total += np.diff(lengths_to_offsets(cost[ngram_idx])[bounds])
        unmatched_starts.append(
            start + np.flatnonzero((~found & ~is_padding(ngrams))[ngram_idx])
        )
    starts = np.concatenate(unmatched_starts)
    unmatched_text = (
        symbols[starts[:, None] + np.arange(order)].tobytes().decode("utf-32-le")
    )
    split_points = np.searchsorted(starts, offsets) * order
    columns = {
        "length": np.diff(offsets) - (order - 1),
        "costs": _to_list_array(costs),
        "rest": pa.array(
            [unmatched_text[a:b] for a, b in zip(split_points, split_points[1:])]
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def text_costs(df: DataFrame, models: Sequence[CharacterModels]) -> DataFrame:
    """Return each ``row`` and ``fold`` with its ``text``'s ``length`` and per-language ``costs``.

    Each text is scored by the entry of ``models`` that holds out its fold. Texts must not be null.
    They are read once and are neither persisted nor shuffled.
    """
    sc = df.sparkSession.sparkContext
    order = models[0].order
    frequent_by_fold = {model.fold: sc.broadcast(model.frequent) for model in models}

    @F.arrow_udf("struct<length: long, costs: array<long>, rest: string>")
    def score_frequent_ngrams(texts: pa.Array, folds: pa.Array) -> pa.Array:
        release_memory()
        folds = folds.to_numpy()
        sizes = pc.binary_length(texts).to_numpy()
        results = []
        for fold in np.unique(folds):
            row_idx = np.flatnonzero(folds == fold)
            frequent = frequent_by_fold[fold].value
            for chunk in bounded_slices(sizes[row_idx], CHUNK_SIZE):
                results.append(
                    _compute_frequent_costs(texts.take(row_idx[chunk]), frequent, order)
                )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(folds, kind="stable"))
        )

    scored_df = df.withColumn("charge", score_frequent_ngrams("text", "fold"))
    scored_df = scored_df.select("row", "fold", "charge.*")
    with small_arrow_batches(df.sparkSession):
        scored_df = materialize(
            scored_df.withColumn("owner", F.monotonically_increasing_id())
        )
    ngram = F.explode(F.regexp_extract_all("rest", F.lit("." * order), 0)).alias(
        "ngram"
    )
    num_languages = max(len(model.languages) for model in models)
    sums = F.array(*(F.sum(F.get("costs", index)) for index in range(num_languages)))
    shard_costs = _costs_by_fold(
        scored_df.select("owner", "fold", ngram), models
    ).groupBy("owner")
    totals = F.transform(
        "costs", lambda cost, i: F.coalesce(cost + F.get("more", i), cost)
    )
    return scored_df.join(
        shard_costs.agg(sums.cast("array<long>").alias("more")), "owner", "left"
    ).select("row", "fold", "length", totals.alias("costs"))
